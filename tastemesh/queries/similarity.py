"""Queries for similarities, nearest neighbors and their compute and storage costs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tastemesh.operators import approximate, distribution, graph, similarity, sizing
from tastemesh.operators.duplicates import find_near_duplicate_users
from tastemesh.operators.features import with_rating_counts
from tastemesh.operators.measures import COSINE, JACCARD, Neighborhood
from tastemesh.operators.similarity import neighbor_lists
from tastemesh.plans.staging import run_concurrently, stage
from tastemesh.queries import inputs, sql

COSINE_SIMILARITY_SQL = f"""{sql.MODEL}
SELECT user_id, neighbor_id, cosine AS similarity FROM pairs WHERE cosine IS NOT NULL"""


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for each user pair with a co-rated movie, in both directions."""
    return similarity.similarities(inputs.train_matrix(spark, data_dir).entries, COSINE)


JACCARD_SIMILARITY_SQL = (
    f"{sql.MODEL} SELECT user_id, neighbor_id, jaccard AS similarity FROM pairs"
)


def jaccard_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard similarity for each user pair with a co-rated movie, in both directions."""
    return similarity.similarities(
        with_rating_counts(inputs.read_train_pairs(spark, data_dir)), JACCARD
    )


CORATED_COUNTS_SQL = f"{sql.MODEL} SELECT user_id, neighbor_id, n_corated FROM sharing"


def corated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-rated movies for each user pair."""
    return similarity.corated_counts(stage(inputs.read_train_pairs(spark, data_dir)))


KNN_NEIGHBORS_SQL = f"{sql.MODEL} FROM {sql.neighbors()}"


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 30 nearest neighbors by cosine similarity."""
    return similarity.explode_neighbors(
        neighbor_lists(inputs.train_matrix(spark, data_dir).entries)
    )


SIMILAR_MOVIES_SQL = f"""{sql.MODEL},
units AS (
    SELECT user_id, item_id, deviation / nullif(sqrt(sum(deviation * deviation) OVER (PARTITION BY item_id)), 0) AS x
    FROM vectors)
SELECT item_id, {sql.row_number("item_id", "similarity DESC, similar_item_id")} AS rank, similar_item_id, similarity
FROM (SELECT a.item_id, b.item_id AS similar_item_id, round(sum(a.x * b.x), 9) AS similarity
      FROM units a JOIN units b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY ALL HAVING count(*) >= 3)
WHERE similarity > 0 QUALIFY rank <= 10"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten most similar movies, for item-to-item recommendations."""
    return similarity.similar_movies(inputs.train_matrix(spark, data_dir))


SIMILARITY_PAIR_COUNT_SQL = (
    f"{sql.MODEL} SELECT count(*) AS n_users, count(*) * count(*) AS n_pairs FROM users"
)


def similarity_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and the ordered pairs in a dense similarity matrix."""
    user_count_df = inputs.read_train_pairs(spark, data_dir).agg(
        count_distinct("user_id").alias("n_users")
    )
    return user_count_df.withColumn("n_pairs", col("n_users") * col("n_users"))


CORATED_COUNT_STATS_SQL = f"{sql.MODEL} FROM {sql.CORATED_STATS}"


def corated_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize co-rated counts (multiplications per user pair) and total similarity storage in bytes."""
    return sizing.corated_stats(stage(inputs.read_train_pairs(spark, data_dir)))


SIMILARITY_STORAGE_BYTES_SQL = f"""{sql.MODEL}
SELECT count(*) AS sharing_pairs, 8 * count(*) AS similarity_bytes FROM sharing"""


def similarity_storage_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user pairs with a co-rated movie and the bytes needed to store one similarity per pair."""
    return corated_count_stats(spark, data_dir).select(
        "sharing_pairs", "similarity_bytes"
    )


KNN_STORAGE_BY_K_SQL = f"""{sql.MODEL}, nearest AS {sql.neighbors(k=None)}
SELECT k, 8 * k * (SELECT count(*) FROM users) AS min_bytes, count(rank) AS stored_rows,
       24 * stored_rows AS stored_bytes, 8000000000 // (24 * k) AS users_in_ram
FROM (SELECT unnest([{sql.SWEEP_K_VALUES}]) AS k) LEFT JOIN nearest ON rank <= k GROUP BY k"""


def knn_storage_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each k, compute the storage required and the number of users that fit in the memory budget."""
    return sizing.storage_by_k(inputs.train_matrix(spark, data_dir))


SIMILARITY_DISTRIBUTION_SQL = f"""{sql.MODEL}
SELECT least(floor(cosine::DECIMAL(18, 9) * 10), 9)::INT AS bucket, count(*) AS n_pairs,
       count(*) FILTER (n_corated = 1) AS single_movie_pairs, avg(n_corated) AS mean_corated
FROM pairs WHERE user_id < neighbor_id AND cosine IS NOT NULL GROUP BY ALL"""


def similarity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of cosine similarities, with co-rated count statistics per bucket."""
    return distribution.similarity_distribution(
        inputs.train_matrix(spark, data_dir).entries
    )


NEIGHBOR_HUBS_SQL = f"""{sql.MODEL}, nearest AS {sql.neighbors()}
SELECT user_id, n_ratings, (SELECT count(*) FROM nearest n WHERE n.user_id = u.user_id) AS n_neighbors,
       (SELECT count(*) FROM nearest n WHERE n.neighbor_id = u.user_id) AS listed_by,
       (SELECT count(*) FROM nearest a JOIN nearest b ON a.neighbor_id = b.user_id AND b.neighbor_id = a.user_id
        WHERE a.user_id = u.user_id) AS n_mutual
FROM users u"""


def neighbor_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's in-degree in the k-NN graph, a measure of their influence on predictions."""
    matrix = inputs.train_matrix(spark, data_dir)
    return graph.neighbor_hubs(matrix.users, neighbor_lists(matrix.entries))


NEIGHBOR_AGREEMENT_SQL = f"""{sql.MODEL}
SELECT user_id, count(c.rank) AS n_cosine, count(j.rank) AS n_jaccard, count(c.rank + j.rank) AS n_common,
       n_common / count(*) AS overlap
FROM {sql.neighbors("cosine")} c FULL JOIN {sql.neighbors("jaccard")} j USING (user_id, neighbor_id) GROUP BY user_id"""


def neighbor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each user's 30 nearest neighbors by cosine and by Jaccard similarity."""
    entries = inputs.train_matrix(spark, data_dir).entries
    neighbor_tasks = (
        partial(neighbor_lists, entries, Neighborhood(measure))
        for measure in (COSINE, JACCARD)
    )
    return graph.list_agreement(*run_concurrently(spark, *neighbor_tasks))


TASTE_COMMUNITIES_SQL = f"""{sql.MODEL}, nearest AS {sql.neighbors(k=10)},
links AS (
    SELECT a.user_id, a.neighbor_id
    FROM nearest a JOIN nearest b ON a.neighbor_id = b.user_id AND b.neighbor_id = a.user_id WHERE a.similarity >= 0.3)
SELECT user_id, min(member) AS community_id, count(*) AS community_size FROM (
    WITH RECURSIVE reach AS (
        SELECT user_id, user_id AS member FROM users
        UNION SELECT r.user_id, l.neighbor_id FROM reach r JOIN links l ON l.user_id = r.member)
    FROM reach) GROUP BY ALL"""


def taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of mutual top-10 neighbors with high similarity."""
    matrix = inputs.train_matrix(spark, data_dir)
    return graph.find_communities(
        matrix.users, neighbor_lists(matrix.entries, Neighborhood(k=10))
    )


def neighbor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the k-NN graph."""
    matrix = inputs.train_matrix(spark, data_dir)
    return graph.compute_pagerank(matrix.users, neighbor_lists(matrix.entries))


def approx_cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 30 approximate nearest neighbors, at a cost unaffected by movie popularity skew."""
    return approximate.approximate_neighbors(
        inputs.train_matrix(spark, data_dir).entries
    )


APPROX_JACCARD_PAIRS_SQL = f"""{sql.MODEL}, active AS (SELECT user_id FROM users WHERE n_ratings >= 5)
SELECT user_id, neighbor_id, n_corated, jaccard AS similarity FROM pairs
WHERE user_id < neighbor_id AND jaccard >= 0.5 AND user_id IN (FROM active) AND neighbor_id IN (FROM active)"""


def approx_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with near-duplicate sets of rated movies, such as copied or colluding accounts."""
    return find_near_duplicate_users(inputs.read_train_pairs(spark, data_dir))


def approx_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of co-raters per user, to size the similarity table before computing it."""
    return approximate.estimated_partners(inputs.read_train_pairs(spark, data_dir))
