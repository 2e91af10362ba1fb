"""DuckDB SQL fragments used to build the `*_SQL` statements."""

# Parquet statistics ignore NaN, so DuckDB may skip a range check that only NaN would fail.
IS_VALID_RATING = "(user_id IS NOT NULL AND item_id IS NOT NULL AND coalesce(isfinite(rating) AND rating BETWEEN 1 AND 5, false))"
CV_FOLD = "(((31 * user_id::HUGEINT + 17 * item_id::HUGEINT) % 5 + 5) % 5)::INT"
SWEEP_K_VALUES = "10, 30, 50, 100, 200, 300, 400, 800, 943"
ALL_RATINGS = "(FROM train_ratings UNION ALL FROM test_ratings)"


def latest_ratings(rating_log: str) -> str:
    return f"""(
    SELECT user_id, item_id, rating, rated_at FROM {rating_log} WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""


def count_bucket(count_expr: str) -> str:
    cases = " ".join(
        f"WHEN {count_expr} >= {lower_bound} THEN {lower_bound}"
        for lower_bound in (100, 20, 5, 1)
    )
    return f"CASE {cases} ELSE 0 END"


def row_number(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT"


def union(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _parse_id(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({field}) AS BIGINT) END"


def _parse_rating(field: str) -> str:
    value = f"try_cast(trim({field}) AS DOUBLE)"
    is_decimal = f"regexp_full_match({field}, ' *[0-9]+([.][0-9]+)? *')"
    return f"CASE WHEN {is_decimal} AND {value} BETWEEN 1 AND 5 THEN {value} END"


TRAIN = latest_ratings("train_ratings")
TEST = latest_ratings("test_ratings")

RATING_LINES = f"""(
    SELECT file_name, dataset, if(status = 'ok', u, NULL) AS user_id, if(status = 'ok', i, NULL) AS item_id,
           if(status = 'ok', r, NULL) AS rating, status
    FROM (
        SELECT *, {_parse_id("f[1]")} AS u, {_parse_id("f[2]")} AS i, {_parse_rating("f[3]")} AS r,
               CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN u IS NULL OR i IS NULL THEN 'bad_id'
                    WHEN r IS NULL THEN 'bad_rating' ELSE 'ok' END AS status
        FROM (SELECT *, string_split(line, chr(9)) AS f FROM rating_lines)))"""

_PERSONAL_FIELDS = (
    """'^([^,]*), *(?:"((?:[^"]|"")*)"|([^," ][^,]*))? *(?:,([^,]*))?$'"""
)

PERSONAL_LINES = f"""(
    SELECT file_name, user_id, line, if(accepted, i, NULL) AS item_id, if(accepted, t, NULL) AS title,
           if(accepted, r, NULL) AS rating, accepted
    FROM (
        SELECT *, {_parse_id("f.item")} AS i, {_parse_rating("f.stars")} AS r,
               nullif(concat(replace(f.quoted, '""', '"'), rtrim(f.plain, ' ')), '') AS t,
               i IS NOT NULL AND (r IS NOT NULL OR trim(coalesce(f.stars, ''), ' ') = '') AS accepted
        FROM (SELECT *, regexp_extract(line, {_PERSONAL_FIELDS}, ['item', 'quoted', 'plain', 'stars']) AS f
              FROM personal_lines)))"""

OWNER_MOVIES = f"""(
    SELECT user_id, item_id, min(title) AS title, max(rating) AS rating
    FROM {PERSONAL_LINES} WHERE accepted GROUP BY ALL)"""

CHANGES = f"""(
    SELECT DISTINCT user_id, item_id, if(op = 'rate', rating, NULL) AS rating, rated_at, update_id FROM rating_updates
    WHERE (op = 'rate' AND {IS_VALID_RATING}) OR (op = 'remove' AND user_id IS NOT NULL AND item_id IS NOT NULL))"""

IS_LATEST_CHANGE = f"{row_number('user_id, item_id', 'rated_at DESC NULLS LAST, update_id DESC NULLS LAST')} = 1"

MERGED_RATINGS = f"""(
    FROM (FROM (FROM {CHANGES} UNION ALL SELECT *, NULL FROM {TRAIN}) QUALIFY {IS_LATEST_CHANGE}) WHERE rating IS NOT NULL)"""


def file_ratings(condition: str = "true") -> str:
    return f"""(
    SELECT user_id, item_id, max(rating) AS rating FROM {RATING_LINES}
    WHERE status = 'ok' AND {condition} GROUP BY ALL)"""


def _vectors(ratings: str) -> str:
    return f"""
    SELECT *, deviation / nullif(norm, 0) AS unit FROM (
        SELECT *, sqrt(sum(deviation * deviation) OVER (PARTITION BY user_id)) AS norm FROM (
            SELECT *, (rating - mean_rating) / CASE WHEN rating > mean_rating THEN 5 - mean_rating
                       WHEN rating < mean_rating THEN mean_rating - 1 ELSE 1 END AS deviation
            FROM {ratings} JOIN (
                SELECT user_id, count(*) AS n_ratings,
                       if(min(rating) = max(rating), min(rating), avg(rating)) AS mean_rating
                FROM {ratings} GROUP BY ALL) USING (user_id)))"""


def model(train: str = TRAIN, test: str = TEST, newcomers: str | None = None) -> str:
    """Build a WITH clause defining the `train`, `test`, `vectors`, `users`, `sharing` and `pairs` CTEs."""
    return f"""
WITH train AS {train},
test AS {test},
vectors AS ({_vectors("train")}),
own AS ({_vectors(newcomers) if newcomers else "FROM vectors"}),
users AS (SELECT user_id, n_ratings, mean_rating, max(norm) AS norm FROM own GROUP BY ALL),
sharing AS (
    SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_corated, round(sum(a.unit * b.unit), 9) AS cosine,
           count(*) / (max(a.n_ratings) + max(b.n_ratings) - count(*)) AS jaccard
    FROM own a JOIN vectors b USING (item_id) GROUP BY ALL),
pairs AS (FROM sharing WHERE {"true" if newcomers else "user_id <> neighbor_id"})"""


MODEL = model()


def neighbors(measure: str = "cosine", k: int | None = 30, min_overlap: int = 1) -> str:
    return f"""(FROM (
    SELECT user_id, {row_number("user_id", f"{measure} DESC, neighbor_id")} AS rank, neighbor_id, {measure} AS similarity
    FROM pairs WHERE {measure} IS NOT NULL AND n_corated >= {min_overlap}) {f"WHERE rank <= {k}" if k else ""})"""


_PREDICTION = """coalesce(mean_rating + coalesce(w, 0) * if(w > 0, 5 - mean_rating, mean_rating - 1),
                    (SELECT avg(rating) FROM train)) AS prediction"""


def predictions(neighbors_query: str, targets: str = "test") -> str:
    """Build a subquery adding `mean_rating`, weighted deviation `w`, `support` and `prediction` to the targets."""
    return f"""(
    SELECT t.*, mean_rating, w, support, {_PREDICTION}
    FROM {targets} t LEFT JOIN users USING (user_id) LEFT JOIN (
        WITH raters AS MATERIALIZED (
            SELECT t.user_id, item_id, v.user_id AS neighbor_id, deviation
            FROM {targets} t JOIN vectors v USING (item_id))
        SELECT user_id, item_id, sum(similarity * deviation) / nullif(sum(abs(similarity)), 0) AS w,
               count(*) FILTER (similarity > 0) AS support
        FROM raters LEFT JOIN {neighbors_query} USING (user_id, neighbor_id) GROUP BY ALL) USING (user_id, item_id))"""


PREDICTIONS = {
    "baseline": f"""(
    SELECT t.*, if(mean_rating IS NULL, NULL, item_deviation) AS w, {_PREDICTION}
    FROM test t LEFT JOIN users USING (user_id)
    LEFT JOIN (SELECT item_id, avg(deviation) AS item_deviation FROM vectors GROUP BY ALL) USING (item_id))""",
    "cosine": predictions(neighbors("cosine", None)),
    "jaccard": predictions(neighbors("jaccard", None)),
    "knn": predictions(neighbors()),
}

MEAN_PREDICTIONS = {
    "global_mean": "(SELECT *, (SELECT avg(rating) FROM train) AS prediction FROM test)",
    "user_mean": f"(SELECT *, 0 AS w, {_PREDICTION} FROM test LEFT JOIN users USING (user_id))",
}

MAE = "avg(abs(prediction - rating))"


def knn_sweep(measure: str) -> str:
    """Build a subquery returning `k`, `n_test`, `n_covered` and `mae` for each neighborhood size."""
    per_k_queries = (
        f"SELECT {k} AS k, count(*) AS n_test, count(w) AS n_covered, {MAE} AS mae "
        f"FROM {predictions(f'(FROM nearest WHERE rank <= {k})')}"
        for k in SWEEP_K_VALUES.split(", ")
    )
    return f"(WITH nearest AS {neighbors(measure, None)} {union(per_k_queries)})"


def candidates(k: int = 30) -> str:
    """Build a subquery predicting each user's rating for every catalog movie they haven't rated."""
    return f"""(
    SELECT user_id, item_id, title, round(prediction, 9) AS prediction, support FROM (
        SELECT *, {_PREDICTION} FROM (FROM users, movies) ANTI JOIN train USING (user_id, item_id)
        LEFT JOIN (
            SELECT n.user_id, item_id, sum(similarity * deviation) / nullif(sum(abs(similarity)), 0) AS w,
                   count(*) FILTER (similarity > 0) AS support
            FROM {neighbors(k=k)} n JOIN vectors v ON v.user_id = n.neighbor_id
            GROUP BY ALL) USING (user_id, item_id)))"""


def top_five(condition: str = "true", k: int = 30) -> str:
    return f"""(FROM (
    SELECT user_id, {row_number("user_id", "prediction DESC, item_id")} AS rank, item_id, title, prediction, support
    FROM {candidates(k)} WHERE {condition}) WHERE rank <= 5)"""


CORATED_STATS = """(
    SELECT (SELECT count(*) FROM users) AS n_users, count(*) AS n_pairs, min(n) AS corated_min, max(n) AS corated_max,
           avg(n) AS corated_mean, stddev_pop(n) AS corated_stddev, count(*) FILTER (n > 0) AS sharing_pairs,
           8 * sharing_pairs AS similarity_bytes
    FROM (SELECT coalesce(n_corated, 0) AS n
          FROM (SELECT a.user_id, b.user_id AS neighbor_id FROM users a, users b)
          LEFT JOIN sharing USING (user_id, neighbor_id)))"""
