"""Queries that run each corpus operator, with production settings, on a full table in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and
`pages` (page_id, url, html). Queries return digests in place of large operator outputs.
Each `*_SQL` constant is a brute-force DuckDB reference implementation of the preceding query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    transform,
)

from tastemesh.llm import bpe, packing, warc
from tastemesh.llm.html_extraction import extract_main_text
from tastemesh.llm.jaccard_join import jaccard_components
from tastemesh.llm.line_dedup import dedup_lines
from tastemesh.llm.quality import STATISTICS, apply_quality_rules
from tastemesh.llm.search import InvertedIndex
from tastemesh.llm.secret_scan import PATTERNS, scan_secrets
from tastemesh.llm.tokens import tokenizer_path
from tastemesh.llm.toxicity import fit_toxicity
from tastemesh.plans.staging import scratch_path, stage
from tastemesh.sources.filesystem import file_size

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
N_FOLDS = 5
# Typical Parquet row group size, and the minimum compressed input size that justifies a separate task.
ROW_GROUP_BYTES = 128 * 2**20
MIN_TASK_BYTES = 2**20

# Use row numbers as a surrogate key because ids may be null or duplicated.
DOCUMENT_WORDS_SQL = r"""
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(source, '') AS host, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS word_list, len(word_list) AS n_words
    FROM documents
),
words AS (SELECT row_no, n_words, unnest(word_list) AS word, generate_subscripts(word_list, 1) AS place FROM texts)"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning a single small file because one row group would otherwise use only one core."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    files = df.inputFiles()
    if len(files) != 1 or (size := file_size(spark, files[0])) > ROW_GROUP_BYTES:
        return df
    n_partitions = min(size // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism)
    return df.repartition(n_partitions) if n_partitions > 1 else df


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 90% Jaccard similarity threshold on three-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir), width=3, percent=90)


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE {DOCUMENT_WORDS_SQL},
spelled AS (
    SELECT row_no, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own) AS shingle
    FROM words WINDOW own AS (PARTITION BY row_no ORDER BY place) QUALIFY place = 1 OR place + 2 <= n_words
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM spelled
),
sizes AS (SELECT row_no, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL),
pairs AS (
    SELECT x.row_no AS a, y.row_no AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.row_no <> y.row_no GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * shared >= 90 * (x.size + y.size - shared)
),
reached AS (SELECT row_no, doc_id FROM texts UNION SELECT b, doc_id FROM reached JOIN links ON a = row_no)
SELECT doc_id, size AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.row_no = sizes.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE a = row_no) AS n_links
FROM sizes"""


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    return bpe.encode(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, within two edits or 5% of the length."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's size, digest and type."""
    archive_dir = archive_dir or scratch_path(spark)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    digests = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records = stage(
        warc.read_archives(spark, archive_dir)
        .withColumns(digests)
        .drop("payload", "url", "date")
    )
    return warc.resolve_revisits(records, *digests).select(
        "page_id", *digests, "record_type", "refers_to"
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
),
records AS (
    SELECT *, payload_bytes >= 1000 AND rank() OVER alike > 1 AS is_revisit, first(page_id) OVER alike AS response_id
    FROM payloads WINDOW alike AS (PARTITION BY payload_digest ORDER BY page_id DESC NULLS LAST, url DESC NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, response_id, NULL) AS refers_to
FROM records"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding template boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. A fifth of the ids is `held_out` from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % N_FOLDS == 0, lit(False))
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches in the corpus for the full text of each document whose id is divisible by 100."""
    docs = read_corpus_table(spark, data_dir)
    return InvertedIndex.build(docs).search(
        docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return the sequence and offset of each document piece."""
    return packing_manifest(read_corpus_table(spark, data_dir), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document pieces to sequences of `SEQUENCE_TOKENS` tokens, replacing their token ids with a checksum."""
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    return packing.assign_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate counts (detected per source) and `kept` flag."""
    results = apply_quality_rules(read_corpus_table(spark, data_dir))
    return results.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


QUALITY_VERDICTS_SQL = rf"""
WITH {DOCUMENT_WORDS_SQL},
phrases AS (
    SELECT row_no, place,
        string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS five
    FROM words QUALIFY place + 4 <= n_words
),
repeated AS (SELECT row_no, place FROM phrases QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1),
covered AS (SELECT row_no, unnest(range(place, place + 5)) AS place FROM repeated),
lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        lower(regexp_replace(line, '[^\pL\pM\pN]+', '', 'g')) AS normalised
    FROM (SELECT row_no, host, sha256(text) AS digest, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE line_words > 0
),
removed AS (
    SELECT row_no, line_words FROM lines WHERE regexp_matches(line, '[\pL\pN]')
    QUALIFY count(DISTINCT digest) OVER (PARTITION BY host, normalised)
        > greatest(4, 0.005 * count(DISTINCT digest) OVER (PARTITION BY host))
        OR (length(normalised) >= 20 AND count(DISTINCT digest) OVER (PARTITION BY host, normalised) > 10)
),
measured AS (
    SELECT doc_id, n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        (SELECT count(*) - count(DISTINCT line) FROM lines WHERE row_no = own.row_no) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM covered WHERE row_no = own.row_no) AS n_repeat_words,
        (SELECT count(*) FROM removed WHERE row_no = own.row_no) AS n_removed_lines,
        (SELECT coalesce(sum(line_words), 0)::BIGINT FROM removed WHERE row_no = own.row_no) AS n_removed_words
    FROM texts own
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 100 * (n_words - n_removed_words) >= greatest(100 * 10, 20 * n_words) AS kept,
    n_removed_lines, n_removed_words
FROM measured"""
