"""Line-based readers for rating files and personal files that preserve malformed lines verbatim.

A rating file has `user<TAB>movie<TAB>rating`, optionally followed by extra fields. A personal file belongs to
one owner and has `movie,title` or `movie,title,rating`, where the rating may be empty.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    regexp_extract,
    size,
    split,
    trim,
    when,
)

from tastemesh.functions.fields import parse_id, parse_rating, parse_title
from tastemesh.functions.shapes import with_non_inlined_columns
from tastemesh.sources import filesystem

LINE_SCHEMA = "line string"

# A path to a text file or directory, or a DataFrame with `file_name`, `line` and any partition columns.
type LineSource = str | DataFrame

# Movie, title and optional rating. A title is quoted, with inner quotes doubled, or has no comma.
PERSONAL_LINE_PATTERN = (
    r'\A([^,]*+),( *+"(?:[^"]++|"")*+" *+| *+(?!")[^,]*+)(?:,([^,]*+))?\z'
)


def _with_file_name(lines: DataFrame) -> DataFrame:
    df = (
        lines
        if "file_name" in lines.columns
        else lines.withColumn("file_name", col("_metadata.file_name"))
    )
    # Spark reads an empty partition value as null.
    return df.fillna("")


def read_lines(
    spark: SparkSession, path: LineSource, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a text file or directory into `line` and `file_name` columns. A DataFrame is returned unchanged.

    `partition_cols` are DDL definitions, such as `"user_id bigint"`, of columns read from `name=value` directories.
    """
    if isinstance(path, DataFrame):
        return path
    schema = ", ".join([LINE_SCHEMA, *partition_cols])
    if not partition_cols or filesystem.glob_exists(spark, f"{path}/*=*"):
        return _with_file_name(spark.read.schema(schema).text(path))
    if read_lines(spark, path).inputFiles():
        raise ValueError(
            f"The files in {path} must lie in name=value folders for: {', '.join(partition_cols)}."
        )
    return spark.createDataFrame([], schema).withColumn("file_name", lit(""))


def stream_lines(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str] = (),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines from files as they arrive in a directory; see `read_lines`."""
    reader = spark.readStream.schema(", ".join([LINE_SCHEMA, *partition_cols]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_name(reader.text(path))


def has_single_owner(
    spark: SparkSession, path: LineSource, owner_id: int | None = None
) -> bool:
    """Return whether the personal lines have one owner: `owner_id` is given or `path` is a single file."""
    return owner_id is not None or (
        isinstance(path, str) and filesystem.is_file(spark, path)
    )


def read_personal_lines(
    spark: SparkSession, path: LineSource, owner_id: int | None = None
) -> DataFrame:
    """Read personal lines with their owner's `user_id`. A single owner gets `owner_id`, or 0 if it is omitted.

    Multiple owners are read from `user_id=<owner>` partitions or a DataFrame; prefer the latter for many owners.
    """
    if has_single_owner(spark, path, owner_id):
        return read_lines(spark, path).withColumn(
            "user_id", lit(owner_id or 0).cast("bigint")
        )
    return read_lines(spark, path, ["user_id bigint"])


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add `user_id`, `item_id`, `rating`, `status` and `accepted`; parsed values are null for rejected lines."""
    fields = col("fields")
    parsed_cols = {
        "user_id": parse_id(get(fields, 0)),
        "item_id": parse_id(get(fields, 1)),
        "rating": parse_rating(get(fields, 2)),
    }
    status = (
        when(size(fields) < 3, "too_few_fields")
        .when(col("user_id").isNull() | col("item_id").isNull(), "bad_id")
        .when(col("rating").isNull(), "bad_rating")
        .otherwise("ok")
    )
    parsed = with_non_inlined_columns(
        with_non_inlined_columns(lines, fields=split("line", "\t", 4)), **parsed_cols
    )
    return _with_validation_result(
        parsed.withColumn("status", status), col("status") == "ok", parsed_cols
    ).drop("fields")


def parse_personal_lines(lines: DataFrame) -> DataFrame:
    """Add `item_id`, `title`, `rating` and `accepted`; parsed values are null for rejected lines."""
    fields = array(
        *(regexp_extract("line", PERSONAL_LINE_PATTERN, group) for group in (1, 2, 3))
    )
    item, title, rating = (col("fields")[index] for index in range(3))
    parsed_cols = {
        "item_id": parse_id(item),
        "title": parse_title(title),
        "rating": parse_rating(rating),
    }
    is_valid = col("item_id").isNotNull() & (
        col("rating").isNotNull() | (trim(rating) == "")
    )
    return _with_validation_result(
        with_non_inlined_columns(
            with_non_inlined_columns(lines, fields=fields), **parsed_cols
        ),
        is_valid,
        parsed_cols,
    ).drop("fields")


def _with_validation_result(
    parsed: DataFrame, is_valid: Column, parsed_cols: Iterable[str]
) -> DataFrame:
    validated = parsed.withColumn("accepted", is_valid)
    return validated.withColumns(
        {name: when(col("accepted"), col(name)) for name in parsed_cols}
    )


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    """Return the valid ratings from parsed rating or personal lines, with their `file_name`."""
    return parsed.filter(col("rating").isNotNull()).select(
        "file_name", "user_id", "item_id", "rating"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their `file_name` and `status`."""
    status = col("status") if "status" in parsed.columns else lit("malformed")
    return parsed.filter(~col("accepted")).select(
        "file_name", "line", status.alias("status")
    )


def write_rating_files(
    ratings: DataFrame, output_dir: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write ratings as tab-separated files to a new directory."""
    ratings.select("user_id", "item_id", "rating", *partition_cols).write.partitionBy(
        *partition_cols
    ).csv(output_dir, sep="\t")
