"""CLI entry point: `python -m tastemesh <job> ...` runs an end-to-end job or a predefined query."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import reports
from tastemesh.queries.catalog import QUERIES
from tastemesh.session import build_session
from tastemesh.sources.lines import has_single_owner
from tastemesh.sources.reports import as_json
from tastemesh.sources.store import StoredTable

MAX_DISPLAY_ROWS = 20
DOCUMENT_BUILDERS = {
    reports.similarity_report: reports.similarity_document,
    reports.knn_report: reports.knn_document,
    reports.personal_recommender: reports.personal_document,
}


def run_query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query, saving its tables and `result` to the output folder if one is given."""
    query = QUERIES[name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = query(spark, tables, output) if accepts_output else query(spark, tables)
    if output is None:
        return result
    schema = ", ".join(f"{column} {dtype}" for column, dtype in result.dtypes)
    return StoredTable(spark, f"{output}/result", schema).replace(result).read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemesh", description="Neighbourhood collaborative filtering on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job_parser(name: str, job) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.set_defaults(job=job)
        return command

    def add_report_parser(name: str, job) -> argparse.ArgumentParser:
        command = add_job_parser(name, job)
        command.add_argument(
            "--json", dest="report_path", help="where to write the JSON report"
        )
        command.add_argument(
            "--quarantine", dest="quarantine_path", help="where to keep rejected lines"
        )
        return command

    for name, job in (
        ("similarity", reports.similarity_report),
        ("knn", reports.knn_report),
    ):
        command = add_report_parser(name, job)
        command.add_argument(
            "--train",
            dest="train_path",
            required=True,
            help="rating file or folder to learn from",
        )
        command.add_argument(
            "--test",
            dest="test_path",
            required=True,
            help="rating file or folder to predict",
        )
        command.add_argument(
            "--train-lines", type=int, help="fail unless train has this many lines"
        )
        command.add_argument(
            "--test-lines", type=int, help="fail unless test has this many lines"
        )
        command.add_argument("--baseline-mae", type=float, help="the error to beat")

    command = add_report_parser("recommend", reports.personal_recommender)
    command.add_argument(
        "--data", dest="ratings_path", required=True, help="rating file or folder"
    )
    command.add_argument(
        "--personal",
        dest="personal_path",
        required=True,
        help="personal file or folder",
    )
    command.add_argument(
        "--owner",
        type=int,
        help="user id for personal files outside of user_id=<id> folders",
    )
    command.add_argument(
        "--data-lines",
        dest="rating_lines",
        type=int,
        help="fail unless data has this many lines",
    )
    command.add_argument(
        "--personal-lines",
        type=int,
        help="fail unless the personal files have this many lines",
    )

    command = add_job_parser("query", run_query)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("--tables", required=True, help="folder of the input tables")
    command.add_argument(
        "--output", help="folder for the result and for the tables that the query keeps"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    result = job(spark := build_session(), **args)
    if job is reports.personal_recommender:
        is_single_document = has_single_owner(
            spark, args["personal_path"], args.get("owner")
        )
    else:
        is_single_document = job in DOCUMENT_BUILDERS
    if is_single_document:
        print(as_json(DOCUMENT_BUILDERS[job](result)))
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


if __name__ == "__main__":
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tastemesh").setLevel(logging.INFO)
    main()
