"""Input tables for the tests. All rows, including the malformed lines, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastemesh.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LOWEST, HIGHEST = -(2**63), 2**63 - 1
MIDNIGHT = datetime(2024, 7, 1, tzinfo=UTC)
BEFORE_MIDNIGHT = MIDNIGHT - timedelta(microseconds=1)
LATER = MIDNIGHT + timedelta(days=200)


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[tuple]], base_dir: str | None = None
) -> str:
    """Write all input tables as Parquet, appending the given rows to those from `base_dir` if provided."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = to_arrow_table(name, rows_by_table.get(name, []))
        if base_dir:
            table = pa.concat_tables(
                [pq.read_table(f"{base_dir}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def edge_case_rows() -> dict[str, list[tuple]]:
    """Return rows covering boundary IDs, ties, ratings between half-star steps, nulls and malformed text."""
    identical_profile_ratings = [
        (user, movie, rating, BEFORE_MIDNIGHT)
        for user in (LOWEST, -1, 0, HIGHEST - 1, HIGHEST)
        for movie, rating in ((LOWEST, 5.0), (0, 1.0), (58, 3.7))
    ]
    train = [
        *identical_profile_ratings,
        (HIGHEST, HIGHEST, 4.2, None),
        (
            HIGHEST,
            HIGHEST - 1,
            2.0,
            datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
        ),
        *[(1, movie, 3.3, MIDNIGHT) for movie in (0, 58, 131)],
        *[(2, movie, 5.0, MIDNIGHT) for movie in (0, HIGHEST)],
        *[(3, -5, 1.0, None), (3, -6, 4.0, None)],
        *[(4, 0, rating, MIDNIGHT) for rating in (2.0, 4.0, 4.0)],
        *[
            (4, 0, 5.0, None),
            (4, 0, float("nan"), LATER),
            (4, 58, 3.0, None),
            (4, 131, 2.0, None),
        ],
        *[
            (None, 0, 3.0, None),
            (5, None, 3.0, None),
            (5, 0, None, None),
            (5, 0, float("-inf"), None),
            (None,) * 4,
        ],
    ]
    test = [
        *[
            (user, HIGHEST, 4.0, MIDNIGHT)
            for user in (LOWEST, -1, 1, 2, 3, 4, -7, HIGHEST)
        ],
        *[
            (-1, HIGHEST - 1, 1.5, None),
            (-1, 0, 2.0, BEFORE_MIDNIGHT),
            (-7, -9, 5.0, LATER),
            (4, -9, 5.0, LATER),
        ],
        *[(0, HIGHEST, 0.0, None)] * 2,
        (None, None, 3.0, LATER),
    ]
    updates = [
        *[(-1, 4, 0, "remove", 3.0, MIDNIGHT)] * 2,
        (-2, 4, 0, "rate", 1.0, MIDNIGHT),
        (-3, 4, 58, "rate", 5.0, None),
        *[(-4, 3, -5, "remove", None, None), (-5, 3, -6, "remove", None, LATER)],
        *[
            (-6, 1, 0, "rate", 4.0, BEFORE_MIDNIGHT),
            (-7, 6, 0, "rate", 4.5, MIDNIGHT),
            (-8, 2, 0, "rate", 2.0, LATER),
        ],
        *[
            (-9, 0, 58, "rate", 3.7, LATER),
            (-10, 0, 0, None, 3.0, LATER),
            (HIGHEST, 0, 0, "rate", None, LATER),
        ],
    ]
    rating_lines = [
        *[
            f"{LOWEST}\t{HIGHEST}\t5",
            f"{LOWEST}\t58\t1.25",
            f"{HIGHEST + 1}\t1\t3",
            "+07\t -0 \t 04.50 \t",
            "7\t58\t1",
        ],
        *[
            "",
            " ",
            "\t\t",
            "1\t2",
            "1\t2\t3.",
            "1\t2\t+3",
            "1\t2\t3e0",
            '"1"\t2\t3',
            "١\t2\t3",
            "1\t2\t5.01",
        ],
    ]
    personal_lines = {
        7: [
            '0,"Comma, The ""Sequel""",5',
            "58, Plain ,1",
            f'{HIGHEST},"  padded  "',
            f"{HIGHEST},",
            "131,é,",
            "131,z",
        ],
        8: ["0,Only unrated,", "58,,", '131,"",'],
        9: [
            "0;Semicolons;4",
            "",
            "item,title,rating",
            '0,"unclosed,3',
            "0,a,b,4",
            "0,Seven,7",
            "58",
        ],
        LOWEST: ["0,Rated twice,2", "0,Rated twice,4", "0,And unrated,"],
    }
    return {
        "train_ratings": train,
        "test_ratings": test,
        "rating_updates": [(*update, LATER) for update in updates],
        "movies": [
            (LOWEST, None),
            (-5, ""),
            (0, ' "Quoted", back\\slash\n🎬 '),
            (HIGHEST, "null"),
            (-9, "\x00\t"),
        ],
        "rating_lines": [
            (f"007 {dataset}=%2F+ü🎬.tsv", dataset, line_number, line)
            for dataset in ("train", "test", "Train ", "")
            for line_number, line in enumerate(rating_lines, 1)
        ],
        "personal_lines": [
            (f"{user}", user, line_number, line)
            for user, lines in personal_lines.items()
            for line_number, line in enumerate(lines, 1)
        ],
        "deliveries": [
            ("7", 6),
            ("8", 2),
            ("9", None),
            ("never sent", 0),
            ("lost", 3),
            ("7 ", -1),
        ],
    }


def skewed_rows() -> dict[str, list[tuple]]:
    """Return skewed data: two popular movies, two users who rated most movies and many identical rating profiles."""
    rng = random.Random(7)
    movies, users = range(1, 401), range(10, 410)

    def random_rating() -> float:
        return float(rng.randint(1, 5))

    ratings = [
        (heavy_user, movie, random_rating())
        for heavy_user in (200_000, 5)
        for movie in movies
        if movie < 3 or rng.random() < 0.9
    ]
    for user in users:
        long_tail = rng.sample(movies[2:], rng.choice([0, 0, 1, 1, 2, 6]))
        popular = [
            movie
            for movie, probability in ((1, 0.55), (2, 0.3))
            if rng.random() < probability
        ]
        ratings += [
            (user, movie, random_rating())
            for movie in popular
            + long_tail
            + ([] if popular else rng.sample(movies[2:], 2))
        ]
    identical_users = range(500, 560)
    ratings += [
        (user, movie, 1.0 + movie % 5)
        for user in identical_users
        for movie in (1, 2, 7, 9)
    ]
    held_out = [
        (user, movie, random_rating())
        for user in users
        for movie in (rng.choice([1, 2]), rng.choice(movies))
    ]
    held_out += [
        (user, rng.choice([7, 8]), random_rating()) for user in identical_users
    ]
    held_out += [(5, movie, random_rating()) for movie in movies[::3]]
    updates = [
        (user, movie, rng.choice(["rate", "remove"]), random_rating())
        for user, movie, _ in rng.sample(ratings, 25)
    ]
    updates += [
        (user, movie, "remove", None) for user, movie, _ in ratings if 10 <= user < 14
    ]
    updates += [(1000, 1, "rate", 5.0), (1000, 3, "rate", 1.0)]
    personal_pairs = [(user, movie) for user in (5, 10, 999) for movie in movies[:90]]
    return {
        "train_ratings": [(*rating, MIDNIGHT) for rating in ratings],
        "test_ratings": [(*rating, LATER) for rating in held_out],
        "rating_updates": [
            (update_id, *update, LATER, LATER)
            for update_id, update in enumerate(updates)
        ],
        "movies": [(movie, f"Movie {movie}") for movie in movies if movie % 50],
        "rating_lines": [
            ("all.tsv", "train", line_number, "\t".join(map(str, row)))
            for line_number, row in enumerate(ratings)
        ],
        "personal_lines": [
            (
                f"{user}.csv",
                user,
                movie,
                f"{movie},Movie {movie},{random_rating() if movie < 12 else ''}",
            )
            for user, movie in personal_pairs
        ],
    }
