"""Synthetic dirty data for every input table of a small rating service."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tastegraph.sources.tables import SCHEMAS
from tests.samples import make_arrow_table, make_edge_case_ratings


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every table, including nulls, duplicate rows and keys, late-arriving rows and unknown IDs."""
    rng = random.Random(5)

    def random_timestamp() -> datetime:
        return datetime(2024, 12, 29) + timedelta(hours=12 * rng.randrange(10))

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_id() -> int | None:
        return maybe_null(rng.randrange(55))

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    def make_rating_log(seed: int) -> list[tuple]:
        ratings = [
            (*pair, rating)
            for pair, rating in make_edge_case_ratings(
                seed, n_users=50 + 4 * seed
            ).items()
        ]
        ratings += [
            (user, item, rng.choice([0.0, 3.0, 4.5]))
            for user, item, _ in rng.sample(ratings, 40)
        ]
        ratings += [
            (random_id(), random_id(), rating)
            for rating in 5 * [None, math.nan, math.inf, 2.0]
        ]
        return with_duplicates(
            [
                (*row, maybe_null(random_timestamp()), random_timestamp())
                for row in ratings
            ]
        )

    lines = [
        f"{user}\t{item}\t{rating}\t0" for user, item, rating, *_ in make_rating_log(2)
    ] + ["", "1,2,3"]
    titles = [
        b"",
        b"|",
        b"|Same|x",
        "|Café".encode(),
        "|Café |".encode("iso-8859-1"),
        b"x|y",
    ]
    return {
        "ratings": make_rating_log(0),
        "new_ratings": make_rating_log(1),
        "movies": [
            (item, rng.choice([None, "", "Same", f" Film {item}"]))
            for item in range(3, 45)
        ],
        "rating_lines": [
            (line_no, f"part-{line_no // 50}", line)
            for line_no, line in enumerate(lines)
        ],
        "movie_lines": [
            (line_no, b"%d%s" % (rng.randrange(55), rng.choice(titles)))
            for line_no in range(80)
        ],
        "score_requests": with_duplicates(
            [
                (i, random_id(), random_id(), maybe_null(random_timestamp()))
                for i in range(300)
            ]
        ),
        "list_requests": with_duplicates(
            [
                (
                    i,
                    rng.choice([*"1112223", "01", None]),
                    random_id(),
                    random_id(),
                    None,
                )
                for i in range(60)
            ]
        ),
        "orders": [(order, random_id()) for order in range(80)],
        "lineitem": with_duplicates(
            [
                (
                    rng.randrange(90),
                    random_id(),
                    rng.choice([None, math.nan, 0.0, 7.0, 30.0, 41.0]),
                )
                for _ in range(300)
            ]
        ),
        "part": [(part, maybe_null(f"part {part % 7}")) for part in range(50)],
    }


def append_rows(base_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
    )
