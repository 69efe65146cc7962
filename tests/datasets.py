"""Small input tables for tests. All values, including the corrupt text, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from clickcast.schemas import ATTRIBUTES, TABLES

CLICK_HEADER = "USRID\tEVT_LBL\tOCC_TIM\tTCH_TYP"
PROFILE_HEADER = "\t".join(["USRID", *[name.upper() for name in ATTRIBUTES]])

LABELS = [
    *["9-1-1", "10-1-2", "10-2-3", "57-2-4"] * 4,
    *[None, "", "-", "-1-1", "57", "57--4", "57-2-", "57-2-4-8"],
    *[" 57-2-4 ", "057-2-4", "５７-2-4"],
    *["promo-1-1", "Promo-1-1"],
    *["a.b`c-1-1", "it's\\-1-1", '"x,y"-首页-é', "\U0001f600-1", "￮-1"],
    *["line\nbreak-1-1", "cr\r-1-1\r\n"],
]
TIMES = [
    None,
    datetime(1970, 1, 1),
    datetime(2018, 2, 28, 23, 59, 59, 999999),
    datetime(2018, 3, 1),
    datetime(2018, 3, 11, 1, 59, 59, 900000),
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 3, 11, 3, 0, 0, 100000),
    datetime(2018, 3, 31, 23, 59, 59, 999999),
    datetime(2018, 4, 1),
    datetime(2019, 3, 15),
]
ID_TEXTS = [
    "",
    " 7",
    "7 ",
    "-7",
    "+7",
    "7.0",
    "٧",
    "007",
    "9" * 18,
    "9" * 19,
    "7\r",
    "7\n",
]
TIME_TEXTS = [
    *[
        "",
        "2018-03-04",
        "2018-3-4 1:02:03",
        "2018-03-04T01:02:03",
        " 2018-03-04 01:02:03",
    ],
    *[
        "2018-02-29 00:00:00",
        "2016-02-29 00:00:00",
        "2018-03-04 24:00:00",
        "2018-03-04 23:59:60",
    ],
    *[
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ],
    *["2018-03-11 02:30:00", "2018-03-04 01:02:03.5", "2018-13-01 00:00:00"],
    "2018-03-04 01:02:03\r",
]
NUMBER_TEXTS = [
    *["", " ", ".5", "5.", "+2", "-4E2", " 1.5 ", "-0", "1e-999", "1e999"],
    *["nan", "inf", "Infinity"],
    *[
        "0,75",
        "0.5d",
        "1f",
        "0x10",
        ".",
        "e5",
        "1e",
        "1.2.3",
        "--1",
        "１",
        " 1",
        "1_000",
        "1\n",
    ],
]
FLAG_TEXTS = ["", " 1", "0 ", "1.0", "2", "01", "true", " 1"]


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``folder``; any not in ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_file_rows(file_id: int, *lines: str) -> list[tuple]:
    """Build the ``(file_id, line_no, line)`` rows for one delivered file."""
    return [(file_id, line_no, line) for line_no, line in enumerate(lines, start=1)]


def _random_timestamp(rng: random.Random) -> datetime:
    start = datetime(
        2018, 3, rng.choice([1, 2, 3, 7, 10, 11, 18, 19, 25, 26, 29, 30, 31])
    )
    return start + timedelta(
        hours=rng.randrange(24), seconds=rng.choice([0, 1, 59, 60, 3599])
    )


def _make_log_rows(rng: random.Random, users: range) -> list[tuple]:
    rows = []
    for user in [None, *users]:
        for _ in range(300 if user == users[0] else rng.choice([0, 0, 1, 2, 3, 12])):
            timestamp = (
                rng.choice(TIMES) if rng.random() < 0.2 else _random_timestamp(rng)
            )
            rows.append(
                (user, rng.choice(LABELS), timestamp, rng.choice([None, "", "0", "1"]))
            )
    unlabelled = [(users[-1] + 1, None, datetime(2018, 3, 5), None)]
    return rows + rng.sample(rows, 30) + unlabelled


def make_skewed_log() -> list[tuple]:
    """Build a skewed log in which user 0 has about half of the clicks, spread across all hours."""
    rng = random.Random(5)
    start = datetime(2018, 3, 1)
    timestamps = (
        start + timedelta(seconds=rng.randrange(31 * 86400)) for _ in range(20_000)
    )
    return [
        (rng.choice([0, rng.randrange(500)]), rng.choice(LABELS), ts, "0")
        for ts in timestamps
    ]


def _make_profile_rows(
    rng: random.Random, users: range, extra_category: float
) -> list[tuple]:
    edge_values = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
    choices = {
        "v2": [-0.0, 0.0, 1.5, None],
        "v4": [None, math.nan],
        "v5": [-2.0, 10.0, 9.0, extra_category, math.inf],
        "v9": [None],
        "v19": [0.1, 0.1, 0.1, None],
        "v20": [0.0, 0.0, 0.0, 1.0],
    }

    def sample_value(name: str) -> float | None:
        if name in choices:
            return rng.choice(choices[name])
        return (
            rng.choice(edge_values) if rng.random() < 0.2 else round(rng.gauss(0, 2), 1)
        )

    return [
        (user, *map(sample_value, ATTRIBUTES)) for user in rng.sample(users, len(users))
    ]


def _make_delivery_rows(
    rng: random.Random, header: str, records: list[list[str]]
) -> list[tuple]:
    """Distribute ``records`` across files that cover header variants and malformed lines."""
    column_names = header.split("\t")
    rng.shuffle(records)
    lines = ["\t".join(fields) for fields in records]
    malformed_lines = [
        "",
        "\r",
        lines[0].replace("\t", ","),
        lines[1] + "\textra",
        lines[2] + "\t",
    ]
    rows = [
        *make_file_rows(
            1, header, *lines[::2], *malformed_lines, "\t".join(records[3][:-1])
        ),
        *make_file_rows(
            2,
            *[
                "\t".join(reversed(fields)) + "\r"
                for fields in [column_names, *records[1::2]]
            ],
        ),
        *make_file_rows(3, header),
        *make_file_rows(4, header, *lines[:3])[1:],
        *make_file_rows(5, header.lower(), *lines[:3]),
        *make_file_rows(6, f"{header}\tUSRID", f"{lines[0]}\t1"),
        *make_file_rows(
            7, f"NOTE\t{header}", lines[0], *[f"x\t{line}" for line in lines[:8]]
        ),
        (8, 0, lines[0]),
        (1, 10**12, lines[5]),
    ]
    return rows + rng.sample(rows, 12) + rows[:1]
