"""Extracts that are made up for the tests: every name is invented, and the broken lines are broken on purpose.

Values come from small pools, so that ties, repeats, nulls and near misses are the rule.
"""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starlayer.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DATE,
    DELTAS,
    DEMOGRAPHICS,
    EXTRACT_SCHEMAS,
    FEED_LINES,
    INT,
    LOCATIONS,
    PRODUCTS,
    SALES,
    TEXT,
    TIMESTAMP,
)

IDS = [None, -(2**63), -1, 0, 2**63 - 1, *range(1, 60)]
CUSTOMER_NUMBERS = [
    None,
    "",
    " ",
    "k1 ",
    " K2",
    "É3",
    "é3",
    *[f"K{n}" for n in range(70)],
]
PRODUCT_NUMBERS = ["", "p1 ", " P2", *[f"P{n}" for n in range(12)]]
DATES = [
    None,
    date(1, 1, 2),
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(2024, 12, 31),
    date(9999, 12, 31),
]
TIMESTAMPS = [
    None,
    *[datetime(year, 1, 31, hour) for year in (2021, 2023, 2024) for hour in (0, 23)],
]
INTEGER_DATES = [
    *[
        None,
        0,
        -2023011,
        2023011,
        202301011,
        20230230,
        20231301,
        20230100,
        19000229,
        20500102,
        -(2**31),
    ],
    *[
        20230130,
        20230131,
        20230201,
        20231231,
        20240131,
        20240229,
        20240630,
        20240701,
        20250101,
        20250102,
    ]
    * 3,
]

VALUE_POOLS = {
    CUSTOMERS: [
        IDS,
        CUSTOMER_NUMBERS,
        [None, "", " ", "Ann", " ann ", "Ann", "ANN", "\tAnn", "Ян"],
        [
            None,
            " ",
            "A",
            "ab",
            "Miller",
            "miler ",
            "Müller",
            "Mill",
            "x" * 51,
            "𝒳" * 50,
            "�",
            "n/a",
            '"Q"',
        ],
        [None, "S", " m ", "Single", "\tS"],
        [None, "F", "m ", "x", ""],
        DATES,
    ],
    PRODUCTS: [
        IDS,
        [
            None,
            "",
            "A-B",
            *[
                f"{code}{n}"
                for code in ("AA-BB-", "aa-bb-", "AA-CC_")
                for n in PRODUCT_NUMBERS
            ],
        ],
        [None, "", "  ", " Tent", "tent", "Pot ", "y" * 60],
        [None, 0, -5, 7, 2**31 - 1],
        [None, "M ", "r", " S", "T", "?"],
        TIMESTAMPS,
        TIMESTAMPS,
    ],
    SALES: [
        [None, "", "o1", "O1 ", *[f"O{n}" for n in range(90)]],
        [None, "missing", *PRODUCT_NUMBERS],
        [*IDS, 70, 71],
        INTEGER_DATES,
        INTEGER_DATES,
        [*INTEGER_DATES, 10000101, 18991231, 99991231],
        [None, 0, -20, 20, 25, 2**31 - 1],
        [None, 0, -2, 1, 2, 2, 50_000],
        [None, 0, -10, 3, 10, 10, 10, 10, 30, 31, 50_000, -(2**31)],
    ],
    DEMOGRAPHICS: [
        [
            None,
            "NAS",
            "NASNASK1",
            " NASK1",
            *[
                f"{prefix}{n}"
                for prefix in ("NAS", "nas", "")
                for n in CUSTOMER_NUMBERS[1:]
            ],
        ],
        [
            None,
            date(1923, 12, 31),
            date(1924, 1, 1),
            date(2000, 2, 29),
            date(2025, 1, 1),
            date(2025, 1, 2),
        ],
        [None, "F", " female ", "MALE", "m", " ", "\tM"],
    ],
    LOCATIONS: [
        [None, "-", *[f"{n[:1]}-{n[1:]}" for n in CUSTOMER_NUMBERS[1:]]],
        [None, "", " ", "de", "Germany", "US ", "usa", "N/A", " Perú ", "perú", "\tDE"],
    ],
    CATEGORIES: [
        [None, "", "AA_BB", "aa_bb ", "ZZ_ZZ"],
        [None, "Camp", " Camp"],
        [None, "Tents", " Pots", " "],
        [None, "Yes", "yes ", " No"],
    ],
}
ROWS = {
    CUSTOMERS: 130,
    PRODUCTS: 110,
    SALES: 500,
    DEMOGRAPHICS: 110,
    LOCATIONS: 90,
    CATEGORIES: 6,
}

# Leading column values of the hot-key rows used to skew each table.
HOT_KEYS = {
    CUSTOMERS: (7,),
    PRODUCTS: (7, "AA-BB-P3"),
    SALES: ("O1", "P3", 7),
    DEMOGRAPHICS: ("NASK1",),
    LOCATIONS: ("K-5",),
}

# Valid and invalid boundary values for CSV fields of each data type.
EDGE_CASE_FIELDS = {
    TEXT: ["z" * 50, "z" * 51, "𝒳" * 50, "NULL", '"a', "a\rb", "\\", "a,b"],
    INT: [
        "+7",
        "-0",
        "007",
        "2147483648",
        "-2147483648",
        " 1",
        "1.0",
        "1e3",
        "٣",
        "-",
        "1\r\r",
    ],
    BIGINT: [
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "1",
        "1 ",
        "1L",
        "0x1",
    ],
    DATE: [
        "2024-02-29",
        "2023-02-29",
        "0001-01-01",
        "0000-01-01",
        "2024-2-9",
        "2024-01-01 00:00:00",
        "1582-10-10",
    ],
    TIMESTAMP: [
        "2024-02-29 23:59:59",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
    ],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all extracts, including the deltas and the archive of CSV lines."""
    rng = random.Random(seed)

    def sample_rows(name: str, count: int) -> list[tuple]:
        rows = [tuple(map(rng.choice, VALUE_POOLS[name])) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    tables = {name: sample_rows(name, count) for name, count in ROWS.items()}
    archive = [
        ("other.csv", 2, "unknown_feed", "a,b"),
        ("header only.csv", 1, SALES, "anything"),
    ]
    for name, rows in tables.items():
        lines = [
            to_csv_line(row)
            for row in rows
            if all(len(str(value)) <= 50 for value in row)
        ]
        for file_index, file_name in enumerate(
            (f"{name}.csv", f"_{name} +%41 [é].csv")
        ):
            body = [
                *lines[file_index::2],
                "",
                " ",
                *[_generate_edge_case_line(name, rng) for _ in range(8)],
            ]
            rng.shuffle(body)
            header, ending = rng.choice(["", "A,B", body[0]]), rng.choice(["", "\r"])
            archive += [
                (file_name, line_no, name, line + ending)
                for line_no, line in enumerate([header, *body], 1)
            ]
    return (
        tables
        | {delta: sample_rows(name, 25) for name, delta in DELTAS.items()}
        | {FEED_LINES: archive}
    )


def generate_skewed_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the tables of ``generate_edge_case_tables`` with added key skew.

    A third of each table in ``HOT_KEYS`` shares one key, and half of those rows are duplicates of a single row.
    """
    tables = generate_edge_case_tables(seed)
    for name, key in HOT_KEYS.items():
        hot_rows = [(*key, *row[len(key) :]) for row in tables[name][::4]]
        tables[name] += hot_rows + hot_rows[:1] * len(hot_rows)
    return tables


def _generate_edge_case_line(table_name: str, rng: random.Random) -> str:
    fields = [""] * len(BRONZE_SCHEMAS[table_name])
    position = rng.randrange(len(fields))
    fields[position] = rng.choice(
        EDGE_CASE_FIELDS[BRONZE_SCHEMAS[table_name][position].dataType]
    )
    return ",".join(fields)


def to_csv_line(row: tuple) -> str:
    """Format a row as the source systems do: comma-separated and unquoted, with nulls as empty fields."""
    return ",".join("" if value is None else str(value) for value in row)


def write_extracts(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all extracts to ``folder`` as Parquet and return its path. Extracts missing from ``tables`` are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in EXTRACT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_feed_file(
    source_dir: Path, feed: str, file_name: str, lines: list[str]
) -> None:
    """Write a CSV file containing a header followed by ``lines`` to the feed's folder."""
    (source_dir / feed).mkdir(parents=True, exist_ok=True)
    (source_dir / feed / file_name).write_bytes(
        "\r\n".join([",".join(BRONZE_SCHEMAS[feed].names), *lines]).encode()
    )
