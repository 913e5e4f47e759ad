"""Builders for small test tables. All names, addresses and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from voltscope.registry.rules import SEGMENTS
from voltscope.registry.schema import (
    FEED_SCHEMA,
    REGISTRY_COLUMNS,
    REGISTRY_SCHEMA,
    TITLES,
)

HEADER = ",".join(TITLES.values())
ARROW_SCHEMAS = {
    "registrations": to_arrow_schema(REGISTRY_SCHEMA),
    "registry_feed": to_arrow_schema(FEED_SCHEMA),
    "registry_text": pa.schema(
        [("row_id", pa.int64()), *((name, pa.string()) for name in REGISTRY_COLUMNS)]
    ),
    "registry_lines": pa.schema(
        [
            ("line_id", pa.int64()),
            ("file_name", pa.string()),
            ("line_text", pa.string()),
        ]
    ),
}

_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NaN",
    "Alder",
    "ALDER",
    " Alder",
    "Straße",
    "STRASSE",
    'a,"b"',
]
_EDGE_CASE_NAMES += ["étoile", "ÉTOILE", "～", "\U0001f697", "back\\slash"]
_EDGE_CASE_VALUES = {
    "registered_on": [None, date(2019, 12, 31), date(2020, 2, 29), date(2020, 6, 1)],
    "county": _EDGE_CASE_NAMES,
    "city": _EDGE_CASE_NAMES,
    "postal_code": [None, "", "00123", "00123-4"],
    "model_year": [None, 0, 999, 2015, 2018, 2021, 2024],
    "make": _EDGE_CASE_NAMES,
    "model": _EDGE_CASE_NAMES,
    "ev_type": [None, "", "BEV", SEGMENTS["BEV"].lower(), *2 * list(SEGMENTS.values())],
    "electric_range": [None, 0, -1, -7, 1, 20, 35, 100, 110, 120, 215, 999],
    "base_msrp": [
        None,
        0.0,
        -0.0,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        0.5,
        3e4,
        41500.25,
        9e4,
    ],
    "legislative_district": [None, 0, -3, *range(1, 13)],
    "vehicle_location": [
        None,
        "",
        ",WA,",
        "POINT (1 2)",
        "a,b",
        "Alder, wa,US",
        "a,b,c,d",
        ",,",
    ],
    "electric_utility": [None, "", "A|B"],
    "census_tract": [None, 0, 2**63 - 1],
}
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "  ",
    " +215 ",
    "00215",
    "215.0",
    "4.15E4",
    ".5",
    "5.",
    ".",
    "-3",
    "0",
]
_EDGE_CASE_NUMBERS += [
    "+0",
    "0.00",
    "-0",
    "NaN",
    " NaN",
    "nan",
    "Infinity",
    "1e999",
    "1e",
    "41,500",
]
_EDGE_CASE_NUMBERS += [
    "12D",
    "0x1F",
    "1_0",
    "\t7",
    "7 ",
    "٢١٥",
    "2147483648",
    "9" * 20,
    "1.2.3",
]
_EDGE_CASE_FILE_NAMES = ["a.csv", "A.csv", "007", "in/ä +1%.csv"]
_EDGE_CASE_DATES = [
    "2021-02-29",
    " 2020-02-29 ",
    "29/02/2020",
    "2020-2-9",
    "2020",
    "0000-01-01",
    "soon",
]


def registration(vehicle_id: int = 1, **changes) -> dict:
    """Build a valid registration record, overriding the defaults with ``changes``."""
    return {
        "vehicle_id": vehicle_id,
        "registered_on": date(2020, 3, 14),
        "county": "Birch",
        "city": "Alder",
        "postal_code": "00123",
        "model_year": 2020,
        "make": "ACME",
        "model": "ZIP",
        "ev_type": SEGMENTS["BEV"],
        "electric_range": 100,
        "base_msrp": 30000.0,
        "legislative_district": 7,
        "vehicle_location": "Alder,WA,US",
        "electric_utility": "GRID CO",
        "census_tract": 53,
        **changes,
    }


def make_feed_message(
    message_id: int, change_kind: str, vehicle_id: int, day: int = 0, **changes
) -> dict:
    """Build a feed message whose change and send timestamps are ``day`` days after 2025-01-01."""
    timestamp = datetime(2025, 1, 1, 23, 30) + timedelta(days=day)
    metadata = {
        "message_id": message_id,
        "change_kind": change_kind,
        "changed_at": timestamp,
        "sent_at": timestamp,
    }
    return metadata | registration(vehicle_id, **changes)


def csv_line(record: Mapping, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a record as one CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record.values())
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build all four tables with many nulls, ties, duplicates, spelling variants and malformed lines."""
    rng = random.Random(seed)

    def sample_overrides() -> dict:
        return {
            name: rng.choice(pool)
            for name, pool in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.6
        }

    def make_text_record() -> dict:
        record = registration(rng.randrange(50), **sample_overrides())
        text_record = {
            name: None if value is None else str(value)
            for name, value in record.items()
        }
        for field in REGISTRY_SCHEMA:
            if field.dataType.simpleString() != "string" and rng.random() < 0.3:
                is_date = field.name == "registered_on"
                text_record[field.name] = rng.choice(
                    _EDGE_CASE_DATES if is_date else _EDGE_CASE_NUMBERS
                )
        return text_record

    def make_line() -> str:
        line = csv_line(
            make_text_record(), rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        offset = rng.randrange(len(line))
        invalid_lines = [
            "",
            " ",
            HEADER,
            line[:offset],
            line + ",",
            f'{line[:offset]}"{line[offset:]}',
        ]
        return line if rng.random() < 0.6 else rng.choice(invalid_lines)

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    vehicle_ids = [-(2**63), 2**63 - 1, *range(-5, 400)]
    change_kinds = ["new", "new", "update", "remove", "NEW", "Remove"]
    feed = [
        make_feed_message(
            i, rng.choice(change_kinds), rng.randrange(350, 450), 9 * rng.randrange(12)
        )
        | sample_overrides()
        for i in range(400)
    ]
    return {
        "registrations": add_duplicates(
            [
                registration(rng.choice(vehicle_ids), **sample_overrides())
                for _ in range(700)
            ]
        ),
        "registry_feed": add_duplicates(feed),
        "registry_text": [{"row_id": i, **make_text_record()} for i in range(500)],
        "registry_lines": [
            {
                "line_id": i,
                "file_name": rng.choice(_EDGE_CASE_FILE_NAMES),
                "line_text": text,
            }
            for i, text in enumerate(add_duplicates([make_line() for _ in range(600)]))
        ],
    }


def make_constant_tables() -> dict[str, list[dict]]:
    """Build tables in which only the IDs vary and several columns are always null."""
    overrides = {"base_msrp": 0.1, "electric_utility": None, "model": None}
    return {
        "registrations": [registration(i, **overrides) for i in range(21)],
        "registry_feed": [make_feed_message(1, "remove", 3)] * 2,
        "registry_text": [{"row_id": 1}],
        "registry_lines": [{"line_id": 1, "file_name": "a.csv", "line_text": HEADER}],
    }


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table_name]), path)


def write_tables(
    data_dir: Path, tables: Mapping[str, list[dict]], n_files: int = 3
) -> str:
    """Write each table as ``n_files`` Parquet files. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        for part in range(n_files):
            rows = tables.get(table_name, [])[part::n_files]
            write_rows(
                data_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows,
            )
    return str(data_dir)


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    schema = FEED_SCHEMA if table_name == "registry_feed" else None
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table_name]), schema
    )
