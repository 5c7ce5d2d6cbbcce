"""Synthetic input data for the tests, including deliberately malformed values and lines."""

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kerbstone.schema import (
    ACCIDENTS,
    FEATURES,
    HOLIDAYS,
    PLACES,
    REMOVALS,
    TABLES,
    USERS,
    VEHICLES,
    TableSpec,
)

Records = Mapping[TableSpec, list[dict]]

LINE_SCHEMA = pa.schema(
    dict(
        row_seq=pa.int64(),
        file_name=pa.string(),
        line=pa.binary(),
        received_on=pa.date32(),
    )
)

EDGE_CASE_VALUES = [
    *[
        None,
        "",
        " ",
        " -",
        "--",
        "NaN",
        "nan",
        "NULL",
        "inf",
        "?",
        "M",
        "é",
        "É",
        "￮",
        "😀",
    ],
    *[
        "007",
        " 3",
        "3 ",
        "3\t",
        "+4",
        "-2.7",
        "2.0",
        "5.",
        ".5",
        "1e2",
        "1E15",
        "1e999",
        "1d",
    ],
    *[
        "12,5",
        "0x1F",
        "٣",
        "99999999999999999999",
        "it's",
        'a "b"',
        "back\\slash",
        "${x}",
        "1\n",
    ],
]


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_raw_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Build a raw Arrow table from rows in file order. Omitted columns default to ``1``."""
    defaults = {**dict.fromkeys(spec.columns, "1"), "received_on": date(2010, 1, 4)}
    records = [
        {**defaults, "row_seq": 10 * index, **row} for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.raw_schema))


def make_raw_dataframes(
    spark: SparkSession, tables: Records
) -> dict[TableSpec, DataFrame]:
    return {
        spec: spark.createDataFrame(make_raw_table(spec, rows))
        for spec, rows in tables.items()
    }


def format_csv_line(fields: Iterable, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def csv_lines(spec: TableSpec, rows: Iterable[dict]) -> list[str]:
    records = make_raw_table(spec, rows).select(spec.columns).to_pylist()
    return [spec.header_line, *[format_csv_line(row.values()) for row in records]]


def make_line_table(
    lines: Iterable[tuple[str, str]], first_row_seq: int = 0
) -> pa.Table:
    """Build a table of archived CSV lines from (file name, text) pairs."""
    rows = [
        (row_seq, name, text.encode("latin-1", "replace"), date(2010, 1, 4))
        for row_seq, (name, text) in enumerate(lines, first_row_seq)
    ]
    return pa.Table.from_pylist(
        make_records(" ".join(LINE_SCHEMA.names), *rows), LINE_SCHEMA
    )


def write_csv_folder(folder: Path, tables: Records) -> str:
    folder.mkdir(exist_ok=True)
    for spec, rows in tables.items():
        (folder / spec.file_name).write_text(
            "\n".join(csv_lines(spec, rows)) + "\n", "latin-1"
        )
    return str(folder)


def write_data_folder(folder: Path, tables: Records, lines: Iterable = ()) -> str:
    """Write every table as Parquet, using an empty table for any not provided.

    Rows are written in reverse to check that results depend on row_seq, not physical order.
    """
    folder.mkdir(exist_ok=True)
    raw_tables = {
        spec.name: make_raw_table(spec, tables.get(spec, []))
        for spec in (*TABLES, REMOVALS)
    }
    for name, table in {**raw_tables, "csv_lines": make_line_table(lines)}.items():
        pq.write_table(
            table.sort_by([("row_seq", "descending")]), folder / f"{name}.parquet"
        )
    return str(folder)


def make_small_delivery() -> dict[TableSpec, list[dict]]:
    """Return a small dataset with one example of each loading and cleaning rule.

    The loaded tables have 4, 3, 5, 8 and 2 rows, and six people remain after cleaning.
    """
    return {
        ACCIDENTS: make_records(
            "num_acc atm adr",
            (101, "1", "rue de l'Été"),
            (101, "9", "doublon"),
            (102, None, "quai Saint-Paul, km 2"),
            (103, "2", "-"),
            (104, "2", "pont"),
        ),
        PLACES: make_records("num_acc catr", (101, "3"), (102, "4"), (103, "1")),
        VEHICLES: make_records(
            "num_acc num_veh catv",
            (101, "A01", "7"),
            (101, "B01", "10"),
            (101, "B01", "33"),
            (102, "A01", "2"),
            (103, "A01", "7"),
            (104, "A01", "7"),
        ),
        USERS: make_records(
            "num_acc num_veh place grav",
            (101, "A01", "1", "1"),
            (101, "A01", "2", "1"),
            (101, "A01", "2", "4"),
            (101, "B01", "1", "3"),
            (102, "A01", "1", "1"),
            (102, "A01", None, "2"),
            (102, "A01", None, "4"),
            (102, "A01", "3", "4"),
            (102, "Z09", "1", "3"),
            (103, "A01", "1", "3"),
            (104, "A01", "1", "4"),
        ),
        HOLIDAYS: make_records(
            "ds holiday",
            ("2020-05-01", "Zeta"),
            ("2020-05-01", "Alpha"),
            ("2020-07-14", "Beta"),
        ),
    }


def generate_learnable_people(n: int, seed: int = 0) -> list[dict]:
    """Generate clean people whose severity (1, 2 or 7) mostly depends on ``secu`` and ``lum``."""
    rng = random.Random(seed)
    people = []
    for index in range(n):
        person = {feature: rng.choice(["1", "2", "10", None]) for feature in FEATURES}
        person.update(agg="1", com=str(rng.randrange(400)))
        severity = (
            "2" if person["secu"] is None else "7" if person["lum"] == "10" else "1"
        )
        grav = severity if rng.random() < 0.9 else rng.choice("127")
        people.append(
            dict(num_acc=str(index), num_veh="A01", place="1", grav=grav, **person)
        )
    return people


def write_edge_case_folder(folder: Path, seed: int = 7) -> str:
    """Write a dataset with mostly duplicate or orphan keys and edge cases in every column."""
    rng = random.Random(seed)
    value_pools = {
        "num_acc": [*range(8, 50), -3, 200800028239],
        "num_veh": ["A01", "A01", "B02", "a01", "A01 "],
        "place": ["1", "2", "3", None],
        "grav": ["1", "1", "2", "3", "4", "9", "0", "-1", "12"],
        "an": ["8", "08", "12", "15", "16"],
        "mois": ["2", "02", "5", "13"],
        "jour": ["1", "29", "30"],
        "lat": ["0", "-1", "499", "-501", "00000500"],
        "long": ["0", "-0", "1000", "123456789"],
        "voie": ["0", "7", "10", "12"],
        "ds": [
            "2008-05-01",
            "2012-02-29",
            "2015-05-01",
            "2015-5-30",
            "2015-02-30",
            "1999-01-01",
        ],
        "holiday": ["Fête", "fête", None],
    }

    def generate_value(column: str, edge_case_rate: float):
        if rng.random() < edge_case_rate:
            return (
                None
                if column == "num_acc"
                else rng.choice([*EDGE_CASE_VALUES, None, None, "-"])
            )
        return rng.choice(value_pools.get(column, ["1", "2", "3", "11"]))

    def generate_rows(spec: TableSpec, n: int) -> list[dict]:
        return [
            {
                "row_seq": (index - 20) * 2**48 + 1,
                "received_on": date(2015, 1, 1)
                + timedelta(rng.choice([-2500, -900, -1, 0, 200])),
                **{
                    column: generate_value(column, edge_case_rate)
                    for column in spec.columns
                },
            }
            for index, edge_case_rate in enumerate(rng.choices([0, 0.05, 0.3], k=n))
        ]

    row_counts = {
        ACCIDENTS: 110,
        PLACES: 110,
        VEHICLES: 320,
        USERS: 700,
        HOLIDAYS: 9,
        REMOVALS: 25,
    }
    tables = {spec: generate_rows(spec, n) for spec, n in row_counts.items()}
    for request in tables[REMOVALS][::4]:
        request["num_veh"] = None

    lines = [("notes.txt", "not a table")]
    for spec in TABLES:
        null_key_rows = [{**row, "num_acc": None} for row in tables[spec]]
        for index, text in enumerate(csv_lines(spec, null_key_rows)):
            if text.startswith(",") and spec != HOLIDAYS:
                text = rng.choice(["", "0", "00"]) + str(rng.randrange(40)) + text
            bad_lines = [
                "",
                spec.header_line,
                f"{text},extra",
                f"{text},",
                "12",
                '"NA",N/A,""',
            ]
            text = rng.choice(bad_lines) if index and rng.random() < 0.15 else text
            lines.append((spec.file_name, text.replace("\n", " ")))
    return write_data_folder(folder, tables, lines)
