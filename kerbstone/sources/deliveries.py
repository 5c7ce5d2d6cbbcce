"""Read raw deliveries (``<table>.parquet``) from a data directory, before validation or cleaning."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbstone.schema import RECEIVED_ON, TABLES, Tables, TableSpec

# Archive of CSV deliveries: one row per line, stored as raw bytes.
LINE_ARCHIVE = "csv_lines"
LINE_ARCHIVE_SCHEMA = "row_seq BIGINT, file_name STRING, line BINARY, received_on DATE"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_delivery(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.raw_schema).parquet(table_path(data_dir, spec.name))


def read_deliveries(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec] = TABLES
) -> Tables:
    return {spec: read_delivery(spark, data_dir, spec) for spec in specs}


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINE_ARCHIVE_SCHEMA).parquet(
        table_path(data_dir, LINE_ARCHIVE)
    )


def received_before(cutoff_date: date) -> Column:
    return expr(f"{RECEIVED_ON} < DATE '{cutoff_date.isoformat()}'")


def split_deliveries(tables: Tables, cutoff_date: date) -> tuple[Tables, Tables]:
    """Split each table into rows received before ``cutoff_date`` and on or after it."""
    before_cutoff = received_before(cutoff_date)
    return (
        {spec: df.filter(before_cutoff) for spec, df in tables.items()},
        {spec: df.filter(~before_cutoff) for spec, df in tables.items()},
    )
