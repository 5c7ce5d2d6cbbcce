"""Exploratory analysis and profiling of the source tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql_text import cast_to_string_sql
from kerbstone.operators.columns import melt
from kerbstone.operators.dedup import distinct_rows
from kerbstone.operators.profiling import (
    distinct_values,
    estimate_distinct,
    estimate_frequent,
    filter_by_value,
    union_per_table,
    preview,
    profile_columns,
)
from kerbstone.schema import (
    ACCIDENTS,
    PEOPLE_TABLES,
    ROW_ORDER,
    USERS,
    VEHICLES,
    TableSpec,
)
from kerbstone.sources.deliveries import read_delivery, read_deliveries

EXAMPLE_ACCIDENT = 200800028239

# Midpoint of the tolerance band: frequencies of 2% or more must be reported, below 1% must not be.
FREQUENT_SHARE = 0.015


def trace_accident(
    spark: SparkSession, data_dir: str, num_acc: int = EXAMPLE_ACCIDENT
) -> DataFrame:
    """Return all source values for one accident, its vehicles and people, including duplicates."""

    def unpivot_accident_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
        value_columns = [column for column in spec.columns if column != "num_acc"]
        return melt(filter_by_value(df, "num_acc", num_acc), value_columns, [ROW_ORDER])

    return union_per_table(
        read_deliveries(spark, data_dir, [ACCIDENTS, VEHICLES, USERS]),
        unpivot_accident_rows,
    )


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct junction and weather codes, ranked by first occurrence."""
    codes = distinct_values(read_delivery(spark, data_dir, ACCIDENTS), ["int", "atm"])
    return codes.selectExpr(
        "column_name", "appearance", "cell AS code", "first_row_seq"
    )


def preview_tables(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows of each source table, with their row indices."""

    def preview_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        values_expr = f"array({cast_to_string_sql(spec.columns)}) AS cells"
        return preview(df, n).selectExpr("row_index", ROW_ORDER, values_expr)

    return union_per_table(read_deliveries(spark, data_dir), preview_table)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: completeness, placeholders, distinct count and min/max values."""
    return profile_columns(read_deliveries(spark, data_dir))


def distinct_people_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate person rows, keeping distinct rows that share a key."""
    people = distinct_rows(read_delivery(spark, data_dir, USERS), USERS.columns)
    return people.select("first_row_seq", *USERS.columns, "n_copies")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality to cheaply distinguish categorical columns from identifiers."""
    return estimate_distinct(read_deliveries(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each column's values with at least 2% frequency, such as catch-all and default codes."""
    return estimate_frequent(
        read_deliveries(spark, data_dir, PEOPLE_TABLES), FREQUENT_SHARE
    )
