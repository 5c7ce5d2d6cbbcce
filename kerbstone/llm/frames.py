"""Helpers for adding result columns to a DataFrame while preserving its other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

from kerbstone.operators.columns import unique_column_name


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def with_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add each field of the struct ``record`` as a column, evaluating it once per row."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, record)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]
