"""Helpers for selecting, renaming and reshaping columns."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, transform
from pyspark.sql.types import StringType

from kerbstone.functions.cells import to_text
from kerbstone.functions.sql_text import listed, quoted
from kerbstone.schema import TableSpec


def resolve_columns(requested: Iterable[str], available: Sequence[str]) -> list[str]:
    """Resolve ``requested`` to names in ``available``, ignoring case. Raise on unknown names."""
    by_lower_name = {column.lower(): column for column in available}
    names = [column.lower() for column in requested]
    unknown = [name for name in names if name not in by_lower_name]
    if unknown:
        raise ValueError(f"unknown columns: {', '.join(unknown)}")
    return [by_lower_name[name] for name in names]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def select_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return rows.selectExpr(*map(quoted, resolve_columns(columns, rows.columns)))


def drop_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Like ``DataFrame.drop``, but raise on unknown columns instead of ignoring them."""
    return rows.drop(*resolve_columns(columns, rows.columns))


def lowercase_columns(rows: DataFrame) -> DataFrame:
    names = [column.lower() for column in rows.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"columns differ only in case: {', '.join(rows.columns)}")
    return rows if names == rows.columns else rows.toDF(*names)


def text_columns(rows: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    """Return the names of the string columns, optionally restricted to ``subset``."""
    names = rows.columns if subset is None else subset
    return [
        name for name in names if isinstance(rows.schema[name].dataType, StringType)
    ]


def cast_to_string(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to string, skipping those that are already strings."""
    string_cols = text_columns(rows, columns)
    casts = {column: to_text(column) for column in columns if column not in string_cols}
    return rows.withColumns(casts) if casts else rows


def conform_to_schema(
    rows: DataFrame,
    spec: TableSpec,
    allowed: Iterable[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Conform ``rows`` to the table schema, followed by the pass-through columns in ``carry``.

    Columns are matched by name and cast to string. Columns that are missing from the input or
    excluded by the allow-list are set to null. Key columns are required.
    """
    rows = lowercase_columns(rows)
    allowed_cols = (
        spec.columns if allowed is None else resolve_columns(allowed, spec.columns)
    )
    present_cols = set(allowed_cols) & set(rows.columns)
    if not present_cols.issuperset(spec.key):
        raise ValueError(f"{spec.name} needs its key columns: {', '.join(spec.key)}")
    cast_exprs = [
        f"CAST({quoted(column) if column in present_cols else 'NULL'} AS STRING) AS {quoted(column)}"
        for column in spec.columns
    ]
    return rows.selectExpr(*cast_exprs, *map(quoted, carry))


def transform_columns(
    rows: DataFrame, columns: Sequence[str], *funcs: Callable[..., Column]
) -> DataFrame:
    """Apply each ``func(value)`` or ``func(value, index)`` in order to same-typed ``columns``.

    The values are packed into one array. Inlining a long expression for dozens of columns would
    make the stage's generated method too large for the JVM to compile, and several times slower.
    """
    if not columns:
        return rows
    transformed = reduce(transform, funcs, expr(f"array({listed(columns)})"))
    exprs = {
        column: f"_mapped[{i}] AS {quoted(column)}" for i, column in enumerate(columns)
    }
    projection = [exprs.get(column, quoted(column)) for column in rows.columns]
    return rows.withColumn("_mapped", transformed).selectExpr(*projection)


def melt(
    rows: DataFrame,
    columns: Sequence[str],
    carry: Sequence[str] = (),
    name: str = "column_name",
    value: str = "cell",
) -> DataFrame:
    """Unpivot ``columns`` as strings, keeping nulls, so that a single pass can process them all."""
    return cast_to_string(rows, columns).unpivot(
        list(carry), list(columns), name, value
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def literal_rows(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a small DataFrame from literals, e.g. names a report lists even with a zero count."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records)))
