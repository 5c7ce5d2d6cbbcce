"""Predicates and conversions for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from kerbstone.functions.sql_text import listed, quoted

# The data provider's sentinel value for "unknown". Only exact matches count.
PLACEHOLDER = "-"

# The category assigned to nulls. It sorts like any other string.
MISSING_CATEGORY = "NaN"


def to_text(column: str) -> Column:
    return expr(f"CAST({quoted(column)} AS STRING)")


def to_category(value: Column) -> Column:
    """Return the value as a category, replacing null with ``MISSING_CATEGORY``."""
    return coalesce(value, lit(MISSING_CATEGORY))


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack columns into a struct, which sorts and joins copy as one block instead of per field."""
    return expr(f"struct({listed(columns)})")


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all columns are non-null, as a conjunction that allows predicate pushdown."""
    return expr(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns))


def has_placeholder(columns: Sequence[str]) -> Column:
    """Return whether any of the string columns equals the placeholder. Never returns null."""
    return expr(f"coalesce('{PLACEHOLDER}' IN ({listed(columns)}), false)")


def placeholder_columns(columns: Sequence[str]) -> Column:
    """Return an array with the names of the string columns that equal the placeholder."""
    names = ", ".join(
        f"if({quoted(name)} = '{PLACEHOLDER}', '{name}', NULL)" for name in columns
    )
    return expr(f"array_remove(split(concat_ws(',', {names}), ','), '')")
