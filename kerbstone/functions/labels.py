"""Conversion of severity codes to class labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_string,
    isnull,
    raise_error,
    when,
)

from kerbstone.functions.numbers import is_bare_integer
from kerbstone.functions.sql_text import quoted

# Severities are one-based and labels are zero-based.
LABEL_OFFSET = 1


def parse_label(column: str, strict: bool = False) -> Column:
    """Parse a single-digit severity (1-9), which limits the number of classes to nine.

    Any other value becomes null or, if ``strict`` is set, raises an error that includes the value.
    """
    col_sql = quoted(column)
    severity = expr(
        f"if(length({col_sql}) = 1 AND {col_sql} >= '1' AND {col_sql} <= '9',"
        f" try_cast({col_sql} AS BIGINT), NULL)"
    )
    if not strict:
        return severity
    return coalesce(
        severity, raise_error(format_string("unusable severity: %s", column))
    )


def shift_label(severity: Column) -> Column:
    """Convert a numeric severity to a zero-based label."""
    return severity - LABEL_OFFSET


def label_status(column: str) -> Column:
    """Return ``ok`` if the severity is a valid label, otherwise the reason it is invalid."""
    return (
        when(isnull(column), "missing")
        .when(parse_label(column).isNotNull(), "ok")
        .when(is_bare_integer(column), "other_integer")
        .otherwise("not_integer")
    )
