"""Numeric parsing for string columns.

Every cast is guarded by a regex, because Spark's cast would also accept ``1d``, ``2f``,
``NaN`` and ``inf``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length, regexp_replace, when

from kerbstone.functions.sql_text import full_match_sql, quoted, anchor_pattern

BARE_INTEGER = "-?[0-9]+"
INTEGER = " *[+-]?[0-9]+ *"
DECIMAL = " *[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)? *"

# A double represents every integer below this magnitude exactly; larger values count as invalid.
NUMBER_LIMIT = 10**15


def _is_number(column: str, pattern: str) -> Column:
    """Match ``pattern``, with a fast path that skips the regex for single digits (most codes)."""
    col_sql = quoted(column)
    is_single_digit = (
        f"octet_length({col_sql}) = 1 AND {col_sql} >= '0' AND {col_sql} <= '9'"
    )
    return expr(f"{is_single_digit} OR {full_match_sql(column, pattern)}")


def is_bare_integer(column: str) -> Column:
    """Return whether the value is only ASCII digits, with an optional leading minus sign."""
    return _is_number(column, BARE_INTEGER)


def is_integer(column: str) -> Column:
    return _is_number(column, INTEGER)


def is_decimal(column: str) -> Column:
    return _is_number(column, DECIMAL)


def strip_leading_zeros(cell: Column) -> Column:
    """Strip leading zeros (``0930`` to ``930``) without casting, so long values can't overflow."""
    is_padded = (cell.startswith("0") & (cell != "0")) | cell.startswith("-0")
    return when(is_padded, regexp_replace(cell, "^(-?)0+(?=[0-9])", "$1")).otherwise(
        cell
    )


def parse_digits(column: str, max_digits: int, signed: bool = False) -> Column:
    """Parse an integer of at most ``max_digits`` ASCII digits, or return null."""
    pattern = f"{'-?' if signed else ''}[0-9]{{1,{max_digits}}}"
    return expr(
        f"if({full_match_sql(column, pattern)}, try_cast({quoted(column)} AS BIGINT), NULL)"
    )


def coerce_numeric(cell: Column) -> Column:
    """Parse a decimal as a double, or return null. Single digits (most codes) skip the regex."""
    is_single_digit = (octet_length(cell) == 1) & cell.between("0", "9")
    return when(is_single_digit, (F.ascii(cell) - ord("0")).cast("double")).when(
        cell.rlike(anchor_pattern(DECIMAL)), cell.try_cast("double")
    )


def truncate_to_int(number: Column) -> Column:
    """Truncate a double toward zero, returning 0 if it is null or too large to be exact."""
    return when(F.abs(number) < NUMBER_LIMIT, number.cast("long")).otherwise(0)
