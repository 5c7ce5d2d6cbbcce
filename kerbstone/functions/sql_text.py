"""SQL fragments for expressions that are repeated across dozens of columns.

An ``F.expr`` call makes one JVM round trip, whereas the same expression built from ``Column``
methods makes many per operator, which adds up to seconds on a 51-column table.
"""

from collections.abc import Iterable


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def listed(columns: Iterable[str]) -> str:
    return ", ".join(quoted(column) for column in columns)


def cast_to_string_sql(columns: Iterable[str]) -> str:
    return ", ".join(f"CAST({quoted(column)} AS STRING)" for column in columns)


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` at both ends. Unlike ``$``, the end anchor rejects a trailing newline."""
    return rf"^(?:{pattern})\z"


def full_match_sql(column: str, pattern: str) -> str:
    return f"({quoted(column)} RLIKE r'{anchor_pattern(pattern)}')"
