"""Accident number ranges used to partition the stored tables.

An accident maps to the same range in every table, so an update reads and rewrites only the
partitions that its rows belong to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

KEY_RANGE = "key_range"
ACCIDENT_NUMBER = "num_acc"

ACCIDENTS_PER_RANGE = 1_000_000

# Range IDs wrap around at this value, capping a table's partition count regardless of its keys.
MAX_RANGES = 4093

# None means all ranges.
KeyRanges = frozenset[int] | None


def key_range() -> Column:
    """Compute each row's key range. Null and non-integer accident numbers map to range -1."""
    accident_id = f"try_cast({ACCIDENT_NUMBER} AS BIGINT)"
    return expr(
        f"coalesce(pmod({accident_id} div {ACCIDENTS_PER_RANGE}, {MAX_RANGES}), -1)"
    )


def get_key_ranges(df: DataFrame) -> KeyRanges:
    """Return the key ranges in ``df``, or None (all ranges) if it has no accident number column."""
    if ACCIDENT_NUMBER not in df.columns:
        return None
    non_null_df = df.filter(f"{ACCIDENT_NUMBER} IS NOT NULL")
    return frozenset(
        row[0] for row in non_null_df.select(key_range()).distinct().collect()
    )
