"""Deterministic sampling based on a hash of the row key and a seed.

``rand`` and ``randomSplit`` depend on partitioning, so they could move a person between the
training and test sets when the data is repartitioned or a failed task is retried.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from kerbstone.functions.sql_text import listed

DOUBLE_BITS = 53


def uniform_draw(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1). Different seeds or salts give independent draws."""
    hash_sql = f"xxhash64('{salt}/{seed}', {listed(keys)})"
    return expr(
        f"shiftrightunsigned({hash_sql}, {64 - DOUBLE_BITS}) / {2**DOUBLE_BITS}D"
    )


def assign_split(keys: Sequence[str], test_fraction: float, seed: int) -> Column:
    """Assign about ``test_fraction`` of the keys to ``test`` and the rest to ``train``."""
    return when(uniform_draw(keys, seed, "split") < test_fraction, "test").otherwise(
        "train"
    )


def assign_fold(keys: Sequence[str], n_folds: int, seed: int) -> Column:
    """Assign each key to a fold from 1 to ``n_folds`` with equal probability."""
    return (uniform_draw(keys, seed, "fold") * n_folds).cast("int") + 1
