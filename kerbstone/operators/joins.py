"""Many-to-one joins that handle data skew by salting hot keys.

The catch-all accident number is one such key. Adaptive query execution cannot be relied on to
split it: it skips skew handling when one side is still partitioned by an upstream deduplication.
Hot keys are therefore detected up front and salted. Their child rows are distributed across salt
buckets, and their single parent row is replicated to each bucket. All other keys join as usual.
"""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from kerbstone.functions.sql_text import listed, cast_to_string_sql, quoted
from kerbstone.operators.columns import unique_column_name

log = logging.getLogger(__name__)

# Maps key columns to {hot key hash: number of salt buckets}.
HotKeys = Mapping[tuple[str, ...], Mapping[int, int]]

SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1000

# Target salt bucket size as a fraction of the table's rows, clamped to the bounds below.
SALT_BUCKET_FRACTION = 0.001
MIN_SALT_BUCKET_ROWS = 1_000
MAX_SALT_BUCKET_ROWS = 1_000_000

MAX_BROADCAST_BYTES = 64 << 20


def _key_hash(keys: Sequence[str]) -> str:
    """Return SQL that hashes ``keys`` as strings, so raw and stored accident numbers match."""
    return f"xxhash64({cast_to_string_sql(keys)})" if keys else "0L"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which values of ``keys``, or of any key prefix, are hot.

    This runs one job over the key columns, so ``df`` should be a plain scan. The estimate only
    affects partitioning, never the result of a join.
    """
    # The empty prefix comes first and counts the whole sample.
    prefixes = [tuple(keys[:length]) for length in range(len(keys) + 1)]
    top_keys = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .selectExpr(
            f"posexplode(array({', '.join(map(_key_hash, prefixes))})) AS (prefix, hash)"
        )
        .groupBy("prefix", "hash")
        .agg(expr(f"count(*) / {SAMPLE_FRACTION}D AS n_rows"))
        .filter(f"n_rows > {MIN_SALT_BUCKET_ROWS}")
        .orderBy(desc("n_rows"))
        .take(MAX_HOT_KEYS)
    )
    total_rows = top_keys[0].n_rows if top_keys else 0
    rows_per_bucket = min(
        max(total_rows * SALT_BUCKET_FRACTION, MIN_SALT_BUCKET_ROWS),
        MAX_SALT_BUCKET_ROWS,
    )
    if len(top_keys) == MAX_HOT_KEYS and top_keys[-1].n_rows > rows_per_bucket:
        log.warning(
            "values of %s with up to %d rows stay unsalted", keys, top_keys[-1].n_rows
        )
    hot: dict[tuple[str, ...], dict[int, int]] = {}
    for key in top_keys:
        if key.prefix and key.n_rows > rows_per_bucket:
            hot.setdefault(prefixes[key.prefix], {})[key.hash] = math.ceil(
                key.n_rows / rows_per_bucket
            )
    return hot


def has_hot_key(hot: HotKeys, keys: Sequence[str]) -> str:
    """Return a SQL predicate that tests whether a row's value of ``keys`` is in ``hot``."""
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot.get(tuple(keys), ()))
    return f"{_key_hash(keys)} IN ({hashes})" if hashes else "false"


def choose_unskewed_keys(hot: HotKeys, *candidates: Sequence[str]) -> Sequence[str]:
    """Return the first key column list in ``candidates`` with no hot values, or an empty tuple."""
    return next((keys for keys in candidates if tuple(keys) not in hot), ())


def lookup_join(
    child_df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    spread_by: Sequence[str] | None = None,
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Join each child row to the single parent row with the same ``keys``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Only the ``nullable`` keys use null-safe
    equality. Rows with a ``hot`` key are salted by a hash of their ``spread_by`` columns
    (default: all). The salt is deterministic so that a retried task partitions rows the same way.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    bucket_counts = (hot or {}).get(tuple(keys))
    salt_column = unique_column_name(child_df, "salt")
    if bucket_counts:
        child_df, parent_df = _salt_hot_keys(
            child_df,
            parent_df,
            keys,
            bucket_counts,
            spread_by or child_df.columns,
            salt_column,
        )
        keys = [*keys, salt_column]
    parent_aliases = {
        key: unique_column_name(child_df, f"parent_{key}") for key in keys
    }
    join_condition = " AND ".join(
        f"{quoted(key)} {'<=>' if key in nullable else '='} {quoted(parent_aliases[key])}"
        for key in keys
    )
    joined_df = child_df.join(
        parent_df.withColumnsRenamed(parent_aliases), expr(join_condition), how
    )
    return joined_df.drop(salt_column, *parent_aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise and broadcast a narrow DataFrame, or return it unchanged if it is too large.

    Spark overestimates the size of an aggregate over a large table, and would shuffle the other
    side of the join before the actual size is known.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table))


def _salt_hot_keys(
    child_df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    bucket_counts: Mapping[int, int],
    spread_by: Sequence[str],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    hash_expr = _key_hash(keys)
    is_hot = (
        f"{hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash in bucket_counts)})"
    )
    n_buckets = f"map({', '.join(f'{key_hash}L, {n}L' for key_hash, n in bucket_counts.items())})[{hash_expr}]"
    bucket_id = f"pmod(xxhash64({listed(spread_by)}), {n_buckets})"
    return (
        child_df.withColumn(
            salt_column, expr(f"coalesce(if({is_hot}, {bucket_id}, NULL), 0L)")
        ),
        parent_df.withColumn(
            salt_column,
            expr(f"explode(sequence(0L, if({is_hot}, {n_buckets} - 1, 0L)))"),
        ),
    )
