"""Deduplication by key and by full row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from kerbstone.functions.sql_text import listed, quoted
from kerbstone.operators.columns import unique_column_name
from kerbstone.operators.joins import find_hot_keys, has_hot_key
from kerbstone.schema import ROW_ORDER

# Approximate row limit per aggregation task, since a task holds all its distinct rows in memory.
GROUPED_ROWS_PER_TASK = 250_000


def _turn(keys: Sequence[str], latest: bool = False) -> Column:
    order_by = f"{ROW_ORDER} {'DESC' if latest else 'ASC'}"
    return expr(f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {order_by})")


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    latest: bool = False,
    even_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key in file order, or the last if ``latest``. Null keys compare equal.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each task
    emits at most one row per key, regardless of the number of duplicates.

    ``even_by`` is a key prefix known to have no hot values. Repartitioning by it needs one sort
    instead of two, and a subsequent join on those columns needs no further shuffle.
    """
    partitioned_df = df.repartition(*even_by) if even_by else df
    return (
        partitioned_df.withColumn("_turn", _turn(keys, latest))
        .filter("_turn = 1")
        .drop("_turn")
    )


def flag_first_rows(
    df: DataFrame, keys: Sequence[str], even_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``dedup_by_key``, but keep all rows and add ``is_first``.

    A window would put all rows of a hot key in one partition. So unless ``even_by`` is given,
    compute the minimum ``row_seq`` per key and join it back on that unique column.
    """
    if even_by:
        return df.repartition(*even_by).withColumn("is_first", _turn(keys) == 1)
    first_rows_df = df.groupBy(*keys).agg(F.min(ROW_ORDER).alias(ROW_ORDER))
    joined_df = df.join(
        first_rows_df.selectExpr(ROW_ORDER, "true AS is_first"), ROW_ORDER, "left"
    )
    return joined_df.selectExpr(
        *map(quoted, df.columns), "is_first IS NOT NULL AS is_first"
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per combination of ``columns``, with its ``first_row_seq`` and ``n_copies``.

    Spark sizes partitions by compressed bytes, so one can hold many millions of rows. Large tables
    are therefore repartitioned based on row count. Only hot keys are aggregated before the shuffle.
    """

    def aggregate_duplicates(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*columns).agg(
            expr(f"min({ROW_ORDER}) AS first_row_seq"), expr("count(*) AS n_copies")
        )

    n_partitions = math.ceil(df.count() / GROUPED_ROWS_PER_TASK)
    if n_partitions <= 1:
        return aggregate_duplicates(df)
    n_partitions = max(n_partitions, df.sparkSession.sparkContext.defaultParallelism)
    hash_column = unique_column_name(df, "digest")
    hashed_df = df.withColumn(hash_column, xxhash64(*columns))
    is_hot = expr(has_hot_key(find_hot_keys(hashed_df, [hash_column]), [hash_column]))
    unskewed_df = hashed_df.filter(~is_hot).repartition(n_partitions, *columns)
    return aggregate_duplicates(unskewed_df).union(
        aggregate_duplicates(hashed_df.filter(is_hot))
    )
