"""Scalable row numbering for large groups.

``row_number`` sorts an entire group in a single task. These operators keep rows distributed across
sorted blocks and apply the window only to per-block row counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbstone.functions.sql_text import quoted
from kerbstone.operators.joins import broadcast_if_small, lookup_join
from kerbstone.runtime import truncate_lineage

MAX_BROADCAST_BLOCKS = 500_000


def compute_block_stats(
    rows: DataFrame, columns: Sequence[str], position_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the row count, maximum position and any ``extra_aggs`` for each block.

    ``columns`` lists the group and block columns that together identify a block.
    """
    return rows.groupBy(*columns).agg(
        expr("count(*) AS _size"),
        expr(f"max({quoted(position_col)}) AS _last"),
        *extra_aggs,
    )


def row_number_across_blocks(
    rows: DataFrame,
    block: Sequence[str],
    position_col: str,
    name: str,
    *,
    order: Sequence[Column | str],
    group: Sequence[str],
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each ``group`` using per-block offsets.

    ``position_col`` must be contiguous within each block. ``order`` sorts the blocks and may
    reference only the ``block`` columns. Pass ``blocks`` to reuse a precomputed result of
    ``compute_block_stats``.
    """
    if blocks is None:
        blocks = compute_block_stats(rows, [*group, *block], position_col)
    cumulative_count = F.sum("_size").over(Window.partitionBy(*group).orderBy(*order))
    offsets = blocks.select(
        *group, *block, (cumulative_count - col("_last")).alias("_shift")
    )
    offsets = broadcast_if_small(offsets, MAX_BROADCAST_BLOCKS)
    joined = lookup_join(rows, offsets, [*group, *block], nullable=group)
    return joined.withColumn(name, expr(f"{quoted(position_col)} + _shift")).drop(
        "_shift"
    )


def row_number_in_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order``, using a range-partitioned sort."""
    sorted_rows = rows.orderBy(*group, *order).selectExpr(
        "*",
        "spark_partition_id() AS _block",
        "monotonically_increasing_id() AS _position",
    )
    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    numbered = row_number_across_blocks(
        truncate_lineage(sorted_rows),
        ["_block"],
        "_position",
        name,
        order=["_block"],
        group=group,
    )
    return numbered.drop("_block", "_position")
