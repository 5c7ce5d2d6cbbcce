"""Assign documents to shards in a deterministic pseudorandom order.

Rows are numbered by doc_id, and a Feistel permutation maps each row number to a position. Position
``p`` is slot ``p // n_shards`` of shard ``p % n_shards``, so shard sizes differ by at most one row.
The mapping can be computed in either direction from the row count and the seed. Assignment sorts
only the ids; the texts are shuffled once, when the shards are written.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, xxhash64

from kerbstone.functions.sql_text import listed
from kerbstone.llm.feistel import FeistelPermutation
from kerbstone.llm.pinning import ADDRESS, PinnedRows
from kerbstone.operators.ranking import row_number_in_group


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 42) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The result depends on the rows and the seed, not on their physical layout. Rows with a null or
    duplicate doc_id, such as upsampled rows in a data mix, each get a unique position. Null, long
    and duplicate texts get no special treatment. Only existing columns with these two names are
    overwritten. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row_hash = xxhash64(expr(f"string(struct({listed(docs.columns)}))"))
    corpus = PinnedRows(
        docs, ["doc_id", row_hash], doc_id=col("doc_id"), cells=row_hash
    )
    permutation = FeistelPermutation(corpus.summary.count(), seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    positions = _with_row_number(corpus.summary).select(
        ADDRESS, permute("number").alias("place")
    )
    return corpus.attach(
        positions.selectExpr(
            ADDRESS, f"int(place % {n_shards}) shard", f"place div {n_shards} slot"
        )
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory with ``shard=N`` partitions.

    Within a shard, file name order matches slot order. Large shards are written by multiple tasks.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_row_number(keys: DataFrame) -> DataFrame:
    """Assign a zero-based ``number``. Row addresses break ties so a sort can split duplicates."""
    single_group = keys.withColumn("corpus", lit(0))
    ranked = row_number_in_group(
        single_group, ["corpus"], ["doc_id", "cells", ADDRESS], "rank"
    )
    return ranked.selectExpr(ADDRESS, "rank - 1 AS number")
