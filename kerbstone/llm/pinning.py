"""Attach per-row results to the original partitions without shuffling the text.

A join would shuffle every text unless the results were small enough to broadcast. Instead, each row
gets an address made of its partition ID and row offset. Results are shuffled to that partition and
zipped with a second read of it. The query plan is the same regardless of data size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from kerbstone.functions.sql_text import quoted
from kerbstone.runtime import materialize

ADDRESS = "address"

# ``monotonically_increasing_id`` puts the row offset in the low bits and the partition ID above.
ROW_OFFSET_BITS = 33
FILL_BATCH_ROWS = 10_000


class PinnedRows:
    """``rows`` in fixed partitions, with a narrow materialised ``summary`` keyed by ``address``.

    Each partition is sorted by ``order``, so its row order is deterministic when it is read again
    or recomputed after a failure. Rows that tie in that order must be interchangeable.
    """

    def __init__(
        self, rows: DataFrame, order: Sequence[Column | str], **summary: Column
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        # Cast strings to binary so they pass through JVM Row objects without being decoded.
        binary_casts = {
            name: col(quoted(name)).cast("binary")
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
        self._rows = rows.sortWithinPartitions(*order).withColumns(binary_casts)._jdf
        pinned = self._frame(self._rows.javaRDD(), self._rows.encoder()).select(
            self._originals("")
        )
        columns = {ADDRESS: monotonically_increasing_id(), **summary}
        summary_df = pinned.select(
            [column.alias(name) for name, column in columns.items()]
        )
        self.summary = materialize(summary_df, "summary")

    @classmethod
    def of_documents(cls, docs: DataFrame, **summary: Column) -> PinnedRows:
        return cls(docs, ["doc_id", "text"], **summary)

    def attach(self, results: DataFrame) -> DataFrame:
        """Add the non-address columns of ``results`` to the rows, matching on address.

        ``results`` must have at most one row per address. Unmatched rows get nulls.
        """
        result_cols = [name for name in results.columns if name != ADDRESS]
        aligned = self._line_up(results)._jdf
        row_rdd = self._rows.javaRDD()
        result_rdd = aligned.javaRDD()
        if (
            row_rdd.getNumPartitions() != result_rdd.getNumPartitions()
            and self.summary.isEmpty()
        ):
            row_rdd = result_rdd = self._spark._jsc.emptyRDD()
        encoders = getattr(self._spark._jvm, "org.apache.spark.sql.Encoders")
        encoder = encoders.tuple(self._rows.encoder(), aligned.encoder())
        pairs = self._frame(row_rdd.zip(result_rdd), encoder)
        return pairs.select(*self._originals("_1.", without=result_cols), "_2.*")

    def _line_up(self, results: DataFrame) -> DataFrame:
        """Return exactly one result per row, with the same partitioning and order as the rows."""
        partition_id = shiftright(ADDRESS, ROW_OFFSET_BITS).cast("int")
        last_rows = (
            self.summary.groupBy(partition_id)
            .agg(F.max(ADDRESS).alias(ADDRESS))
            .select(ADDRESS)
        )
        return (
            results.withColumn("_filler", lit(False))
            .unionByName(
                last_rows.withColumn("_filler", lit(True)), allowMissingColumns=True
            )
            .repartitionById(
                max(self._rows.javaRDD().getNumPartitions(), 1), partition_id
            )
            .sortWithinPartitions(ADDRESS, "_filler")
            .drop("_filler")
            .mapInArrow(_fill_gaps, results.drop(ADDRESS).schema.toNullable())
        )

    def _originals(self, prefix: str, without: Sequence[str] = ()) -> list[Column]:
        return [
            col(prefix + quoted(field.name)).cast(field.dataType).alias(field.name)
            for field in self._schema.toNullable()
            if field.name.lower() not in without
        ]

    def _frame(self, rdd, encoder) -> DataFrame:
        """Convert a Java RDD to a DataFrame.

        Java RDDs are used because DataFrames cannot be zipped, and Python RDDs would pickle every
        text.
        """
        dataset = self._spark._jsparkSession.createDataset(rdd.rdd(), encoder)
        return DataFrame(dataset.toDF(), self._spark)


def _fill_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first result for each row offset up to the last, filling gaps with null rows."""
    n_emitted = 0
    for batch in batches:
        offsets = batch[ADDRESS].to_numpy() & ((1 << ROW_OFFSET_BITS) - 1)
        while n_emitted <= offsets[-1]:
            expected = np.arange(
                n_emitted, min(n_emitted + FILL_BATCH_ROWS, offsets[-1] + 1)
            )
            idx = np.searchsorted(offsets, expected)
            yield batch.drop_columns(ADDRESS).take(
                pa.array(idx, mask=offsets[idx] != expected)
            )
            n_emitted += len(expected)
