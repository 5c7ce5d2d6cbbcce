"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Only 128-bit hashes of the lines are shuffled. They are range-partitioned and sorted by hash,
document and position, so a very common line can span several partitions instead of causing skew.
One streaming pass then counts each line's first occurrence in every document. The result for each
document is a run-length encoded bitmap of the lines to keep.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
)

from kerbstone.llm.arrays import run_start_mask
from kerbstone.llm.frames import let, text_bytes, text_or_empty, with_fields
from kerbstone.llm.pinning import ADDRESS, PinnedRows
from kerbstone.operators.columns import unique_column_name
from kerbstone.runtime import truncate_lineage


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping repeated lines.

    Texts are split on ``\\n``; a null or empty text is one empty line. A line's deduplication key
    is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_length`` code points and occurs in at least ``min_documents`` rows, all its occurrences
    are dropped. With ``keep_first``, the first one in the document with the lowest doc_id is kept.
    """

    min_documents: int = 10
    min_length: int = 1
    keep_first: bool = False


def compress_bitmap(cleared: Column) -> Column:
    """Run-length encode a bitmap in which all bits are set except at the ``cleared`` positions.

    Runs of set and cleared bits alternate, starting with set bits. The trailing run of set bits is
    omitted, so a bitmap with no cleared bits is encoded as an empty array.
    """
    shifted = transform(cleared, lambda position: position + 1)
    boundaries = concat(array_except(cleared, shifted), array_except(shifted, cleared))

    def to_run_lengths(ends: Column) -> Column:
        return transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0)))

    return let(sort_array(boundaries), to_run_lengths)


def select_by_bitmap(values: Column, bitmap: Column) -> Column:
    """Return the elements of ``values`` whose bit is set in the run-length encoded ``bitmap``."""
    bits = flatten(
        transform(bitmap, lambda length, i: array_repeat(i % 2 == 0, length))
    )
    return let(
        bits,
        lambda mask: F.filter(values, lambda _, i: coalesce(get(mask, i), lit(True))),
    )


def line_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines`` and ``keep_bitmap``.

    Apply the bitmap with ``select_by_bitmap``.
    """
    corpus = _hash_lines(docs.select("doc_id", "text"), rule)
    return corpus.summary.join(
        _build_keep_bitmaps(corpus.summary, rule), ADDRESS, "left"
    ).selectExpr(
        "doc_id",
        "bigint(size(hashes)) AS n_lines",
        "coalesce(bitmap, array()) AS keep_bitmap",
    )


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Every row is kept and counts as a document, even if it is a duplicate or has a null doc_id.
    Lines are hashed without truncation. A null text, or one whose lines are all dropped, becomes an
    empty string. The new columns overwrite existing ones of the same name, and all others are
    preserved. Empty input produces empty output.
    """
    corpus = _hash_lines(docs, rule)
    bitmap_col = unique_column_name(docs, "bitmap")
    marked = corpus.attach(
        _build_keep_bitmaps(corpus.summary, rule).withColumnRenamed(
            "bitmap", bitmap_col
        )
    )

    def filter_lines(lines: Column) -> Column:
        return let(
            select_by_bitmap(lines, coalesce(bitmap_col, array())),
            lambda kept_lines: struct(
                concat_ws("\n", kept_lines).alias("text"),
                size(lines).cast("long").alias("n_lines"),
                (size(lines) - size(kept_lines)).cast("long").alias("n_dropped"),
            ),
        )

    return with_fields(marked, let(split(text_or_empty(), "\n"), filter_lines)).drop(
        bitmap_col
    )


def _hash_lines(docs: DataFrame, rule: LineDedupRule) -> PinnedRows:
    """Summarise each document as the ``hashes`` of its line keys, with null for too-short keys."""

    def hash_key(line: bytes) -> bytes | None:
        key = line.strip()
        # A code point has at most four bytes, so only very short keys need decoding.
        if (
            len(key) < 4 * rule.min_length
            and len(key.decode(errors="replace")) < rule.min_length
        ):
            return None
        return xxhash.xxh3_128_digest(key)

    @arrow_udf("array<binary>")
    def hash_lines(texts: pa.Array) -> pa.Array:
        hashes = [
            list(map(hash_key, text.as_py().lower().split(b"\n"))) for text in texts
        ]
        return pa.array(hashes, pa.list_(pa.binary()))

    return PinnedRows.of_documents(
        docs, doc_id=col("doc_id"), hashes=hash_lines(text_bytes())
    )


def _build_keep_bitmaps(summary: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the ``address`` and keep ``bitmap`` of each document with lines to drop."""
    lines = summary.select(
        ADDRESS, "doc_id", posexplode("hashes").alias("position", "hash")
    )
    # Range bounds are sampled, so materialise the partitions (blocks) before reading them twice.
    blocks = truncate_lineage(
        lines.filter("hash IS NOT NULL")
        .repartitionByRange("hash", "doc_id", ADDRESS)
        .sortWithinPartitions("hash", "doc_id", ADDRESS, "position")
        .select("hash", ADDRESS, "position")
    ).withColumn("block", spark_partition_id())
    first_blocks = _frequent_at_borders(blocks, rule)
    dropped = blocks.mapInArrow(
        lambda batches: _iter_dropped_lines(batches, rule, first_blocks),
        f"{ADDRESS} BIGINT, position INT",
    )
    dropped_by_doc = dropped.groupBy(ADDRESS).agg(
        collect_list("position").alias("lines")
    )
    return dropped_by_doc.select(ADDRESS, compress_bitmap(col("lines")).alias("bitmap"))


def _find_hash_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct hash in a sorted batch, with its start index and document count."""
    hashes = batch["hash"].to_numpy(zero_copy_only=False)
    is_new_hash = run_start_mask(hashes)
    is_first_in_doc = is_new_hash | run_start_mask(batch[ADDRESS].to_numpy())
    starts = np.flatnonzero(is_new_hash)
    return (
        hashes[starts],
        starts,
        np.add.reduceat(is_first_in_doc, starts, dtype=np.int64),
    )


def _frequent_at_borders(blocks: DataFrame, rule: LineDedupRule) -> dict[bytes, int]:
    """Map each frequent hash at a partition boundary to the first partition that contains it.

    Only boundary hashes can span partitions, so at most two rows per partition are collected.
    """
    doc_counts, first_blocks = Counter(), {}
    boundaries = blocks.mapInArrow(
        _count_boundary_hashes, "block BIGINT, hash BINARY, n_documents BIGINT"
    )
    for block, line_hash, n_documents in sorted(boundaries.collect()):
        doc_counts[bytes(line_hash)] += n_documents
        first_blocks.setdefault(bytes(line_hash), block)
    return {
        key: first_blocks[key]
        for key, n in doc_counts.items()
        if n >= rule.min_documents
    }


def _count_boundary_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_counts, last_line = Counter(), None
    for batch in batches:
        hashes, _, counts = _find_hash_runs(batch)
        counts[0] -= last_line == (hashes[0], batch[ADDRESS][0].as_py())
        last_line = (hashes[-1], batch[ADDRESS][-1].as_py())
        doc_counts.update({hashes[0]: int(counts[0]), hashes[-1]: int(counts[-1])})
        doc_counts = Counter(
            {key: doc_counts[key] for key in (min(doc_counts), max(doc_counts))}
        )
        block = batch["block"][0].as_py()
    if doc_counts:
        yield pa.RecordBatch.from_pylist(
            [
                {"block": block, "hash": key, "n_documents": n}
                for key, n in doc_counts.items()
            ]
        )


def _iter_dropped_lines(
    batches: Iterator[pa.RecordBatch],
    rule: LineDedupRule,
    first_blocks: dict[bytes, int],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop from one partition.

    Only a trailing run that is still below ``min_documents`` is buffered between batches.
    """
    buffered, carryover_hash = [], None
    for input_batch in batches:
        batch = pa.concat_batches([*buffered, input_batch])
        block = batch["block"][0].as_py()
        hashes, starts, doc_counts = _find_hash_runs(batch)
        continues_run = (
            hashes[0] == carryover_hash or first_blocks.get(hashes[0], block) < block
        )
        is_frequent = doc_counts >= rule.min_documents
        is_frequent[0] |= continues_run
        is_frequent[-1] |= hashes[-1] in first_blocks

        drop_mask = np.repeat(is_frequent, np.diff(starts, append=len(batch)))
        if rule.keep_first:
            drop_mask[starts[1:] if continues_run else starts] = False
        yield batch.select([ADDRESS, "position"]).filter(drop_mask)
        buffered = [] if is_frequent[-1] else [batch.slice(starts[-1])]
        carryover_hash = hashes[-1] if is_frequent[-1] else None
