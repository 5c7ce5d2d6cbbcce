"""Exact document deduplication by exchanging Golomb-coded fingerprints.

Based on Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems" (2013):

1. Each partition (sender) sorts short fingerprints of its texts and sends them, Golomb-coded, to
   the owner of their fingerprint range. Senders deduplicate fingerprints before sending.
2. Each owner replies to every message with a bitmap of the fingerprints other senders also sent.
3. Only the texts of duplicate candidates are shuffled and compared byte for byte. Duplicates are
   pre-aggregated locally, so a very common text is shuffled once per task rather than once per row.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from kerbstone.llm.arrays import run_start_mask
from kerbstone.llm.frames import text_bytes
from kerbstone.llm.golomb import golomb_decode, golomb_encode
from kerbstone.llm.pinning import ADDRESS, PinnedRows
from kerbstone.operators.columns import unique_column_name
from kerbstone.runtime import materialize

# Approximate number of fingerprints held in memory per sender and per owner.
SENDER_ROWS = 1_000_000
OWNER_ROWS = 2_000_000

MESSAGE_SCHEMA = (
    "sender BIGINT, owner BIGINT, code BINARY, addresses BINARY, repeats BINARY"
)


def mark_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking the largest doc_id per text as kept.

    About one unique text in ``2 ** spare_bits`` is a false-positive candidate, which never affects
    the result. Texts are compared in full, and null equals empty. Exactly one row per group is
    ``kept``, even among identical rows, and a null doc_id ranks lowest. The three output columns
    overwrite only columns of the same name. Empty input gives empty output.
    """
    group_col = unique_column_name(docs, "group")
    group = col(group_col)
    output_cols = {
        "keep_id": when(group.isNull(), col("doc_id")).otherwise(group["keep_id"]),
        "group_size": coalesce(group["size"], lit(1)),
        "kept": coalesce(group["kept"], lit(True)),
    }
    return (
        _with_duplicate_group(docs, group_col, spare_bits)
        .withColumns(output_cols)
        .drop(group_col)
    )


def drop_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with the input schema."""
    group_col = unique_column_name(docs, "group")
    return (
        _with_duplicate_group(docs, group_col, spare_bits)
        .filter(f"{group_col}.kept IS NOT FALSE")
        .drop(group_col)
    )


def _with_duplicate_group(
    docs: DataFrame, group_col: str, spare_bits: int
) -> DataFrame:
    """Add a struct describing each document's duplicate group, or null if its text is unique."""
    corpus = PinnedRows.of_documents(docs, hash=xxhash64(text_bytes()))
    flags = find_duplicate_candidates(corpus.summary, spare_bits).withColumn(
        group_col, col(ADDRESS)
    )
    candidates = corpus.attach(flags).filter(col(group_col).isNotNull())
    duplicates = _verify_candidates(
        candidates.select(col(group_col).alias(ADDRESS), "doc_id", "text")
    )
    return corpus.attach(duplicates.withColumnRenamed("group", group_col))


def find_duplicate_candidates(hashes: DataFrame, spare_bits: int) -> DataFrame:
    """Return the ``address`` of each row whose fingerprint (truncated ``hash``) is not unique."""
    n_rows = hashes.count()
    n_bits = min(max(n_rows.bit_length() + spare_bits, 1), 62)
    n_owners = max(
        math.ceil(n_rows / OWNER_ROWS),
        hashes.sparkSession.sparkContext.defaultParallelism,
    )
    range_size = (1 << n_bits) // n_owners + 1
    fingerprints = hashes.select(
        ADDRESS, shiftrightunsigned("hash", 64 - n_bits).alias("fingerprint")
    )
    messages = fingerprints.mapInArrow(
        lambda batches: _send_fingerprints(batches, range_size), MESSAGE_SCHEMA
    )
    # Shuffle only the encoded fingerprints; their row addresses stay in the sender's partition.
    pinned_messages = PinnedRows(
        messages, ["sender", "owner"], owner=col("owner"), code=col("code")
    )
    replies = pinned_messages.summary.groupBy("owner").applyInArrow(
        _build_duplicate_bitmaps, f"{ADDRESS} BIGINT, bitmap BINARY"
    )
    return pinned_messages.attach(replies).mapInArrow(
        _decode_candidates, f"{ADDRESS} BIGINT"
    )


def _send_fingerprints(
    batches: Iterator[pa.RecordBatch], range_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= SENDER_ROWS:
            yield _build_messages(pa.Table.from_batches(buffer), range_size)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_messages(pa.Table.from_batches(buffer), range_size)


def _build_messages(rows: pa.Table, range_size: int) -> pa.RecordBatch:
    sorted_rows = rows.sort_by("fingerprint")
    addresses = sorted_rows[ADDRESS].to_numpy()
    owners, offsets = np.divmod(sorted_rows["fingerprint"].to_numpy(), range_size)
    starts = np.flatnonzero(run_start_mask(owners))
    messages = []
    for start, stop in zip(starts, [*starts[1:], len(owners)]):
        unique_offsets, counts = np.unique(offsets[start:stop], return_counts=True)
        messages.append(
            {
                "sender": addresses[0],
                "owner": owners[start],
                "code": golomb_encode(unique_offsets),
                "addresses": addresses[start:stop].tobytes(),
                "repeats": counts.astype(np.int32).tobytes(),
            }
        )
    return pa.RecordBatch.from_pylist(messages)


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    decoded = [golomb_decode(encoded) for encoded in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1, np.cumsum([len(values) for values in decoded])[:-1]
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
    return pa.table({ADDRESS: messages[ADDRESS], "bitmap": bitmaps})


def _decode_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = []
        for message in batch.to_pylist():
            counts = np.frombuffer(message["repeats"], np.int32)
            is_shared = np.unpackbits(
                np.frombuffer(message["bitmap"], np.uint8), count=len(counts)
            )
            is_candidate = np.repeat((is_shared == 1) | (counts > 1), counts)
            candidates.append(
                np.frombuffer(message["addresses"], np.int64)[is_candidate]
            )
        yield pa.record_batch({ADDRESS: np.concatenate(candidates)})


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Compare candidates by full text and return the ``group`` of each confirmed duplicate.

    Each local group is represented in the global aggregation by its last address only. Results are
    joined back afterwards, so no single task collects all addresses of a very large group.
    """
    id_type = candidates.schema["doc_id"].dataType.simpleString()
    pre_aggregated = candidates.withColumn("text", text_bytes()).mapInArrow(
        _group_duplicates_in_batches,
        f"text BINARY, doc_id {id_type}, addresses ARRAY<BIGINT>",
    )
    # Addresses follow doc_id order per partition, so a local group's last has its largest doc_id.
    local_groups = materialize(
        pre_aggregated.withColumn("last", array_max("addresses")), "suspects"
    )
    groups = local_groups.groupBy("text").agg(
        expr("max(struct(doc_id, last)) AS keeper"),
        expr("sum(size(addresses)) AS size"),
        expr("collect_list(last) AS lasts"),
    )
    duplicate_groups = groups.filter("size > 1").selectExpr(
        "keeper", "size", "explode(lasts) AS last"
    )
    members = local_groups.join(duplicate_groups, "last").withColumn(
        ADDRESS, explode("addresses")
    )
    return members.selectExpr(
        ADDRESS,
        f"struct(keeper.doc_id AS keep_id, size, {ADDRESS} = keeper.last AS kept) AS group",
    )


def _group_duplicates_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_text = pa.table(batch).group_by("text", use_threads=False)
        local_groups = by_text.aggregate([("doc_id", "max"), (ADDRESS, "list")])
        renames = {"doc_id_max": "doc_id", f"{ADDRESS}_list": "addresses"}
        yield from local_groups.select(["text", *renames]).rename_columns(
            renames
        ).to_batches()
