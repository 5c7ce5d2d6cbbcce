"""Near-duplicate detection using SimHash fingerprints indexed in BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no further work. They are then assigned
to shards of bounded size such that any two within the Hamming radius share a shard. Each shard gets
a BK-tree, and each fingerprint probes only the trees of its own shards. A task emits just enough
edges to keep its matches connected, rather than all pairs.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    pmod,
    struct,
)

from kerbstone.llm.bk_tree import N_BITS, BkTrees
from kerbstone.llm.frames import text_bytes
from kerbstone.llm.pinning import ADDRESS, PinnedRows
from kerbstone.operators.columns import unique_column_name
from kerbstone.operators.graphs import connected_components
from kerbstone.operators.joins import find_hot_keys, lookup_join
from kerbstone.runtime import coalesce_by_row_count, materialize

HASH_SEED = 42
SHINGLES_AT_ONCE = 65_536

# Approximate fingerprints per shard group (the "grove" column). Each group is one row of arrays.
GROVE_SIZE = 50_000
NODE_BYTES = 24
MAX_BROADCAST_BYTES = 4 << 20
TREES_SCHEMA = ", ".join(
    ["grove BIGINT", *[f"{name} ARRAY<BIGINT>" for name in BkTrees._fields]]
)


@dataclass(frozen=True)
class SimHashRule:
    """Match fingerprints of ``shingle_words``-word shingles within Hamming distance ``radius``.

    ``max_shard`` limits the number of nodes per tree. It affects performance, not results.
    """

    shingle_words: int = 3
    radius: int = 3
    max_shard: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or self.radius < 0 or self.max_shard < 2**self.radius:
            raise ValueError(
                "expected shingle_words >= 1, radius >= 0, max_shard >= 2 ** radius"
            )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed fingerprint, with each bit set if over half the shingle hashes set it.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[itertools.islice(words, i, None) for i in range(width)])
    )
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED))
    bit_counts = np.zeros(N_BITS, dtype=np.int64)
    n_shingles = 0
    while block := b"".join(itertools.islice(hashes, SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, N_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum doc_id) per row.

    Matches are transitive, and long texts are not truncated. Null and empty texts have fingerprint
    0 and so share a group. Duplicate rows are preserved, and ``component_id`` is null only if every
    doc_id in the group is null. Other input columns are not read. Empty input produces empty
    output.
    """
    fingerprints = docs.select("doc_id", _fingerprint(rule).alias("fingerprint"))
    grouped = with_group_minimum(
        materialize(fingerprints, "fingerprints"), "doc_id", rule
    )
    return grouped.withColumnRenamed("minimum", "component_id")


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Keep the row with the minimum doc_id in each of the ``near_duplicate_groups``.

    Exactly one row per group is kept, even with duplicate rows. Null and empty texts share a group.
    All columns are preserved regardless of name. Empty input produces empty output.
    """
    corpus = PinnedRows.of_documents(
        docs, doc_id=col("doc_id"), fingerprint=_fingerprint(rule)
    )
    ranked = corpus.summary.withColumn(
        "rank", struct(isnull("doc_id"), "doc_id", ADDRESS)
    )
    duplicates = with_group_minimum(ranked, "rank", rule).filter(
        f"{ADDRESS} != minimum.{ADDRESS}"
    )
    flag_col = unique_column_name(docs, "goes")
    flagged = corpus.attach(duplicates.select(ADDRESS, lit(True).alias(flag_col)))
    return flagged.filter(isnull(flag_col)).drop(flag_col)


def _fingerprint(rule: SimHashRule) -> Column:
    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), rule.shingle_words) for text in texts], pa.int64()
        )

    return fingerprint(text_bytes())


def with_group_minimum(df: DataFrame, column: str, rule: SimHashRule) -> DataFrame:
    """Add the ``minimum`` of ``column`` over the connected component of each ``fingerprint``."""
    fingerprint_mins = df.groupBy("fingerprint").agg(F.min(column).alias("minimum"))
    n_rows = df.count()
    distinct_df = materialize(
        coalesce_by_row_count(fingerprint_mins, n_rows), "distinct-fingerprints"
    )
    edges = materialize(
        link_fingerprints(distinct_df.select("fingerprint"), rule), "links"
    )
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    n_edges = 2 * edges.count()
    components = connected_components(symmetric_edges, n_edges).withColumnRenamed(
        "node", "fingerprint"
    )

    by_component = components.join(distinct_df, "fingerprint").groupBy("component")
    component_mins = by_component.agg(F.min("minimum").alias("linked"))
    min_lookup = materialize(coalesce_by_row_count(component_mins, n_edges), "minima")
    linked = lookup_join(
        components,
        min_lookup,
        ["component"],
        hot=find_hot_keys(components, ["component"]),
    )
    labels = distinct_df.join(linked, "fingerprint", "left").select(
        "fingerprint", coalesce("linked", "minimum").alias("minimum")
    )
    label_lookup = materialize(coalesce_by_row_count(labels, n_rows), "labels")
    return lookup_join(
        df, label_lookup, ["fingerprint"], hot=find_hot_keys(df, ["fingerprint"])
    )


def link_fingerprints(distinct_df: DataFrame, rule: SimHashRule) -> DataFrame:
    """Return edges (a, b) giving the same components as all fingerprint pairs within the radius.

    The trees are broadcast if they are small enough. Otherwise, each is shuffled to the single
    task that probes it.
    """
    members = shard_fingerprints(distinct_df, rule)
    n_members = members.count()
    n_groups = max(
        math.ceil(n_members / GROVE_SIZE),
        4 * distinct_df.sparkSession.sparkContext.defaultParallelism,
    )
    grouped = members.groupBy(pmod("shard", lit(n_groups)).alias("grove"))
    shard_groups = materialize(
        grouped.agg(collect_list(struct("shard", "fingerprint")).alias("members")),
        "groves",
    )
    trees = shard_groups.mapInArrow(_build_trees, TREES_SCHEMA)
    trees = trees.hint(
        "broadcast" if n_members * NODE_BYTES <= MAX_BROADCAST_BYTES else "merge"
    )
    return shard_groups.join(trees, "grove").mapInArrow(
        lambda batches: _probe_trees(batches, rule.radius), "a BIGINT, b BIGINT"
    )


def shard_fingerprints(distinct_df: DataFrame, rule: SimHashRule) -> DataFrame:
    """Return (``shard``, ``fingerprint``) rows, with at most ``rule.max_shard`` per shard.

    If the bits are split into ``radius + 1`` blocks, two fingerprints within the radius agree on
    a whole block (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
    A shard holds fingerprints that agree on the bits of a mask. Oversized shards, whether from a
    large corpus or from many similar texts, are split recursively on their remaining bits.
    """
    pending, masks, completed = (
        distinct_df.selectExpr("*", "0L AS mask", "0L AS shard"),
        [0],
        [],
    )
    while masks:
        map_args = ", ".join(
            f"{mask}L, array({', '.join(f'{m}L' for m in _expand_masks(mask, rule.radius))})"
            for mask in masks
        )
        members = pending.withColumn(
            "mask", expr(f"explode(map({map_args})[mask])")
        ).selectExpr(
            "fingerprint", "mask", "xxhash64(shard, mask, fingerprint & mask) AS shard"
        )
        sizes = members.groupBy("mask", "shard").count()
        oversized = materialize(
            sizes.filter(col("count") > rule.max_shard), "crowded-shards"
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            flagged = materialize(
                members.join(oversized, ["mask", "shard"], "left"), "shards"
            )
            members = flagged.filter("count IS NULL")
            pending = flagged.filter("count IS NOT NULL")
        completed.append(members.select("shard", "fingerprint"))
    return reduce(DataFrame.union, completed)


def _expand_masks(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each of ``radius + 1`` blocks of its unset bits, as int64 values."""
    bits = [*(1 << position for position in range(N_BITS - 1)), -(1 << N_BITS - 1)]
    unset_bits = [bit for bit in bits if not mask & bit]
    return [mask | sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)]


def _iter_shard_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row along with the shard and fingerprint arrays of its members."""
    for batch in batches:
        for row in batch.to_struct_array():
            yield row, *(field.to_numpy() for field in row["members"].values.flatten())


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, shards, fingerprints in _iter_shard_groups(batches):
        _, shard_indices, sizes = np.unique(
            shards, return_inverse=True, return_counts=True
        )
        non_singleton = sizes[shard_indices] > 1
        trees = BkTrees.grow(shards[non_singleton], fingerprints[non_singleton])
        arrays = {name: [array] for name, array in trees._asdict().items()}
        yield pa.record_batch({"grove": [row["grove"].as_py()], **arrays})


def _probe_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for row, shards, fingerprints in _iter_shard_groups(batches):
        trees = BkTrees(*(row[name].values.to_numpy() for name in BkTrees._fields))
        values, probe_ids = np.unique(fingerprints, return_inverse=True)
        node_ids = np.searchsorted(values, trees.values)
        roots = np.arange(len(values))
        for probes, nodes in trees.search(shards, fingerprints, radius):
            _union_sets(roots, probe_ids[probes], node_ids[nodes])
        non_root = values[roots] != values
        yield pa.record_batch({"a": values[non_root], "b": values[roots[non_root]]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
