import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from kerbstone.llm import bk_tree
from kerbstone.llm import simhash as simhash_module
from kerbstone.llm.bk_tree import BkTrees, hamming
from kerbstone.llm.simhash import (
    SimHashRule,
    drop_near_duplicates,
    near_duplicate_groups,
    shard_fingerprints,
    simhash,
    with_group_minimum,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import multiset, collect_multiset


def plain_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = [
        2 * sum(h >> position & 1 for h in hashes) > len(hashes)
        for position in range(64)
    ]
    return sum(bit << position for position, bit in enumerate(bits)) - (bits[63] << 64)


def brute_force_components(fingerprints: list[int], radius: int = 3) -> list[int]:
    values = np.array(fingerprints)
    labels = np.arange(len(fingerprints))
    adjacency = hamming(values[:, None], values[None, :]) <= radius
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_fingerprints(rng: random.Random) -> list[int]:
    """Generate random fingerprints, a long chain and a dense cluster sharing most of its bits."""
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(100)]
    for _ in range(60):
        fingerprints.append(
            fingerprints[-1] ^ sum(1 << bit for bit in rng.sample(range(63), 3))
        )
    for _ in range(400):
        fingerprints.append(
            fingerprints[0]
            ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(0, 5)))
        )
    rng.shuffle(fingerprints)
    return fingerprints


@given(st.text("aB É\n\t\x1f\u00a0", max_size=30))
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode(), 3) == plain_simhash(text)


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_search_matches_brute_force_within_each_shard(monkeypatch, radius):
    monkeypatch.setattr(bk_tree, "MAX_FRONTIER", 100)
    values = np.array(generate_fingerprints(random.Random(3)))
    shards = np.arange(len(values)) % 3
    matches = BkTrees.grow(shards, values).search(shards, values, radius)
    is_match = (hamming(values[:, None], values[None, :]) <= radius) & (
        shards[:, None] == shards
    )
    assert sorted(pair for block in matches for pair in zip(*block)) == list(
        zip(*is_match.nonzero())
    )


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(0).integers(2**63, size=1000)
    shards = np.zeros(1000)
    trees, visits = BkTrees.grow(shards, values), []
    monkeypatch.setattr(
        bk_tree, "hamming", lambda a, b: visits.append(len(a)) or hamming(a, b)
    )
    list(trees.search(shards, values, 3))
    assert sum(visits) < 0.15 * 1000**2


@pytest.mark.parametrize("max_shard, broadcast_bytes", [(1024, 2**20), (24, 0)])
def test_groups_match_brute_force(
    spark, scattered, monkeypatch, max_shard, broadcast_bytes
):
    monkeypatch.setattr(simhash_module, "MAX_BROADCAST_BYTES", broadcast_bytes)
    fingerprints = generate_fingerprints(random.Random(4))
    df = spark.createDataFrame(enumerate(fingerprints), "n BIGINT, fingerprint BIGINT")
    grouped = with_group_minimum(df, "n", SimHashRule(max_shard=max_shard))
    assert collect_multiset(grouped, "n", "minimum") == multiset(
        *enumerate(brute_force_components(fingerprints))
    )


def test_shards_do_not_exceed_max_size(spark):
    fingerprints = spark.range(512).toDF("fingerprint")
    sizes = (
        shard_fingerprints(fingerprints, SimHashRule(max_shard=40))
        .groupBy("shard")
        .count()
    )
    assert max(n for _, n in sizes.collect()) <= 40


def test_deduplicates_near_duplicates_and_edge_case_texts(spark):
    rng = random.Random(5)
    original = generate_text(rng, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        original + " more",
        generate_text(rng, 3000),
    ]
    fingerprints = list(map(plain_simhash, texts))
    components = brute_force_components(fingerprints)
    assert components[-4:] == [*[len(EDGE_CASE_TEXTS)] * 3, len(texts) - 1]
    docs = documents(spark, texts)
    assert collect_multiset(near_duplicate_groups(docs)) == multiset(
        *zip(range(len(texts)), fingerprints, components)
    )
    assert collect_multiset(drop_near_duplicates(docs)) == multiset(
        *{(n, texts[n]) for n in components}
    )


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    docs = documents(spark, ["a", "a", "a", "b", "b"], [None, 4, 4, None, None])
    assert collect_multiset(drop_near_duplicates(docs)) == multiset(
        (4, "a"), (None, "b")
    )
    assert collect_multiset(near_duplicate_groups(docs), "component_id") == {
        (4,): 3,
        (None,): 2,
    }
