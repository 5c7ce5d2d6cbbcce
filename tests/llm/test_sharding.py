import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbstone.llm.feistel import FeistelPermutation
from kerbstone.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support import multiset, collect_multiset


@given(st.integers(0, 3000), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(size))
    )


def test_consecutive_indices_are_uniformly_distributed_over_large_range():
    permutation = FeistelPermutation(10**12, 1)
    positions = permutation.forward(np.arange(10_000))
    assert np.histogram(positions, 10, (0, 10**12))[0].min() > 880
    assert abs(np.corrcoef(positions[:-1], positions[1:])[0, 1]) < 0.04
    with pytest.raises(ValueError):
        permutation.forward(np.array([10**12]))


def test_shard_and_slot_are_derived_from_id_rank(spark, scattered):
    ids = [None, -(2**63), *range(-50, 3000, 3), *range(2**63 - 5, 2**63)]
    sharded = assign_shards(documents(spark, ["same"] * len(ids), ids), 24, seed=5)
    positions = FeistelPermutation(len(ids), 5).forward(np.arange(len(ids))).tolist()
    expected = [
        (doc_id, position % 24, position // 24)
        for doc_id, position in zip(ids, positions)
    ]
    assert collect_multiset(sharded, "doc_id", "shard", "slot") == multiset(*expected)
    assert "Exchange" not in get_executed_plan(sharded)


def test_duplicate_id_assignment_is_independent_of_partitioning(spark, configure):
    texts = [*EDGE_CASE_TEXTS, *["copy"] * 586, *["other"] * 400]
    docs = documents(spark, texts, [*[200] * 600, *range(400)])
    baseline = assign_shards(docs, 7)
    assert collect_multiset(baseline, "shard", "slot") == multiset(
        *[(p % 7, p // 7) for p in range(1000)]
    )
    configure("spark.sql.shuffle.partitions", "1")
    assert collect_multiset(assign_shards(docs.repartition(5), 7)) == collect_multiset(
        baseline
    )
    assert collect_multiset(assign_shards(docs, 7, seed=1)) != collect_multiset(
        baseline
    )


def test_written_shards_are_in_slot_order(spark, scattered, tmp_path):
    write_shards(assign_shards(documents(spark, ["x"] * 200), 3), str(tmp_path / "out"))
    for shard, size in enumerate([67, 67, 66]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(size))
