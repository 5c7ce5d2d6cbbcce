"""Test that a hot key (a third of all rows) is split across tasks and lost output is recomputed."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from kerbstone.llm import exact_dedup, line_dedup, sharding
from kerbstone.llm.pinning import ADDRESS, PinnedRows
from kerbstone.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.support import collect_multiset

NUM_ROWS = 30_000


@pytest.fixture
def lopsided(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    text = "if(id % 3 = 0, 'the same text', sha2(string(id), 256))"
    return spark.range(0, NUM_ROWS, 1, 6).selectExpr("id AS doc_id", f"{text} AS text")


def largest_task_share(df) -> float:
    partition_sizes = collect_multiset(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / NUM_ROWS


def test_large_duplicate_group_does_not_skew_partitions(lopsided):
    duplicates = exact_dedup._verify_candidates(
        lopsided.withColumn(ADDRESS, col("doc_id"))
    )
    assert collect_multiset(duplicates, "group.keep_id", "group.size") == {
        (NUM_ROWS - 3, NUM_ROWS // 3): NUM_ROWS // 3
    }
    assert largest_task_share(duplicates) < 0.1

    groups = near_duplicate_groups(lopsided)
    assert groups.filter("component_id = 0").count() == NUM_ROWS // 3
    assert largest_task_share(groups) < 0.2


def test_frequent_line_does_not_skew_partitions(lopsided, monkeypatch):
    task_shares = []
    original_fn = line_dedup._frequent_at_borders

    def record_task_share(blocks, rule):
        task_shares.append(largest_task_share(blocks))
        return original_fn(blocks, rule)

    monkeypatch.setattr(line_dedup, "_frequent_at_borders", record_task_share)
    assert (
        line_dedup.drop_repeated_lines(lopsided).filter("text = ''").count()
        == NUM_ROWS // 3
    )
    assert task_shares[0] < 0.1


def test_row_numbering_splits_hot_key_across_partitions(lopsided):
    skewed_id_expr = "if(doc_id % 3 = 0, 7, doc_id) AS doc_id"
    keys = lopsided.selectExpr(f"doc_id AS {ADDRESS}", skewed_id_expr, "0 AS cells")
    numbered = sharding._with_row_number(keys)
    assert sorted(row.number for row in numbered.collect()) == list(range(NUM_ROWS))
    assert largest_task_share(numbered) < 0.15


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.mark_exact_duplicates,
        line_dedup.drop_repeated_lines,
        drop_near_duplicates,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, monkeypatch, operator):
    docs = spark.range(0, 600, 1, 4).selectExpr(
        "id AS doc_id", "string(id % 250 div 5) AS text"
    )
    expected = collect_multiset(operator(docs))
    original_attach = PinnedRows.attach
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    first_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()

    def attach_and_drop_shuffle_output(pinned, results):
        attached = original_attach(pinned, results)
        for shuffle_id in range(
            first_shuffle_id, spark.sparkContext._jsc.sc().newShuffleId()
        ):
            if tracker.containsShuffle(shuffle_id):
                tracker.unregisterAllMapAndMergeOutput(shuffle_id)
        return attached

    monkeypatch.setattr(PinnedRows, "attach", attach_and_drop_shuffle_output)
    assert collect_multiset(operator(docs.repartitionByRange(5, "text"))) == expected
