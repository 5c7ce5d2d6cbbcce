from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from kerbstone.llm import mixing
from kerbstone.llm.mixing import (
    cycling_weights,
    mix_sources,
    weights_by_source,
    plan_mix,
    word_count,
)
from kerbstone.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support import collect_multiset


def make_corpus(spark, **sizes: int):
    """Build the given number of one-word documents per source. ``none`` maps to a null source."""
    sources = [name for name, n in sizes.items() for _ in range(n)]
    return documents(spark, sources).withColumn("source", expr("nullif(text, 'none')"))


def targets(plan) -> dict:
    return dict(plan.select("source", "target").collect())


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts = dict(
        documents(spark, EDGE_CASE_TEXTS).select("doc_id", word_count()).collect()
    )
    assert counts == {
        n: len((text or "").encode().split()) for n, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    plan = plan_mix(
        make_corpus(spark, B=500, a=100, b=10, none=90), cycling_weights(1, 2, 3)
    )
    # Initially only "b" exceeds its cap. Its excess raises "a" from 200 to 335, also above its cap.
    assert targets(plan) == pytest.approx({"B": 185, "a": 300, "b": 30, None: 185})


def test_sources_without_words_or_weight_have_zero_target(spark):
    docs = make_corpus(spark, a=10, b=90, c=5).withColumn(
        "text", expr("nullif(text, 'c')")
    )
    plan = plan_mix(docs, weights_by_source({"a": 1, "c": 5}))
    assert targets(plan) == {"a": 30, "b": 0, "c": 0}
    assert collect_multiset(mix_sources(docs, plan), "doc_id") == {
        (n,): 3 for n in range(10)
    }


def test_copy_count_is_floor_or_ceil_of_sampling_rate(spark):
    docs = make_corpus(spark, big=4000, small=1000)
    mixed = mix_sources(docs, plan_mix(docs, lit(1)))
    assert mixed.columns == docs.columns
    assert "Python" not in get_executed_plan(mixed)
    copy_counts = collect_multiset(mixed, "source", "doc_id")
    assert {(source, n) for (source, _), n in copy_counts.items()} == {
        ("big", 1),
        ("small", 2),
        ("small", 3),
    }
    source_counts = Counter(source for source, _ in copy_counts.elements())
    assert source_counts == pytest.approx({"big": 2500, "small": 2500}, abs=100)


def test_sample_depends_on_seed_not_partitioning_or_join_strategy(
    spark, monkeypatch, scattered
):
    docs = make_corpus(spark, a=3000, none=300)
    plan = plan_mix(docs, cycling_weights(5, 1))
    baseline = collect_multiset(mix_sources(docs, plan))
    assert (
        collect_multiset(
            mix_sources(docs, plan_mix(docs, cycling_weights(5, 1), seed=1))
        )
        != baseline
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert collect_multiset(
        plan_mix(docs.repartition(7), cycling_weights(5, 1))
    ) == collect_multiset(plan)
    assert collect_multiset(mix_sources(docs.repartition(7), plan)) == baseline


def test_mix_includes_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, ["a"] * 3, [1, 1, None]).withColumn("source", lit("s"))
    mixed = mix_sources(docs, plan_mix(docs, lit(1), share=2))
    assert collect_multiset(mixed, "doc_id") == {(1,): 4, (None,): 2}


def test_resamples_only_sources_outside_tolerance(spark):
    skewed = spark.range(400).selectExpr(
        "id doc_id", "string(id % 10) source", "id * id DIV 9 n"
    )
    uniform = spark.range(400, 200_400).selectExpr("id doc_id", "'even' source", "1L n")
    docs = skewed.union(uniform)

    def get_seeds_and_max_error(tolerance: float) -> tuple[dict, float]:
        plan = plan_mix(
            docs, col("source_size"), share=0.5, size=col("n"), tolerance=tolerance
        )
        sampled = dict(mix_sources(docs, plan).groupBy("source").sum("n").collect())
        errors = [
            abs(sampled[source] / target - 1)
            for source, target in targets(plan).items()
        ]
        return dict(plan.select("source", "seed").collect()), max(errors)

    initial_seeds, initial_error = get_seeds_and_max_error(tolerance=10)
    seeds, error = get_seeds_and_max_error(tolerance=0.01)
    assert (
        len(set(initial_seeds.values())) == 1 and seeds["even"] == initial_seeds["even"]
    )
    assert error < 0.05 < initial_error


def test_source_mix_report_preserves_duplicate_rows(spark, tmp_path):
    docs = documents(spark, ["a b"] * 6, [1, 1, 1, 1, None, None]).withColumn(
        "source", lit("s")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = source_mix(spark, str(tmp_path))
    assert collect_multiset(report, "doc_id", "size", "taken") == {
        (1, 2, 2): 4,
        (None, 2, 2): 2,
    }
