import random

import corpus_pipeline
from kerbstone.llm.queries import read_table
from kerbstone.runtime import materialize
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_multiset


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    longest_text = docs.orderBy("n_chars").tail(1)[0].text
    # Synthetic texts: an unknown language, a null, a near-duplicate and a benchmark item.
    injected_texts = {
        9001: generate_text(random.Random(1), 200, "αβγδεζηθ"),
        9002: None,
        9003: longest_text + " the",
        9004: read_table(spark, sample_dir, "benchmark").first().text,
    }
    rows = [(doc_id, text, None, "src0", 0) for doc_id, text in injected_texts.items()]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))

    columns = docs.columns
    ids = [collect_multiset(docs, "doc_id")]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_dir), name)
        ids.append(collect_multiset(docs, "doc_id"))

    dropped = [
        {n for (n,) in before.keys() - after.keys()}
        for before, after in zip(ids, ids[1:])
    ]
    assert dropped[0] == {9001, 9002} and 9003 in dropped[1] and 9004 in dropped[2]
    assert len(ids[3]) > 0.8 * len(ids[0])
    assert dropped[3] and 1 < max(ids[4].values()) <= 3
    assert ids[5] == ids[4]
    assert sorted(24 * row.slot + row.shard for row in docs.collect()) == list(
        range(docs.count())
    )


def test_pipeline_is_deterministic_on_edge_case_corpus(spark, odd_corpus_dir):
    first_run = collect_multiset(corpus_pipeline.run(spark, odd_corpus_dir))
    assert first_run and first_run == collect_multiset(
        corpus_pipeline.run(spark, odd_corpus_dir)
    )


def test_extra_columns_pass_through_every_stage(spark, odd_corpus_dir):
    docs = with_colliding_columns(read_table(spark, odd_corpus_dir, "documents"))
    docs = docs.selectExpr(
        "*", "1 AS rejected", "2 AS contaminated", "3 AS component_id"
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, odd_corpus_dir), name)
    assert_colliding_columns_preserved(docs)
    assert set(collect_multiset(docs, "rejected", "contaminated", "component_id")) == {
        (1, 2, 3)
    }


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
