"""Contract tests shared by all document operators, and tests of the reports built on them."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from kerbstone.llm import queries, queries_sql
from kerbstone.llm.decontamination import drop_contaminated, find_contamination
from kerbstone.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from kerbstone.llm.language import identify_languages, train_language_model
from kerbstone.llm.line_dedup import drop_repeated_lines
from kerbstone.llm.mixing import mix_sources, plan_mix
from kerbstone.llm.sharding import assign_shards
from kerbstone.llm.simhash import drop_near_duplicates
from kerbstone.llm.tokens import tokenizer_file, with_token_counts
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_by_id,
    documents,
    with_colliding_columns,
)
from tests.support import assert_matches_sql


def _make_benchmark_items(docs):
    return docs.sparkSession.sql("SELECT 1 AS item_id, 'elsewhere' AS text")


# Test ID -> (operator, columns it adds).
OPERATORS = {
    "mix": (lambda docs: mix_sources(docs, plan_mix(docs, lit(1))), []),
    "near copies": (drop_near_duplicates, []),
    "language": (
        lambda docs: identify_languages(docs, train_language_model(docs)),
        ["lang_pred", "score", "rejected"],
    ),
    "contamination": (
        lambda docs: find_contamination(docs, _make_benchmark_items(docs)),
        ["n_words", "spans", "n_hit", "contaminated"],
    ),
    "decontamination": (
        lambda docs: drop_contaminated(docs, _make_benchmark_items(docs)),
        [],
    ),
    "tokens": (
        lambda docs: with_token_counts(docs, tokenizer_file(queries.TOKENIZER)),
        ["n_tokens"],
    ),
    "shards": (lambda docs: assign_shards(docs, 3), ["shard", "slot"]),
    "lines": (drop_repeated_lines, ["n_lines", "n_dropped"]),
    "copies": (mark_exact_duplicates, ["keep_id", "group_size", "kept"]),
    "no copies": (drop_exact_duplicates, []),
}


def _make_labelled_docs(spark, texts):
    return documents(spark, texts).withColumns(
        {"lang": lit("en"), "source": lit("web")}
    )


@pytest.mark.parametrize("operator, added", OPERATORS.values(), ids=OPERATORS)
def test_overwrites_output_columns_and_preserves_others(spark, operator, added):
    docs = with_colliding_columns(_make_labelled_docs(spark, ["a b", "a b", "c"]))
    stale_docs = docs.select("*", *[lit("stale").alias(name) for name in added])
    result = operator(stale_docs)
    assert result.columns == stale_docs.columns
    assert_colliding_columns_preserved(result)
    assert "stale" not in result.first()


@pytest.mark.parametrize("operator, added", OPERATORS.values(), ids=OPERATORS)
def test_empty_input_returns_expected_columns(spark, operator, added):
    docs = _make_labelled_docs(spark, [])
    result = operator(docs)
    assert (result.columns, result.collect()) == ([*docs.columns, *added], [])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
    ],
    ids=["benchmark_overlap", "repeated_lines", "exact_duplicates"],
)
def test_reports_match_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_source_mix_report_meets_targets_within_tolerance(spark, large_dir):
    docs = collect_by_id(queries.read_table(spark, large_dir, "documents"))
    rows = queries.source_mix(spark, large_dir).collect()
    sampled = Counter()
    variance = Counter()
    max_size = Counter()
    targets = {}
    for row in rows:
        source = docs[row.doc_id].source
        assert row.taken in [row.size * copies for copies in range(4)]
        sampled[source] += row.taken
        variance[source] += row.size**2 / 4
        max_size[source] = max(max_size[source], row.size)
        targets[source] = row.target
    assert len(rows) == len(docs)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(abs(sampled[s] - targets[s]) < 4 * variance[s] ** 0.5 for s in targets)
    # Documents are sampled whole, so the rounding error can reach half a document's size.
    assert all(
        abs(sampled[s] - targets[s]) <= max(targets[s] / 100, max_size[s] / 2)
        for s in targets
    )


def test_shard_manifest_reports_positions_sizes_and_checksums(spark, odd_corpus_dir):
    docs = collect_by_id(queries.read_table(spark, odd_corpus_dir, "documents"))
    rows = queries.shard_manifest(spark, odd_corpus_dir).collect()
    assert sorted(24 * row.slot + row.shard for row in rows) == list(range(len(docs)))
    for row in rows:
        data = (docs[row.doc_id].text or "").encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(data) + 8,
            zlib.crc32(data),
            "rows",
        )


def test_fingerprints_are_reported_as_sixteen_hex_digits(spark, odd_corpus_dir):
    rows = collect_by_id(queries.near_duplicates(spark, odd_corpus_dir))
    assert tuple(rows[1]) == (1, "0" * 16, 0)
    assert all(
        f"{int(row.fingerprint, 16):016x}" == row.fingerprint for row in rows.values()
    )
