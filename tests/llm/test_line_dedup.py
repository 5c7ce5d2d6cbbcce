import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from kerbstone.llm.line_dedup import (
    LineDedupRule,
    compress_bitmap,
    drop_repeated_lines,
    line_keep_bitmaps,
    select_by_bitmap,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import multiset, collect_multiset


def brute_force_line_dedup(texts: list, rule: LineDedupRule):
    def dedup_key(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_lines = [(text or "").split("\n") for text in texts]
    counts = Counter(k for lines in doc_lines for k in set(map(dedup_key, lines)))
    seen = set()
    for doc_id, lines in enumerate(doc_lines):
        retained_lines = []
        for line in lines:
            exempt = (
                len(dedup_key(line)) < rule.min_length
                or counts[dedup_key(line)] < rule.min_documents
            )
            if exempt or (rule.keep_first and dedup_key(line) not in seen):
                retained_lines.append(line)
            seen.add(dedup_key(line))
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupRule(),
        LineDedupRule(2, 0, keep_first=True),
        LineDedupRule(12, 3, keep_first=True),
        LineDedupRule(1),
    ],
)
def test_line_dedup_matches_brute_force_across_batches_and_partitions(
    spark, scattered, rule
):
    rng = random.Random(2)
    pool = [
        *["Home", " HOME\r"] * 30,
        "",
        " ",
        "éé",
        "ÉÉ",
        *(f"line {n}" for n in range(70)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(pool, k=rng.randint(1, 17))) for _ in range(150)),
    ]
    deduplicated = drop_repeated_lines(documents(spark, texts), rule)
    assert collect_multiset(deduplicated) == multiset(
        *brute_force_line_dedup(texts, rule)
    )


@pytest.mark.parametrize("n_documents, n_dropped", [(9, 0), (10, 30)])
def test_threshold_uses_document_frequency(spark, scattered, n_documents, n_dropped):
    docs = documents(spark, ["\n".join(["menu"] * 30)] * n_documents)
    assert collect_multiset(drop_repeated_lines(docs), "n_dropped") == {
        (n_dropped,): n_documents
    }


def test_duplicate_rows_and_null_ids_count_as_separate_documents(spark):
    docs = documents(spark, ["x\na", "x\na", "b\nx"], [1, 1, None])
    assert collect_multiset(
        drop_repeated_lines(docs, LineDedupRule(3)), "doc_id", "text"
    ) == multiset((1, "a"), (1, "a"), (None, "b"))


def test_bitmap_output_excludes_text_column(spark):
    bitmaps = line_keep_bitmaps(
        documents(spark, ["a\nb\nb\nc", "B", "d"]), LineDedupRule(2)
    )
    assert bitmaps.columns == ["doc_id", "n_lines", "keep_bitmap"]
    assert sorted(map(tuple, bitmaps.collect())) == [
        (0, 4, [1, 2]),
        (1, 1, [0, 1]),
        (2, 1, []),
    ]


def test_bitmaps_round_trip_and_compress_long_runs(spark):
    subsets = [
        list(subset)
        for n in range(8)
        for subset in itertools.combinations(range(6, -1, -1), n)
    ]
    df = spark.createDataFrame(
        zip([*subsets, list(range(5, 9000))]), "cleared ARRAY<INT>"
    )
    bitmap = compress_bitmap(col("cleared"))
    results = df.select(
        "cleared", bitmap, select_by_bitmap(expr("sequence(0, 7)"), bitmap)
    )
    for cleared, runs, selected in results.collect():
        assert selected == sorted(set(range(8)) - set(cleared))
        assert len(runs) <= 8
