import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from kerbstone.llm.suffix_array import BARRIER, SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
)
from tests.support import multiset, collect_multiset

SEQUENCES = st.lists(st.sampled_from([BARRIER, 0, 0, 0, 1, 1, 2]), max_size=40)


def make_benchmark_items(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_overlap(
    text: str | None, items: list, window: int
) -> tuple[int, int, set[str]]:
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(words_of, items)):
        width = min(window, len(item))
        ngrams = {tuple(item[n : n + width]) for n in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), matched_ids


@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_search_returns_all_matches_with_full_length(symbols, query, min_length):
    symbols, query = np.array([*symbols, BARRIER]), np.array([*query, BARRIER])

    def match_length(phrase: int, start: int) -> int:
        pairs = zip(query[phrase:], symbols[start:])
        return next(n for n, (a, b) in enumerate(pairs) if a != b or a == BARRIER)

    index = SuffixArray.build(symbols)
    actual = [
        (phrase, start, matches.length)
        for matches in index.search(query, np.full(len(query), min_length))
        for phrase, low, high in zip(*matches[:3])
        for start in index.order[low:high]
    ]
    candidates = [
        (p, s, match_length(p, s))
        for p in range(len(query))
        for s in range(len(symbols))
    ]
    assert sorted(actual) == [match for match in candidates if match[2] >= min_length]


def search_matches(
    symbols: list, query: list, min_length: int, skip_tails: bool
) -> set[tuple]:
    index, query = SuffixArray.build(np.array([*symbols, BARRIER])), np.array(
        [*query, BARRIER]
    )
    return {
        (phrase, start, matches.length)
        for matches in index.search(query, np.full(len(query), min_length), skip_tails)
        for phrase, low, high in zip(*matches[:3])
        for start in index.order[low:high]
    }


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_skip_tails_only_skips_suffixes_of_longer_matches(symbols, query, min_length):
    full, pruned = (
        search_matches(symbols, query, min_length, skip) for skip in (False, True)
    )
    assert pruned <= full
    assert all(
        (phrase - 1, start - 1, n + 1) in full for phrase, start, n in full - pruned
    )


def test_skip_tails_extends_long_match_only_once():
    item = list(range(3000))
    full_match = (0, 1, 3000)
    last_window = (2987, 2988, 13)
    assert search_matches([7, *item], item, 13, skip_tails=True) == {
        full_match,
        last_window,
    }


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(6), ContaminationRule(6, block_bytes=150, shard_bytes=200)],
)
def test_overlap_matches_brute_force_across_block_and_shard_sizes(
    spark, scattered, rule
):
    rng = random.Random(6)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbé7") + rng.choice([" ", "|", "_\n"]) for _ in range(n_words)
        )

    items = [
        None,
        "",
        "?",
        "two words",
        "very long " * 5,
        *(random_text(n) for n in range(4, 16)),
    ]
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng.randint(1, 150)) for _ in range(80))]
    results = collect_by_id(
        find_contamination(
            documents(spark, texts), make_benchmark_items(spark, items), rule
        )
    )
    for doc_id, row in results.items():
        item_ids = {span.item_id for span in row.spans}
        assert (row.n_words, row.n_hit, item_ids) == brute_force_overlap(
            texts[doc_id], items, rule.window
        )
    assert len(results) == len(texts)


def test_spans_and_threshold_boundary(spark):
    item = [f"w{n}" for n in range(30)]
    filler = ["x"] * 247
    texts = [
        item[:12],
        item[:13] + filler,
        item[:13] + filler + ["x"],
        ["x", "y", *item[5:25]],
    ]
    docs = documents(spark, list(map(" ".join, texts)))
    benchmark = make_benchmark_items(spark, [" ".join(item)])
    assert [
        tuple(span)
        for span in collect_by_id(find_contamination(docs, benchmark))[3].spans
    ] == [(2, 20, 20, "0")]
    clean_docs = drop_contaminated(docs, benchmark)
    assert get_executed_plan(clean_docs).count("search_shards") == 1
    assert collect_multiset(clean_docs, "doc_id") == multiset((0,), (2,))


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    docs = documents(spark, ["a b", "c d"]).orderBy("doc_id").coalesce(1)
    assert (
        drop_contaminated(docs, make_benchmark_items(spark, ["a b c d"])).count() == 2
    )
    rule = ContaminationRule(window=2)
    assert (
        drop_contaminated(
            docs, make_benchmark_items(spark, ["x a", "b x"]), rule
        ).count()
        == 2
    )


def test_handles_null_ids_duplicate_ids_and_empty_benchmark(spark):
    docs = documents(spark, ["a", "a", "b", "c"], [1, 1, None, None])
    benchmark = make_benchmark_items(spark, ["a", "b", "z"], [5, None, 5])
    assert collect_multiset(drop_contaminated(docs, benchmark)) == multiset((None, "c"))
    assert collect_multiset(
        drop_contaminated(docs, make_benchmark_items(spark, []))
    ) == collect_multiset(docs)
