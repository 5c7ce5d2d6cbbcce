import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kerbstone.llm import tokens
from kerbstone.llm.queries import TOKENIZER, read_table, token_counts
from kerbstone.llm.tokens import (
    Vocabulary,
    count_bpe_tokens,
    tokenizer_file,
    with_token_counts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import multiset, collect_multiset

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "\r",
    ";",
    "=",
    "<s>",
    "<0x41>",
    "the",
    "ing",
    "a",
    "é",
    "😀",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_file(TOKENIZER))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_bpe_tokens("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 3
    assert count_bpe_tokens("abcd", {"bc": 3, "ab": 1, "cd": 2, "abcd": 4}) == 1
    assert count_bpe_tokens("aaab", {"aa": 0, "ab": 1}) == 2


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_token_counts_match_sentencepiece(library, vocabulary, texts):
    counts = vocabulary.count([text.encode() for text in texts], library, {})
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_edge_cases_and_duplicate_rows_with_small_cache(
    spark, scattered, monkeypatch, library
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 3)
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 20)
    texts = [*EDGE_CASE_TEXTS, " " * 5000, "ab" * 50_000] * 2
    docs = documents(spark, texts, [None, 1] * (len(texts) // 2))
    result = with_token_counts(docs, tokenizer_file(TOKENIZER))
    expected = [(text, len(library.encode(text or ""))) for text in texts]
    assert collect_multiset(result, "text", "n_tokens") == multiset(*expected)


def test_token_counts_report_on_large_corpus(spark, large_dir, library):
    docs = read_table(spark, large_dir, "documents").collect()
    counts = map(len, library.encode([doc.text for doc in docs]))
    expected = [
        (d.doc_id, len(d.text.encode()), n, n > 4096) for d, n in zip(docs, counts)
    ]
    assert collect_multiset(token_counts(spark, large_dir)) == multiset(*expected)
