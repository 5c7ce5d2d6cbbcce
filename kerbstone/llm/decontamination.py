"""Benchmark contamination detection using suffix arrays over the training documents.

Each task groups its documents into shards of a few megabytes and builds a word-level suffix array
per shard. Every suffix of every benchmark item is looked up by binary search, which gives the
positions and full lengths of all verbatim matches. No document is shuffled, and since words are
compared rather than hashed, the matches are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    expr,
    greatest,
    sort_array,
    struct,
)

from kerbstone.llm.arrays import (
    split_bytes,
    expand_ranges,
    slices_by_weight,
    text_chunks,
)
from kerbstone.llm.frames import text_bytes, with_fields
from kerbstone.llm.suffix_array import BARRIER, SuffixArray
from kerbstone.operators.columns import unique_column_name
from kerbstone.runtime import materialize

# Words consist of digits, letters and non-ASCII bytes. All other bytes become spaces.
WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
END_OF_TEXT = b"|"

MATCH_BATCH_SIZE = 1_000_000
SPAN_FIELDS = ("first_word", "n_words", "longest_match", "item_id")
OVERLAP_TYPE = """
    n_words BIGINT,
    spans ARRAY<STRUCT<first_word BIGINT, n_words BIGINT, longest_match BIGINT, item_id STRING>>
"""


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds and memory limits for contamination detection.

    A match requires ``window`` consecutive words of an item, or all words of a shorter item.
    A document is contaminated if matches cover at least ``min_percent`` of its words.

    The other two settings bound memory and never change the result. The benchmark is sent to the
    tasks in blocks of ``block_bytes``, with one pass over the documents for each block, and a
    suffix array covers about ``shard_bytes`` of whole documents.
    """

    window: int = 13
    min_percent: float = 5
    block_bytes: int = 16 << 20
    shard_bytes: int = 4 << 20

    def __post_init__(self):
        if min(self.window, self.block_bytes, self.shard_bytes) < 1:
            raise ValueError("window, block_bytes and shard_bytes must be at least 1")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``n_hit`` (words in any span) and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A span merges overlapping matches of one
    item and holds the zero-based ``first_word``, ``n_words``, the ``longest_match`` length and
    the ``item_id`` as a string.

    Null and empty texts never match on either side, and a very long text gets its own shard.
    Rows with null or duplicate IDs are searched normally. The four output columns overwrite only
    columns of the same name. An empty benchmark matches nothing; empty input gives empty output.
    """
    overlap_col = unique_column_name(docs, "overlap")
    overlap_df = _with_overlap(docs, benchmark, rule, overlap_col)
    return with_fields(overlap_df, _contamination_result(col(overlap_col), rule)).drop(
        overlap_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving all columns unchanged."""
    overlap_col = unique_column_name(docs, "overlap")
    overlap_df = _with_overlap(docs, benchmark, rule, overlap_col)
    return overlap_df.filter(
        ~_contamination_result(col(overlap_col), rule)["contaminated"]
    ).drop(overlap_col)


def _contamination_result(overlap: Column, rule: ContaminationRule) -> Column:
    def add_coverage(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["first_word"] + span["n_words"])
        n_added = end - greatest(acc["end"], span["first_word"])
        return struct(end.alias("end"), (acc["n"] + n_added).alias("n"))

    spans = sort_array(overlap["spans"])
    n_hit = aggregate(spans, expr("named_struct('end', 0L, 'n', 0L)"), add_coverage)[
        "n"
    ]
    contaminated = (n_hit > 0) & (100 * n_hit >= rule.min_percent * overlap["n_words"])
    return struct(
        overlap["n_words"].alias("n_words"),
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        contaminated.alias("contaminated"),
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, overlap_col: str
) -> DataFrame:
    blocks = _iter_benchmark_blocks(benchmark, rule)
    overlap_df = docs.withColumn(overlap_col, _find_overlap(next(blocks), rule))
    for block in blocks:
        spans = concat(col(overlap_col)["spans"], _find_overlap(block, rule)["spans"])
        previous_df = materialize(overlap_df, "overlap")
        overlap_df = previous_df.withColumn(
            overlap_col, col(overlap_col).withField("spans", spans)
        )
    return overlap_df


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts``, ending each with a marker. Return the tokens and the marker indices."""
    separator = b" %b " % END_OF_TEXT
    normalized = b" " + separator.join(
        [*(text.translate(WORD_BYTES) for text in texts), b""]
    )
    data = np.frombuffer(normalized, np.uint8)
    starts, stops = (np.flatnonzero(np.diff(data != ord(" "))) + 1).reshape(-1, 2).T
    words = split_bytes(
        normalized.translate(None, b" "), np.append(0, np.cumsum(stops - starts))
    )
    return words, np.flatnonzero(data[starts] == ord(END_OF_TEXT))


def _encode_words(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Map words to vocabulary indices.

    End-of-text markers and out-of-vocabulary words become ``BARRIER``, as no match can span them.
    """
    return pc.index_in(words, value_set=vocabulary).fill_null(BARRIER).to_numpy()


class _BenchmarkBlock(NamedTuple):
    """An encoded block of benchmark items.

    For each symbol, ``item`` holds its item index and ``shortest`` the item's minimum match length.
    """

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    item: np.ndarray
    shortest: np.ndarray

    @classmethod
    def of(cls, rows: list, window: int) -> _BenchmarkBlock:
        words, text_ends = _split_words([bytes(row.text) for row in rows])
        unique_words = words.unique()
        vocabulary = unique_words.filter(pc.not_equal(unique_words, END_OF_TEXT))
        sizes = np.diff(text_ends, prepend=-1)
        item_indices = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
        min_lengths = np.minimum(sizes - 1, window).astype(np.int32)[item_indices]
        ids = pa.array([row.item_id for row in rows], pa.string())
        return cls(
            ids, vocabulary, _encode_words(words, vocabulary), item_indices, min_lengths
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, rule: ContaminationRule
) -> Iterator[_BenchmarkBlock]:
    """Yield one or more blocks, each within ``rule.block_bytes`` unless a single item is larger."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    block_rows, n_bytes = [], 0
    for row in items.toLocalIterator():
        row_bytes = len(row.text) + len(row.item_id or "") + 1
        if block_rows and n_bytes + row_bytes > rule.block_bytes:
            yield _BenchmarkBlock.of(block_rows, rule.window)
            block_rows, n_bytes = [], 0
        block_rows.append(row)
        n_bytes += row_bytes
    yield _BenchmarkBlock.of(block_rows, rule.window)


def _find_overlap(block: _BenchmarkBlock, rule: ContaminationRule) -> Column:
    @arrow_udf(OVERLAP_TYPE)
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = text_chunks(texts, rule.shard_bytes)
        return pa.concat_arrays([_search_shard(shard, block) for shard in shards])

    return search_shards(text_bytes())


def _search_shard(texts: list[bytes], block: _BenchmarkBlock) -> pa.Array:
    words, text_ends = _split_words(texts)
    suffix_array = SuffixArray.build(_encode_words(words, block.vocabulary))
    spans = np.zeros((4, 0), dtype=np.int64)
    for matches in suffix_array.search(block.symbols, block.shortest, skip_tails=True):
        for batch in slices_by_weight(matches.high - matches.low, MATCH_BATCH_SIZE):
            match_indices, ranks = expand_ranges(
                matches.low[batch], matches.high[batch]
            )
            item = block.item[matches.phrase[batch][match_indices]]
            start = suffix_array.order[ranks]
            new_spans = [
                item,
                start,
                start + matches.length,
                np.full_like(start, matches.length),
            ]
            spans = _merge_spans(np.hstack([spans, new_spans]), len(words))

    item, start, stop, longest = spans[:, np.argsort(spans[1])]
    text_starts = np.append(0, text_ends + 1)
    first_word = start - text_starts[np.searchsorted(text_ends, start)]
    records = pa.StructArray.from_arrays(
        [first_word, stop - start, longest, block.ids.take(item)], SPAN_FIELDS
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(start, text_starts), records
    )
    return pa.StructArray.from_arrays(
        [text_ends - text_starts[:-1], spans_by_text], ["n_words", "spans"]
    )


def _merge_spans(spans: np.ndarray, n_symbols: int) -> np.ndarray:
    """Merge overlapping spans per item. The array rows are item, start, stop and longest match."""
    item, start, stop, longest = spans[:, np.lexsort((spans[1], spans[0]))]
    # Offset each item into a disjoint range so a single running maximum works for all items.
    max_stop = np.maximum.accumulate(item * n_symbols + stop)
    group_starts = np.flatnonzero(
        item * n_symbols + start >= np.append(0, max_stop[:-1])
    )
    merged = [np.maximum.reduceat(values, group_starts) for values in (stop, longest)]
    return np.vstack([item[group_starts], start[group_starts], *merged])
