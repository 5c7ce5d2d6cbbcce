"""Count tokens for a SentencePiece BPE model without producing token ids.

Texts are split at boundaries that no vocabulary piece can span, which yields short, frequently
repeated segments. BPE merges are applied to each distinct segment using a heap and a linked list,
and its token count is cached.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from kerbstone.llm.arrays import split_bytes, text_chunks
from kerbstone.llm.frames import text_bytes

# SentencePiece's space marker. This module replaces it with a single-byte space.
SPACE_MARK = "▁"

# Linked list next pointer of a symbol that has been merged into its predecessor.
MERGED = -1

CHUNK_BYTES = 4 << 20
MAX_REMEMBERED = 1_000_000
MAX_REMEMBERED_BYTES = 48


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a model in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_bpe_tokens(segment: str, ranks: dict[str, int]) -> int:
    """Count the tokens left after BPE merges, applied lowest rank first and leftmost on ties.

    A symbol is identified by the index of its first character. Out-of-vocabulary characters count
    as one token per UTF-8 byte.
    """
    n, get_rank = len(segment), ranks.get
    prev_pos = list(range(-1, n + 2))
    next_pos = prev_pos[2:]
    # Pack each pair's rank, start and end into one integer to reduce the heap's memory use.
    base = n + 1
    heap = [
        (rank * base + left) * base + left + 2
        for left in range(n - 1)
        if (rank := get_rank(segment[left : left + 2])) is not None
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        pair = heapq.heappop(heap)
        left, end = pair // base % base, pair % base
        right = next_pos[left]
        if right == MERGED or next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, MERGED, left
        n_merges += 1
        if left and (rank := get_rank(segment[prev_pos[left] : end])) is not None:
            heapq.heappush(heap, (rank * base + prev_pos[left]) * base + end)
        if end < n and (rank := get_rank(segment[left : next_pos[end]])) is not None:
            heapq.heappush(heap, (rank * base + left) * base + next_pos[end])
    if not segment.isascii():
        n += sum(len(symbol.encode()) - 1 for symbol in segment if symbol not in ranks)
    return n - n_merges


class Vocabulary(NamedTuple):
    """A model's piece ``ranks`` and ``cuts``, a table of byte pairs where text can be split.

    The serialised ``model`` is kept only for text normalisation.
    """

    model: bytes
    ranks: dict[str, int]
    cuts: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a BPE model with byte fallback. Raises ValueError for other model types."""
        model = Path(path).read_bytes()
        sp = SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        scores = {
            sp.id_to_piece(piece_id).replace(SPACE_MARK, " "): sp.get_score(piece_id)
            for piece_id in range(sp.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        score_ranks = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }
        ranks = {piece: score_ranks[score] for piece, score in scores.items()}
        can_split = np.ones((256, 256), dtype=bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in map(str.encode, ranks) for pair in zip(piece, piece[1:])
        }:
            can_split[pair] = False
        vocabulary = cls(model, ranks, can_split)

        sample_text = "".join([*list(ranks)[::8], "\U0010fffd\U0010fffd"]).encode()
        if vocabulary.count([sample_text], sp, {})[0] != len(sp.encode(sample_text)):
            raise ValueError(
                f"{path} is not a plain byte-pair model with byte fallback"
            )
        return vocabulary

    def count(
        self,
        texts: list[bytes],
        normalizer: SentencePieceProcessor,
        cache: dict[bytes, int],
    ) -> np.ndarray:
        """Count the tokens in each text. ``cache`` stores segment counts across calls."""
        marker = SPACE_MARK.encode()
        normalized = [
            normalizer.normalize(text).replace(marker, b" ") if text else b""
            for text in texts
        ]
        text_bounds = np.cumsum([0, *map(len, normalized)])
        data = b"".join(normalized)
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = self.cuts.ravel()[
            codes[:-1].astype(np.uint16) << 8 | codes[1:]
        ]
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)

        def count_and_cache(segment: bytes) -> int:
            n_tokens = count_bpe_tokens(segment.decode(), self.ranks)
            if len(segment) <= MAX_REMEMBERED_BYTES:
                cache[segment] = n_tokens
            return n_tokens

        if len(cache) > MAX_REMEMBERED:
            cache.clear()
        segments = split_bytes(data, bounds).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [cache.get(seg) or count_and_cache(seg) for seg in distinct], np.int64
        )
        prefix_sums = np.append(0, np.cumsum(counts[segments.indices.to_numpy()]))
        return np.diff(prefix_sums[np.searchsorted(bounds, text_bounds)])


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count excluding BOS and EOS tokens.

    The model is loaded on the driver and shipped with the tasks. Null and empty texts have zero
    tokens, long texts are not truncated, and strings such as ``<s>`` are treated as plain text.
    Rows are counted independently, including duplicates. Only an existing ``n_tokens`` column is
    overwritten. Empty input produces empty output.
    """
    vocabulary = Vocabulary.load(model_path)
    # Each Python worker keeps its own copy of a broadcast, so the cache persists across tasks.
    cache = docs.sparkSession.sparkContext.broadcast({})

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = SentencePieceProcessor(model_proto=vocabulary.model)
        for texts in batches:
            chunks = text_chunks(texts, CHUNK_BYTES)
            counts = [
                vocabulary.count(chunk, normalizer, cache.value) for chunk in chunks
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", arrow_udf(count_tokens, "bigint")(text_bytes()))
