"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is encoded as an L2-normalised TF-IDF vector of hashed character n-grams. Each language's
training texts are clustered by spherical k-means, so that each script or register gets its own
centroid. A text is assigned the language of the centroid with the highest cosine similarity, and
is rejected if that similarity is below a threshold. Short texts have low similarity to every
centroid, so the threshold depends on text length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, row_number, when

from kerbstone.functions.draws import uniform_draw
from kerbstone.llm.arrays import run_start_mask
from kerbstone.llm.frames import text_bytes, with_fields

UNDETERMINED = "und"

LONGEST_NGRAM = 3
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Limits the model size: it is serialised with the tasks, at 256 KB per centroid.
MAX_CENTROIDS = 1024


@dataclass(frozen=True)
class LanguageSettings:
    """Training and rejection settings for language identification.

    Centroids are fitted on at most ``max_documents`` untruncated texts per language. A text is
    rejected if its cosine similarity is below ``min_closeness`` times the median similarity of that
    language's distinct labelled texts of about the same length.
    """

    max_documents: int = 2000
    centroids: int = 4
    iterations: int = 8
    min_closeness: float = 0.5
    seed: int = 42


def build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and everything else to 0."""
    letters = [
        letter for letter in map(chr, range(sys.maxunicode + 1)) if letter.isalpha()
    ]
    table = np.zeros(ord(letters[-1]) + 2, dtype=np.uint32)
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table


def _ngram_features(text: bytes, letters: np.ndarray) -> np.ndarray:
    """Hash each character n-gram to a feature index.

    Non-letters only act as word separators, so a text without letters has no features.
    """
    code_points = np.frombuffer(
        f" {text.decode(errors='replace')} ".encode("utf-32-le"), np.uint32
    )
    normalized = letters.take(code_points, mode="clip")
    normalized = normalized[(normalized != 0) | run_start_mask(normalized)]
    hashes = [normalized * HASH_MULTIPLIER]
    for shift in range(1, LONGEST_NGRAM):
        prefixes = hashes[-1][:-1]
        hashes.append(
            ((prefixes ^ prefixes >> 15) + normalized[shift:] + shift) * HASH_MULTIPLIER
        )
    hashes[0] = hashes[0][normalized != 0]
    return np.concatenate(hashes) >> 32 - FEATURE_BITS


def count_ngrams(text: bytes, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of a text and their counts."""
    features = np.sort(_ngram_features(text, letters))
    starts = np.flatnonzero(run_start_mask(features))
    return features[starts].astype(np.intp), np.diff(starts, append=len(features))


def _tfidf_unit_vector(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.sqrt(weights @ weights)


class LanguageModel(NamedTuple):
    """A fitted nearest-centroid language classifier.

    ``centroids`` has one column per centroid, and ``first_centroids`` holds the index of each
    language's first column. ``limits`` maps each language to text lengths in n-grams and the
    minimum cosine similarity accepted at each length.
    """

    languages: list[str]
    letters: np.ndarray
    idf: np.ndarray
    centroids: np.ndarray
    first_centroids: np.ndarray
    limits: dict[str, np.ndarray]

    def cosines(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the cosine similarity to each language's nearest centroid."""
        scores = _tfidf_unit_vector(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        return np.maximum.reduceat(scores, self.first_centroids)

    def classify(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity and whether the text is rejected."""
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = self.cosines(features, counts)
        language = self.languages[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        return (
            language,
            cosine,
            bool(cosine < np.interp(counts.sum(), *self.limits[language])),
        )


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns of ``docs``.

    Document frequencies and rejection thresholds are computed over all labelled rows, in one pass
    each. Only the centroids are fitted on a sample. Rows with a null lang or no letters are
    ignored. If no rows remain, the model has no languages and rejects every text.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "doc_id", "string(lang) AS lang", "text"
    )
    letters = build_letter_table()
    sample = _sample_by_language(labelled, settings)
    idf = _compute_idf(labelled, letters)
    by_language = _vectorize(sample, letters, settings).groupBy("lang")
    clustered = by_language.applyInArrow(
        lambda group: _cluster(group, idf, settings), "lang STRING, centroids BINARY"
    )
    rows = sorted(clustered.collect())
    centroids = [
        np.frombuffer(row.centroids, np.float32).reshape(N_FEATURES, -1) for row in rows
    ]
    model = LanguageModel(
        languages=[row.lang for row in rows],
        letters=letters,
        idf=idf,
        centroids=np.hstack([np.zeros((N_FEATURES, 0), np.float32), *centroids]),
        first_centroids=np.cumsum([0, *(matrix.shape[1] for matrix in centroids)])[:-1],
        limits={},
    )
    return model._replace(
        limits=_compute_rejection_thresholds(labelled, model, settings)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, using only the text.

    Rejected texts are still assigned their nearest language. A text that is null or has no letters
    is labelled ``und``, scores 0 and is rejected. Ties are broken by language name. Long texts are
    not truncated, and duplicate rows get the same prediction. Existing columns with these three
    names are overwritten and all others are preserved. Empty input produces empty output.
    """
    return with_fields(docs, _predict_language(model))


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving all columns unchanged."""
    return docs.filter(~_predict_language(model)["rejected"])


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred STRING, score DOUBLE, rejected BOOLEAN")
    def classify(texts: pa.Array) -> pa.Array:
        results = (
            model.classify(*count_ngrams(text.as_py(), model.letters)) for text in texts
        )
        return pa.StructArray.from_arrays(
            list(zip(*results)), ["lang_pred", "score", "rejected"]
        )

    return classify(text_bytes())


def _compute_idf(labelled: DataFrame, letters: np.ndarray) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature.

    Each task emits one partial count per feature. An extra feature index holds the document count.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                features = _ngram_features(text.as_py(), letters).astype(np.intp)
                counts[features] += 1
                counts[N_FEATURES] += len(features) > 0
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    texts = labelled.select(text_bytes().alias("text"))
    partial_counts = texts.mapInArrow(count_documents, "feature BIGINT, n BIGINT")
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.ones(N_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] += totals["n"].to_numpy()
    return (1 + np.log(frequencies[N_FEATURES] / frequencies[:N_FEATURES])).astype(
        np.float32
    )


def _sample_by_language(labelled: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample about ``max_documents`` rows per language, filtering them before any shuffle."""
    max_languages = MAX_CENTROIDS // settings.centroids
    counts = labelled.groupBy("lang").count().take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(
            f"at most {max_languages} languages fit with so many centroids each"
        )
    fractions = [
        when(col("lang") == lang, settings.max_documents / n) for lang, n in counts
    ]
    draw = uniform_draw(["doc_id", "text"], settings.seed, "language")
    candidates = labelled.select("lang", "text", draw.alias("draw"))
    is_sampled = col("draw") < coalesce(*fractions, lit(0.0))
    return candidates.filter(is_sampled & col("text").rlike(r"\p{L}"))


def _vectorize(
    sample: DataFrame, letters: np.ndarray, settings: LanguageSettings
) -> DataFrame:
    """Encode texts as ``features`` and ``counts`` arrays.

    Only the first ``max_documents`` rows per language, ordered by ``rank``, are kept.
    """

    @arrow_udf("features ARRAY<INT>, counts ARRAY<INT>")
    def vectorize(texts: pa.Array) -> pa.Array:
        columns = zip(*(count_ngrams(text.as_py(), letters) for text in texts))
        arrays = [pa.array(column, pa.list_(pa.int32())) for column in columns]
        return pa.StructArray.from_arrays(arrays, ["features", "counts"])

    vectors = with_fields(sample, vectorize(text_bytes())).drop("text")
    rank = row_number().over(
        Window.partitionBy("lang").orderBy("draw", "features", "counts")
    )
    return vectors.withColumn("rank", rank).filter(
        col("rank") <= settings.max_documents
    )


def _cluster(group: pa.Table, idf: np.ndarray, settings: LanguageSettings) -> pa.Table:
    """Run spherical k-means for one language, dropping empty clusters."""
    group = group.sort_by("rank")
    features = group["features"].to_numpy()
    counts = group["counts"].to_numpy()
    vectors = [
        (idx, _tfidf_unit_vector(idx, n, idf)) for idx, n in zip(features, counts)
    ]
    initial_vectors = vectors[: settings.centroids]
    centroids = _compute_centroids(initial_vectors, np.arange(len(initial_vectors)))
    for _ in range(settings.iterations):
        nearest = [
            (weights @ centroids.take(idx, axis=0)).argmax() for idx, weights in vectors
        ]
        centroids = _compute_centroids(
            vectors, np.unique(nearest, return_inverse=True)[1]
        )
    return pa.table({"lang": group["lang"][:1], "centroids": [centroids.tobytes()]})


def _compute_centroids(vectors: list[tuple], cluster_ids: np.ndarray) -> np.ndarray:
    sums = np.zeros((N_FEATURES, cluster_ids.max() + 1))
    for (idx, weights), cluster_id in zip(vectors, cluster_ids):
        sums[idx, cluster_id] += weights
    return (sums / np.linalg.norm(sums, axis=0)).astype(np.float32)


def _compute_rejection_thresholds(
    labelled: DataFrame, model: LanguageModel, settings: LanguageSettings
) -> dict[str, np.ndarray]:
    """Compute thresholds from the median similarity per language and power-of-two length bucket.

    Below the shortest bucket, thresholds decrease linearly to 0.
    """

    @arrow_udf("length BIGINT, cosine DOUBLE")
    def score_texts(texts: pa.Array, languages: pa.Array) -> pa.Array:
        lengths, cosines = [], []
        for text, language in zip(texts, languages.to_pylist()):
            features, counts = count_ngrams(text.as_py(), model.letters)
            lengths.append(counts.sum())
            cosines.append(
                float(model.cosines(features, counts)[model.languages.index(language)])
            )
        return pa.StructArray.from_arrays([lengths, cosines], ["length", "cosine"])

    supported = labelled.filter(col("lang").isin(model.languages))
    scores = supported.select(
        "lang", score_texts(text_bytes(), "lang").alias("text")
    ).distinct()
    # Rounding limits the exact median to about 1,000 distinct values, regardless of corpus size.
    buckets = scores.groupBy("lang", expr("floor(log2(text.length)) AS band"))
    thresholds = {language: [(0.0, 0.0)] for language in model.languages}
    for language, bucket, median in buckets.agg(
        F.median(F.round("text.cosine", 3))
    ).collect():
        if bucket is not None:
            thresholds[language].append(
                (2 ** (bucket + 0.5), settings.min_closeness * median)
            )
    return {
        language: np.array(sorted(points)).T.copy()
        for language, points in thresholds.items()
    }
