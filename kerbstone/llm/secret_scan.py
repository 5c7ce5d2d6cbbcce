"""Detect secrets in text, using a random forest to filter out false positives.

A broad regex extracts candidates. The forest scores each one on its length, character class
transitions, dictionary word coverage, file path and surrounding words. It is trained with Spark ML
and then compiled to a single SQL expression, so a scan uses only built-in functions and extracts,
scores and redacts within each row, without a shuffle.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbstone.llm.frames import let, text_or_empty, with_fields
from kerbstone.models.nodes import Node, read_trees
from kerbstone.operators.columns import unique_column_name
from kerbstone.runtime import truncate_lineage

# Candidate patterns. Each matches only the value, not the key name that precedes it.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,}+)*+"
    r"(?:(?s:.{0,8192}?)-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
)
URL_PASSWORD = r"(?<=:)(?<=://[\w.%-]{1,64}:)[^\s/@]{4,}+(?=@)"
ASSIGNED_VALUE = (
    r"""(?<=[=:][ ]?["']?)(?<=(?:=|(?i:key|token|secret|passw(?:or)?d)["']?:)[ ]?["']?)"""
    r"""[^\s"'=,;&][^\s"',;&]{5,}+"""
)
LONG_TOKEN = (
    r"(?=[\w+/-]{16})(?=.[a-z+/-]*+[A-Z\d_])"
    r"[\w+/-]++(?:\.[\w-]{8,}+)*+(?:={1,2}+(?!\w))?+(?!=)"
)
CANDIDATE = (
    rf"(?<![\w+/-])(?:{PRIVATE_KEY}|{URL_PASSWORD}|{ASSIGNED_VALUE}|{LONG_TOKEN})"
)

# A run of a single character class. The number of transitions is the number of runs minus one.
CHARACTER_RUN = r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
WORD = r"[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])"
DICTIONARY_WORD = r"[A-Za-z]{3,}"

# Prefixes of well-known service tokens, JSON Web Tokens and PEM key blocks.
ISSUER_PREFIX = (
    r"^(?:A[KS]IA|AIza|gh[opsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox.-|eyJ|-----)"
)

CONTEXT_CHARS = 60
CONTEXT_WORDS = 3
OFFSET_BLOCK_SIZE = 128
TRAINING_PARTITION_ROWS = 20_000

# Spark ML stops at a node if none of its sampled features can split it. Most context features are
# constant deep in a tree, so the default small subset would stop tree growth too early.
FEATURE_SAMPLE_FRACTION = 0.7


@dataclass(frozen=True)
class ForestSettings:
    """Random forest training settings.

    Training uses at most ``max_findings`` labelled findings. ``cues`` is the number of most
    frequent context tokens (path and surrounding words) to use as features.
    """

    max_findings: int = 100_000
    cues: int = 150
    trees: int = 24
    depth: int = 9
    seed: int = 42


@dataclass(frozen=True)
class SecretModel:
    dictionary: Sequence[str]
    cues: Sequence[str]
    trees: Sequence[Sequence[Node]]


def longest_word_pattern(words: Iterable[str]) -> str:
    """Build a trie-structured regex that matches the longest of ``words`` at a position.

    Matching cost depends on the word length, not on the dictionary size.
    """
    words = sorted(words)
    branches = [
        re.escape(first_char) + longest_word_pattern(word[1:] for word in group)
        for first_char, group in itertools.groupby(
            filter(None, words), key=lambda word: word[0]
        )
    ]
    if branches and not words[0]:
        branches.append("")
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def _extract_words(text: Column) -> Column:
    return transform(regexp_extract_all(text, lit(WORD), 0), lambda word: lower(word))


def _extract_context_tokens(finding: Column) -> Column:
    """Return the words in the path and around the candidate, each prefixed with its source."""
    before = reverse(_extract_words(finding["before"]))
    sources = {
        "path": _extract_words(finding["path"]),
        "name": F.slice(before, 1, 1),
        "before": F.slice(before, 1, CONTEXT_WORDS),
        "after": F.slice(_extract_words(finding["after"]), 1, CONTEXT_WORDS),
    }

    def tag_words(source: str) -> Column:
        return transform(sources[source], lambda word: concat(lit(f"{source}:"), word))

    return concat(*map(tag_words, sources))


def _extract_features(
    finding: Column, dictionary: Sequence[str], context_vocab: Sequence[str]
) -> Column:
    """Build the feature array for a struct of candidate, before, after and path."""
    value = finding["candidate"]
    length = greatest(F.length(value), lit(1))

    def match_fraction(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    base_features = [
        length,
        (regexp_count(value, lit(CHARACTER_RUN)) - 1) / length,
        match_fraction(f"(?i){longest_word_pattern(dictionary)}"),
        *map(match_fraction, ["[0-9]", "[A-Z]", "[^a-zA-Z0-9]"]),
        value.rlike(ISSUER_PREFIX),
        finding["before"].rlike(r"""[=:] ?["']?\z"""),
    ]
    vocab = split(lit(" ".join(context_vocab)), " ")
    token_flags = let(
        _extract_context_tokens(finding),
        lambda tokens: transform(
            vocab, lambda t: array_contains(tokens, t).cast("double")
        ),
    )
    return concat(
        array(*[feature.cast("double") for feature in base_features]), token_flags
    )


def _forest_sql(trees: Sequence[Sequence[Node]], features: str) -> str:
    """Build SQL that scores ``features`` as the mean secret probability across the trees."""

    def node_sql(tree: Sequence[Node], node: Node) -> str:
        if node.is_leaf:
            return f"{node.statistics[1] / sum(node.statistics)!r}D"
        left = node_sql(tree, tree[node.left])
        right = node_sql(tree, tree[node.right])
        return f"if({features}[{node.feature}] <= {node.threshold!r}D, {left}, {right})"

    tree_exprs = ", ".join(node_sql(tree, tree[0]) for tree in trees)
    return f"aggregate(array({tree_exprs}), 0D, (total, vote) -> total + vote) / {len(trees)}"


def train_secret_model(
    labelled_df: DataFrame,
    dictionary: Iterable[str],
    settings: ForestSettings = ForestSettings(),
) -> SecretModel:
    """Train on findings with ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``.

    ``before`` and ``after`` hold the text around the candidate. ``dictionary`` lists the common
    words that make up placeholders and identifiers. Rows with a null candidate or label are
    dropped, other nulls are treated as empty strings, and rows are deduplicated. Raises ValueError
    unless both classes are present.
    """
    text_cols = ["candidate", "before", "after", "path"]
    finding = struct(*[coalesce(name, lit("")).alias(name) for name in text_cols])
    valid_df = labelled_df.dropna(subset=["candidate", "is_secret"]).select(
        finding.alias("finding"), col("is_secret").cast("double").alias("label")
    )
    sort_keys = [xxhash64("finding"), "finding", "label"]
    sample = truncate_lineage(
        valid_df.distinct().orderBy(*sort_keys).limit(settings.max_findings)
    )
    n_findings, n_secrets = sample.selectExpr("count(*)", "count_if(label = 1)").first()
    if not 0 < n_secrets < n_findings:
        raise ValueError(
            "the labelled findings must hold both secrets and false alarms"
        )

    words = sorted(
        {word.lower() for word in dictionary if re.fullmatch(DICTIONARY_WORD, word)}
    )
    counts = (
        sample.select(explode(_extract_context_tokens(col("finding"))).alias("cue"))
        .groupBy("cue")
        .count()
    )
    top_tokens = (
        counts.filter("count > 1").orderBy(desc("count"), "cue").take(settings.cues)
    )
    context_vocab = [row.cue for row in top_tokens]

    features = array_to_vector(_extract_features(col("finding"), words, context_vocab))
    train_df = sample.repartition(math.ceil(n_findings / TRAINING_PARTITION_ROWS))
    # Most findings are false positives. Without class weights, mixed leaves would miss secrets.
    weight = expr(
        f"if(label = 1, {(n_findings - n_secrets) / n_secrets}D, 1D) AS weight"
    )
    forest = RandomForestClassifier(
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        featureSubsetStrategy=str(FEATURE_SAMPLE_FRACTION),
        seed=settings.seed,
    ).fit(
        truncate_lineage(train_df.select(features.alias("features"), "label", weight))
    )
    return SecretModel(
        words, context_vocab, read_trees(labelled_df.sparkSession, forest)
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    path: Column | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``findings``, ``n_secrets`` and ``redacted`` (text with secrets replaced by ``mask``).

    Each candidate produces a finding with ``start`` (1-based character offset), ``length``,
    ``score`` and ``is_secret`` (whether the score exceeds ``threshold``). ``path`` is the source
    path of each text; a null or omitted path contributes no context tokens.

    Null and empty texts have no findings and an empty ``redacted`` value. Long texts are not
    truncated, and duplicate rows get the same result. Only existing columns with these three names
    are overwritten. Empty input produces empty output.
    """
    path = lit("") if path is None else coalesce(path.cast("string"), lit(""))
    parsed_col = unique_column_name(docs, "cut")
    scores_col = unique_column_name(docs, "scores")
    scores = expr(
        f"transform({parsed_col}.features, f -> {_forest_sql(model.trees, 'f')})"
    )
    scored = docs.withColumn(parsed_col, _extract_candidates(path, model)).withColumn(
        scores_col, scores
    )
    result = let(
        col(parsed_col).withField("scores", col(scores_col)),
        lambda c: _build_scan_result(c, threshold, mask),
    )
    return with_fields(scored, result).drop(parsed_col, scores_col)


def _extract_candidates(path: Column, model: SecretModel) -> Column:
    """Return a struct of candidate ``values``, the text ``gaps`` around them, and ``features``."""
    text = text_or_empty()

    def build_struct(values: Column, gaps: Column) -> Column:
        def build_features(value: Column, index: Column) -> Column:
            finding = struct(
                value.alias("candidate"),
                F.right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
                path.alias("path"),
            )
            return let(
                finding,
                lambda bound: _extract_features(bound, model.dictionary, model.cues),
            )

        features = transform(values, build_features).alias("features")
        return struct(values.alias("values"), gaps.alias("gaps"), features)

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, CANDIDATE)).otherwise(array(text))
        return let(gaps, lambda bound: build_struct(values, bound))

    return let(regexp_extract_all(text, lit(CANDIDATE), 0), with_gaps)


def _build_scan_result(candidates: Column, threshold: float, mask: str) -> Column:
    values = candidates["values"]
    gaps = candidates["gaps"]
    scores = candidates["scores"]

    def build_finding(end: Column, index: Column) -> Column:
        length = F.length(values[index])
        return struct(
            (end - length + 1).alias("start"),
            length.alias("length"),
            scores[index].alias("score"),
            (scores[index] > threshold).alias("is_secret"),
        )

    def redact(value: Column, index: Column) -> Column:
        return concat(
            when(scores[index] > threshold, mask).otherwise(value), gaps[index + 1]
        )

    lengths = transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return struct(
        transform(let(lengths, _running_totals), build_finding).alias("findings"),
        size(F.filter(scores, lambda score: score > threshold))
        .cast("long")
        .alias("n_secrets"),
        concat(gaps[0], array_join(transform(values, redact), "")).alias("redacted"),
    )


def _running_totals(steps: Column) -> Column:
    """Compute prefix sums, summing blocks first to stay fast on texts with many candidates."""

    def sum_range(values: Column, first: Column, last: Column) -> Column:
        elements = transform(sequence(first, last), lambda index: get(values, index))
        return aggregate(array_compact(elements), lit(0), lambda acc, x: acc + x)

    def prefix_sum(block_sums: Column, index: Column) -> Column:
        block = (index / OFFSET_BLOCK_SIZE).cast("int")
        return sum_range(block_sums, lit(-1), block - 1) + sum_range(
            steps, block * OFFSET_BLOCK_SIZE, index
        )

    block_starts = sequence(lit(0), size(steps), lit(OFFSET_BLOCK_SIZE))
    last = size(steps) - 1
    sums = transform(
        block_starts,
        lambda i: sum_range(steps, i, least(i + OFFSET_BLOCK_SIZE - 1, last)),
    )
    return let(
        sums, lambda bound: transform(steps, lambda _, index: prefix_sum(bound, index))
    )
