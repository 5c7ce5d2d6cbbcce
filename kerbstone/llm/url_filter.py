"""Allow or block pages by URL, applying explicit rules first and falling back to a model.

The model is a logistic regression on hashed character n-grams of the host and the path, so it
generalises to hosts that resemble the labelled ones. Classification requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from kerbstone.operators.columns import unique_column_name
from kerbstone.runtime import truncate_lineage, create_scratch_dir

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

NGRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 1 << 16
TRAINING_PARTITION_ROWS = 20_000


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, n) for n in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _ngrams(url: Column) -> Column:
    """Return host and path character n-grams, tagged by URL part, with digits normalised to 0."""

    def extract_ngrams(name: str, part: Column, length: int) -> Column:
        padded = concat(lit("^"), regexp_replace(lower(part), r"\d", "0"), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(ngrams, lambda ngram: concat(lit(name[0]), ngram))

    parts = url_parts(url).items()
    return concat(
        *[extract_ngrams(name, part, n) for name, part in parts for n in NGRAM_LENGTHS]
    )


def train_url_model(
    labelled_df: DataFrame, max_examples: int = 200_000, reg_param: float = 0.003
) -> PipelineModel:
    """Train on a deterministic sample of up to ``max_examples`` (``url``, ``blocked``) rows.

    Rows with a null in either column are dropped, and rows are deduplicated. Raises ValueError
    unless both classes are present. The model can be saved and loaded like any Spark ML pipeline.
    """
    distinct_df = (
        labelled_df.selectExpr("url", "double(blocked) AS label").dropna().distinct()
    )
    sample = truncate_lineage(
        distinct_df.orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    )
    n_examples, n_blocked = sample.selectExpr("count(*)", "count_if(label = 1)").first()
    if not 0 < n_blocked < n_examples:
        raise ValueError("the labelled URLs must hold both allowed and blocked ones")
    train_df = sample.repartition(math.ceil(n_examples / TRAINING_PARTITION_ROWS))
    stages = [
        HashingTF(
            inputCol="ngrams", outputCol="features", numFeatures=N_FEATURES, binary=True
        ),
        LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=50, tol=1e-4
        ),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn("ngrams", _ngrams(col("url")))
    )
    # A newly fitted model references its session through the training summary, and not every
    # session is serialisable. Saving and reloading the model drops the summary.
    path = f"{create_scratch_dir(labelled_df.sparkSession, 'url-model')}/model"
    model.save(path)
    return PipelineModel.load(path)


def classify_urls(
    pages: DataFrame, model: PipelineModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` for each row's ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches,
    ``rule`` is null and the page is blocked if the model's ``block_score`` exceeds 0.5.
    A null URL, or one without ``://``, has an empty host and path and falls back to the model.
    Long URLs are not truncated, and duplicate rows get the same result. Only existing columns with
    these five names are overwritten. Empty input produces empty output.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    score_col = unique_column_name(pages, "score")
    model_input = pages.select(
        struct("*").alias("page"), _ngrams(col("url")).alias("ngrams")
    )
    scored = model.transform(model_input).select(
        "page.*", vector_to_array("probability")[1].alias(score_col)
    )

    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)
    )
    conditions = [(rule, rule.fits(col("host"), col("path"))) for rule in sorted_rules]
    model_verdict = when(col(score_col) > 0.5, BLOCK).otherwise(ALLOW)
    no_rule = lit(None).cast("string")
    result_cols = {
        "rule": coalesce(
            *[when(cond, rule.name) for rule, cond in conditions], no_rule
        ),
        "verdict": coalesce(
            *[when(cond, rule.verdict) for rule, cond in conditions], model_verdict
        ),
        "block_score": col(score_col),
    }
    return (
        scored.withColumns(url_parts(col("url")))
        .withColumns(result_cols)
        .drop(score_col)
    )
