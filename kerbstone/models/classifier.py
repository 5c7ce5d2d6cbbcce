"""The severity model: feature encoding, classes and trees, fitted and saved together.

Scoring always reuses the encoding from training, which prevents training-serving skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, xxhash64

from kerbstone.functions.sql_text import listed
from kerbstone.models.boosting import (
    TREE_BYTES_PER_ROW,
    BoostingSettings,
    TrainingMatrix,
    train_boosted_trees,
)
from kerbstone.models.calibration import Calibration
from kerbstone.models.forest import Tree, class_scores, trees_from_table, trees_to_table
from kerbstone.operators.classes import class_distribution
from kerbstone.operators.columns import drop_columns, select_columns
from kerbstone.operators.encoding import ENCODINGS, CategoryCodes, NumberCodes
from kerbstone.runtime import (
    Item,
    Result,
    materialize,
    max_jobs_in_memory,
    run_concurrently,
)
from kerbstone.schema import FEATURES, PERSON_KEY
from kerbstone.sources.store import TableStore


def code_array(features: Sequence[str]) -> Column:
    """Assemble the encoded feature columns into the input array for the trees."""
    return expr(f"array({listed(features)})")


def to_training_examples(
    encoded: DataFrame, features: Sequence[str], class_weights: Mapping[int, float]
) -> DataFrame:
    """Filter to the labels in ``class_weights`` and add ``codes``, ``target`` and ``weight``."""
    labels = lit(list(class_weights))
    weights = lit(list(class_weights.values()))
    target = (array_position(labels, col("label")) - 1).cast("int")
    filtered = encoded.filter(col("label").isin(list(class_weights)))
    examples = filtered.withColumns(
        {"codes": code_array(features), "target": target, "weight": weights[target]}
    )
    return drop_columns(examples, features)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted classifier. ``class_weights`` is keyed by training label, in class score order."""

    codes: CategoryCodes | NumberCodes
    class_weights: Mapping[int, float]
    trees: Sequence[Tree]
    settings: BoostingSettings
    n_train: int
    calibration: Calibration | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return self.codes.features

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with a zero-based ``prediction``. No label is required."""
        return self.score_encoded(self.codes.encode(df))

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Like ``score``, for rows already encoded with this model's encoder."""
        labels = ", ".join(f"{label}L" for label in self.class_weights)
        prediction = expr(
            f"array({labels})[array_position(_scores, array_max(_scores)) - 1]"
        )
        return (
            self._with_scores(encoded)
            .withColumn("prediction", prediction)
            .drop("_scores")
        )

    def calibrated_on(self, holdout: DataFrame) -> SeverityModel:
        """Return a copy of this model calibrated on labelled data not used in training."""
        scored = self._with_scores(
            self.codes.encode(holdout.select("label", *self.features))
        )
        examples = materialize(
            scored.selectExpr("_scores AS scores", "label"), "calibration"
        )
        return replace(self, calibration=Calibration.fit(examples))

    def risks(self, df: DataFrame, n_labels: int = 0) -> DataFrame:
        """Replace the feature columns with a ``probabilities`` array indexed by zero-based label.

        The array has at least ``n_labels`` entries. An uncalibrated model only corrects for the
        class weights.
        """
        calibration = self.calibration or Calibration.from_weights(self.class_weights)
        probs = calibration.probabilities(
            "_scores", max(n_labels, max(calibration.labels) + 1)
        )
        scored = self._with_scores(self.codes.encode(df))
        return scored.withColumn("probabilities", probs).drop("_scores")

    def _with_scores(self, encoded: DataFrame) -> DataFrame:
        scores = class_scores(self.trees, code_array(self.features), len(self.features))
        return drop_columns(encoded.withColumn("_scores", scores), self.features)


class TrainingSet:
    """Labelled data, preprocessed once and reusable across hyperparameter settings.

    The encoding, classes and class weights are derived from this data only. It is scanned three
    times, so materialize it first to avoid recomputing a long plan. ``partitions`` sets the number
    of tasks used to fit each tree; by default it is derived from the row count.
    """

    def __init__(
        self,
        labelled: DataFrame,
        features: Sequence[str] = FEATURES,
        encoding: str = "rank",
        partitions: int | None = None,
    ):
        train_df = select_columns(labelled, [*PERSON_KEY, "label", *features])
        classes = sorted(class_distribution(train_df).collect())
        if not classes:
            raise ValueError("there are no labelled people to train on")
        self.class_weights = {row.label: row.weight for row in classes}
        self.codes = ENCODINGS[encoding].fit(train_df, features)
        examples = to_training_examples(
            self.codes.encode(train_df), features, self.class_weights
        )
        self.matrix = TrainingMatrix.lay_out(
            examples.withColumn("row_id", xxhash64(*PERSON_KEY)),
            n_rows=sum(row.n for row in classes),
            n_features=len(features),
            n_classes=len(classes),
            partitions=partitions,
        )

    def fit(
        self, settings: BoostingSettings, progress: TableStore | None = None
    ) -> SeverityModel:
        trees = train_boosted_trees(self.matrix, settings, progress)
        return SeverityModel(
            self.codes, self.class_weights, trees, settings, self.matrix.n_rows
        )


def train_classifier(
    labelled: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    progress: TableStore | None = None,
) -> SeverityModel:
    """Train class-balanced boosted trees on all of ``labelled``, rank-encoding every feature."""
    return TrainingSet(labelled).fit(settings, progress)


def run_fits(
    labelled: DataFrame, fit: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``fit`` for each item concurrently, limiting parallelism to the available memory.

    Each fit may use some or all of ``labelled``. Without the limit, fits would evict each other's
    cached rows and reread them from disk at every tree level.
    """
    class_counts = [row.n for row in class_distribution(labelled).collect()]
    # Budget for one tree per class, plus about one more for the rows and their cumulative scores.
    cached_bytes = (len(class_counts) + 1) * sum(class_counts) * TREE_BYTES_PER_ROW
    spark = labelled.sparkSession
    return run_concurrently(spark, fit, items, max_jobs_in_memory(spark, cached_bytes))


def save_model(
    spark: SparkSession,
    model: SeverityModel,
    path: str,
    reports: Mapping[str, DataFrame] | None = None,
    origin: str | None = None,
) -> None:
    """Atomically overwrite the model and its ``reports`` at ``path``."""
    draft = TableStore(spark, path).draft()
    for old_table in draft.notes.get("model", {}).get("tables", []):
        draft.drop(old_table)
    tables = {"trees": trees_to_table(spark, model.trees), **(reports or {})}
    if isinstance(model.codes, CategoryCodes):
        tables["categories"] = model.codes.dictionary
    run_concurrently(
        spark, lambda name: draft.replace(name, tables[name], origin), tables
    )
    draft.notes["model"] = {
        "features": model.features,
        "class_weights": list(model.class_weights.items()),
        "settings": asdict(model.settings),
        "n_train": model.n_train,
        "calibration": model.calibration and asdict(model.calibration),
        "tables": list(tables),
    }
    draft.publish()


def load_model(spark: SparkSession, path: str) -> SeverityModel:
    store = TableStore(spark, path)
    if "model" not in store.notes:
        raise FileNotFoundError(f"no saved model in {path}")
    metadata = store.notes["model"]
    if "categories" in metadata["tables"]:
        encoder = CategoryCodes(store.read("categories"), metadata["features"])
    else:
        encoder = NumberCodes(metadata["features"])
    return SeverityModel(
        codes=encoder,
        class_weights=dict(metadata["class_weights"]),
        trees=trees_from_table(store.read("trees")),
        settings=BoostingSettings(**metadata["settings"]),
        n_train=metadata["n_train"],
        calibration=metadata["calibration"] and Calibration(**metadata["calibration"]),
    )
