"""Training, validating and promoting the severity model.

The jobs take cleaned person records and scan them several times, so prefer a stored table as input.
Category encodings and class weights are always fitted on the training rows only.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kerbstone.functions.dates import accident_year
from kerbstone.functions.draws import assign_fold, uniform_draw
from kerbstone.models.boosting import BoostingSettings
from kerbstone.models.classifier import (
    SeverityModel,
    TrainingSet,
    load_model,
    run_fits,
    save_model,
    train_classifier,
)
from kerbstone.operators.classes import split_people
from kerbstone.operators.columns import union_all
from kerbstone.operators.metrics import (
    classification_report,
    confusion_matrix,
    count_outcomes,
    overall_scores,
)
from kerbstone.operators.people import with_labels
from kerbstone.runtime import truncate_lineage, materialize, run_concurrently
from kerbstone.schema import FEATURES, PERSON_KEY
from kerbstone.sources.records import as_records
from kerbstone.sources.store import TableStore

log = logging.getLogger(__name__)

TRAINING_COMPLETED = "training completed"


@dataclass(frozen=True)
class TrainingResult:
    """The fitted model and its ``outcomes`` on the test set (see ``count_outcomes``)."""

    model: SeverityModel
    outcomes: DataFrame

    def reply(self) -> dict:
        """Return the job status and evaluation metrics as plain Python values."""
        scores = overall_scores(self.outcomes).first()
        matrix = confusion_matrix(self.outcomes).orderBy("label", "prediction")
        return {
            "status": TRAINING_COMPLETED,
            "accuracy": scores.accuracy,
            "f1_macro": scores.f1_macro,
            "confusion_matrix": as_records(matrix),
            "classification_report": as_records(
                classification_report(self.outcomes).sort("entry")
            ),
        }


def train_job(
    people: DataFrame,
    model_path: str,
    settings: BoostingSettings = BoostingSettings(),
    *,
    features: Sequence[str] = FEATURES,
    encoding: str = "rank",
    strict_labels: bool = False,
    partitions: int | None = None,
    origin: str | None = None,
) -> TrainingResult:
    """Train, evaluate and save a model using an 80/20 train/test split of the labelled rows.

    The test ``scores``, ``confusion_matrix`` and ``classification_report`` are saved with it.
    Training checkpoints its trees to ``<model_path>/progress`` and resumes from there.
    """
    spark = people.sparkSession
    train_df, test_df = split_people(with_labels(people, strict_labels), settings.seed)
    checkpoint_store = TableStore(spark, f"{model_path}/progress")
    model = TrainingSet(train_df, features, encoding, partitions).fit(
        settings, checkpoint_store
    )
    outcomes = evaluate(model, test_df)
    reports = {
        "scores": overall_scores(outcomes),
        "confusion_matrix": confusion_matrix(outcomes),
        "classification_report": classification_report(outcomes),
    }
    save_model(spark, model, model_path, reports, origin)
    _log_reports(reports)
    return TrainingResult(model, outcomes)


def evaluate(model: SeverityModel, labelled_df: DataFrame) -> DataFrame:
    """Score the labelled rows once and return the outcome counts used to compute all metrics."""
    return truncate_lineage(
        count_outcomes(model.score(labelled_df.select("label", *model.features)))
    )


def calibrate_job(
    people: DataFrame, model_path: str, settings: BoostingSettings
) -> DataFrame:
    """Train on 60% of the labelled rows, calibrate on 20% and save the calibrated model.

    Returns each row's ``label``, split (``side``) and ``probabilities`` from the saved model, one
    per label from 0 to the highest. The ``test`` split is held out from both steps.
    """
    spark = people.sparkSession
    draw = uniform_draw(PERSON_KEY, settings.seed, "calibration")
    split = when(draw < 0.6, "train").when(draw < 0.8, "calibrate").otherwise("test")
    split_df = with_labels(people).select(
        *PERSON_KEY, "label", split.alias("side"), *FEATURES
    )
    checkpoint_store = TableStore(spark, f"{model_path}/progress")
    model = train_classifier(
        split_df.filter("side = 'train'"), settings, checkpoint_store
    )
    save_model(
        spark, model.calibrated_on(split_df.filter("side = 'calibrate'")), model_path
    )
    return load_model(spark, model_path).risks(
        split_df, split_df.agg(F.max("label")).first()[0] + 1
    )


def cross_validate_job(
    people: DataFrame, store: TableStore, settings: BoostingSettings, folds: int = 5
) -> DataFrame:
    """Compute out-of-fold predictions for every labelled row using k-fold cross-validation.

    Stores and returns ``fold_predictions``. Accuracy and macro F1 per fold go to ``fold_scores``.
    """
    folds_df = with_labels(people).withColumn(
        "fold", assign_fold(PERSON_KEY, folds, settings.seed)
    )
    staging = store.draft()

    def predict_fold(fold: int) -> DataFrame:
        model = train_classifier(folds_df.filter(f"fold != {fold}"), settings)
        test_df = folds_df.filter(f"fold = {fold}").select(
            *PERSON_KEY, "label", "fold", *FEATURES
        )
        return model.score(test_df)

    predictions = run_fits(folds_df, predict_fold, range(1, folds + 1))
    staging.replace("fold_predictions", union_all(predictions))
    outcomes = count_outcomes(staging.read("fold_predictions"), by=["fold"])
    staging.replace("fold_scores", overall_scores(outcomes, by=["fold"]))
    staging.publish()
    _log_reports({"fold_scores": store.read("fold_scores")})
    return store.read("fold_predictions")


def tune_job(
    people: DataFrame, model_path: str, candidates: Sequence[BoostingSettings]
) -> DataFrame:
    """Fit all candidates on one split and save the ``best`` by macro F1; ties go to the first.

    Returns one row per ``candidate``, numbered from 1, with its hyperparameters and test scores.
    """
    train_df, test_df = split_people(with_labels(people), candidates[0].seed)
    training_set = TrainingSet(train_df)
    encoded_test_df = materialize(
        training_set.codes.encode(test_df.select("label", *FEATURES)), "held-out"
    )

    def run_trial(settings: BoostingSettings) -> tuple[SeverityModel, DataFrame]:
        model = training_set.fit(settings)
        return model, truncate_lineage(
            overall_scores(count_outcomes(model.score_encoded(encoded_test_df)))
        )

    trials = run_fits(train_df, run_trial, candidates)
    best_index = _best_score_index([scores for _, scores in trials])
    best_model, best_scores = trials[best_index]
    save_model(people.sparkSession, best_model, model_path, {"scores": best_scores})
    return union_all(
        _with_trial_metadata(
            scores,
            candidate=index + 1,
            depth=model.settings.depth,
            rate=model.settings.rate,
            rounds=model.settings.rounds,
            n_train=model.n_train,
            best=index == best_index,
        )
        for index, (model, scores) in enumerate(trials)
    )


def backtest_job(
    people: DataFrame, settings: BoostingSettings, n_years: int = 3
) -> DataFrame:
    """Score each of the latest years with a model trained only on the years before it."""
    dated_df = (
        with_labels(people)
        .withColumn("year", accident_year())
        .filter("year IS NOT NULL")
    )
    # Safe to collect: years have two digits, so there are at most 100 distinct values.
    years = sorted(row.year for row in dated_df.select("year").distinct().collect())

    def evaluate_year(year: int) -> DataFrame:
        model = train_classifier(dated_df.filter(f"year < {year}"), settings)
        scores = overall_scores(evaluate(model, dated_df.filter(f"year = {year}")))
        return _with_trial_metadata(scores, test_year=year, n_train=model.n_train)

    results = run_fits(dated_df, evaluate_year, years[1:][-n_years:])
    if not results:
        schema = "test_year INT, n_train BIGINT, n_test BIGINT, accuracy DOUBLE, f1_macro DOUBLE"
        return people.sparkSession.createDataFrame([], schema)
    return union_all(results)


def promote_job(
    retrained: SeverityModel, model_path: str, people: DataFrame
) -> DataFrame:
    """Replace the saved model only if ``retrained`` has a strictly higher macro F1 on ``people``.

    Returns one row each for the ``current`` and ``retrained`` models, flagging which was ``kept``.
    """
    spark = people.sparkSession
    labelled_df = with_labels(people)
    models = {"current": load_model(spark, model_path), "retrained": retrained}
    outcomes = run_concurrently(
        spark, lambda name: evaluate(models[name], labelled_df), models
    )
    scores = dict(zip(models, map(overall_scores, outcomes)))
    best_name = list(models)[_best_score_index(list(scores.values()))]
    log.info("keeping the %s model in %s", best_name, model_path)
    if best_name == "retrained":
        save_model(spark, retrained, model_path, {"scores": scores[best_name]})
    return union_all(
        _with_trial_metadata(
            scores[name], model=name, n_train=model.n_train, kept=name == best_name
        )
        for name, model in models.items()
    )


def _log_reports(reports: Mapping[str, DataFrame]) -> None:
    """Log small reports (one row per class, class pair or fold) if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        for name, report in reports.items():
            for record in as_records(report):
                log.info("%s: %s", name, record)


def _best_score_index(scores: Sequence[DataFrame]) -> int:
    """Return the index of the highest macro F1; ties go to the first."""
    f1_scores = [df.first().f1_macro for df in scores]
    return f1_scores.index(max(f1_scores))


def _with_trial_metadata(scores: DataFrame, n_train: int, **metadata) -> DataFrame:
    """Prepend trial metadata columns to a single row of test scores."""
    return scores.select(
        *[lit(value).alias(name) for name, value in metadata.items()],
        lit(n_train).cast("long").alias("n_train"),
        col("n_scored").alias("n_test"),
        "accuracy",
        "f1_macro",
    )
