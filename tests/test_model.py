import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.functions import col, expr, spark_partition_id, translate, udf, when

from kerbstone.functions.draws import assign_fold
from kerbstone.jobs.training import (
    backtest_job,
    calibrate_job,
    cross_validate_job,
    promote_job,
    train_job,
)
from kerbstone.models import boosting
from kerbstone.models.boosting import BoostingSettings
from kerbstone.models.classifier import (
    TrainingSet,
    load_model,
    save_model,
    train_classifier,
)
from kerbstone.models.forest import LEAF
from kerbstone.operators.classes import split_people
from kerbstone.operators.people import with_labels
from kerbstone.schema import FEATURES, PERSON_KEY
from kerbstone.sources.store import Transaction
from tests.made_up import generate_learnable_people
from tests.support import (
    InjectedFailure,
    track_concurrent_calls,
    macro_f1,
    collect_multiset,
    stop,
)

SETTINGS = BoostingSettings(rounds=4, depth=4, rate=0.3)
PEOPLE = generate_learnable_people(900)


def make_people_df(spark, people: list[dict]):
    schema = pa.schema((name, pa.string()) for name in PEOPLE[0])
    return spark.createDataFrame(pa.Table.from_pylist(people, schema))


def trees_to_lists(trees) -> list:
    return [[np.array(field).tolist() for field in tree] for tree in trees]


def reference_leaf(tree, person: dict) -> int:
    node = 0
    while tree.feature[node] != LEAF:
        feature = FEATURES[tree.feature[node]]
        code = RANKS[feature].index(person[feature] or "NaN")
        node = tree.left[node] if code <= tree.threshold[node] else tree.right[node]
    return node


def reference_scores(trees, person: dict) -> np.ndarray:
    scores = np.zeros(3)
    for tree in trees:
        scores[tree.target] += tree.score[reference_leaf(tree, person)]
    return scores


RANKS = {
    name: sorted({person[name] or "NaN" for person in PEOPLE}) for name in FEATURES
}
SEVERITIES = ["1", "2", "7"]
WEIGHTS = {
    grav: len(PEOPLE) / (3 * n)
    for grav, n in Counter(p["grav"] for p in PEOPLE).items()
}


@pytest.fixture(scope="module")
def people(spark):
    return make_people_df(spark, PEOPLE)


@pytest.fixture(scope="module")
def training_set(people):
    return TrainingSet(with_labels(people))


@pytest.fixture(scope="module")
def model(training_set):
    return training_set.fit(SETTINGS)


def test_production_settings():
    settings = BoostingSettings()
    assert (settings.rounds, settings.depth, settings.rate, settings.seed) == (
        400,
        8,
        0.05,
        42,
    )
    assert (settings.row_sample, settings.column_sample) == (0.8, 0.8)
    with pytest.raises(ValueError, match="rounds"):
        BoostingSettings(rounds=0)


def test_classes_and_weights_are_derived_from_training_data(model):
    assert model.class_weights == {int(grav) - 1: WEIGHTS[grav] for grav in SEVERITIES}


def test_model_generalizes_to_unseen_data(spark, model):
    scored_df = model.score(
        with_labels(make_people_df(spark, generate_learnable_people(400, seed=1)))
    )
    assert (
        macro_f1(collect_multiset(scored_df, "label", "prediction").elements()) > 0.85
    )


def test_leaf_scores_match_newton_steps_on_weighted_log_loss(training_set):
    settings = replace(SETTINGS, row_sample=1.0)
    trees = training_set.fit(settings).trees
    for tree_index, tree in enumerate(trees):
        residual = defaultdict(float)
        hessian = defaultdict(float)
        for person in PEOPLE:
            exp_scores = np.exp(
                reference_scores(trees[: tree_index - tree.target], person)
            )
            probability = exp_scores[tree.target] / exp_scores.sum()
            is_target = SEVERITIES[tree.target] == person["grav"]
            leaf = reference_leaf(tree, person)
            weight = WEIGHTS[person["grav"]]
            residual[leaf] += weight * (is_target - probability)
            hessian[leaf] += weight * 2 * probability * (1 - probability)
        assert set(residual) == set(np.flatnonzero(tree.feature == LEAF))
        for leaf in residual:
            step = (
                settings.rate * residual[leaf] / (hessian[leaf] + settings.leaf_penalty)
            )
            assert tree.score[leaf] == pytest.approx(step, abs=1e-3)


def test_row_order_and_partitioning_do_not_change_the_trees(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_PARTITION_ROWS", 200)
    layouts = [
        make_people_df(spark, PEOPLE).coalesce(1),
        make_people_df(spark, PEOPLE[::-1]).repartition(7),
    ]
    first, second = (train_classifier(with_labels(df), SETTINGS) for df in layouts)
    assert trees_to_lists(first.trees) == trees_to_lists(second.trees)


def test_holdout_set_does_not_leak_into_training(people, tmp_path):
    train_df, test_df = split_people(people)
    modified_df = train_df.unionByName(
        test_df.replace({"1": "9", "2": "0"}, subset=["grav", "secu"])
    )
    first, second = (
        train_job(df, str(tmp_path / name), replace(SETTINGS, rounds=2))
        for name, df in (("first", people), ("second", modified_df))
    )
    assert trees_to_lists(first.model.trees) == trees_to_lists(second.model.trees)
    assert first.model.class_weights == second.model.class_weights


def test_learning_rate_changes_splits_after_first_round(training_set, model):
    def get_splits(trees) -> list:
        return [(tree.feature.tolist(), tree.threshold.tolist()) for tree in trees]

    high_rate_trees = training_set.fit(replace(SETTINGS, rounds=2, rate=1.0)).trees
    assert get_splits(high_rate_trees[:3]) == get_splits(model.trees[:3])
    assert get_splits(high_rate_trees[3:]) != get_splits(model.trees[3:6])


def test_groups_with_same_majority_class_get_separate_leaves(spark):
    records = [
        {
            **PEOPLE[0],
            "num_acc": f"{percent}-{n}",
            "lum": str(percent),
            "grav": "12"[n >= 2 * percent],
        }
        for percent in (99, 60, 40, 1)
        for n in range(200)
    ]
    model = TrainingSet(with_labels(make_people_df(spark, records)), ["lum"]).fit(
        BoostingSettings(rounds=1)
    )
    assert [(tree.feature == LEAF).sum() for tree in model.trees] == [4, 4]


def test_columns_are_sampled_per_tree(training_set):
    trees = training_set.fit(replace(SETTINGS, rounds=1, column_sample=0.06)).trees
    feature_sets = [frozenset(tree.feature.tolist()) - {LEAF} for tree in trees]
    assert len(set(feature_sets)) == 3 and all(
        len(features) <= 2 for features in feature_sets
    )


def test_uninterrupted_fit_does_not_rescore_earlier_trees(
    training_set, model, store, monkeypatch
):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "class_scores", stop)
    assert trees_to_lists(
        training_set.fit(SETTINGS, progress=store).trees
    ) == trees_to_lists(model.trees)


def test_resumed_fit_produces_identical_trees(training_set, model, store, monkeypatch):
    started_rounds = []
    sum_leaves = boosting._sum_leaves

    def sum_leaves_or_fail(*args):
        started_rounds.append(args[-1])
        return stop() if started_rounds == [1, 2, 3, 4] else sum_leaves(*args)

    monkeypatch.setattr(boosting, "_sum_leaves", sum_leaves_or_fail)
    with pytest.raises(InjectedFailure):
        training_set.fit(SETTINGS, progress=store)
    assert trees_to_lists(
        training_set.fit(SETTINGS, progress=store).trees
    ) == trees_to_lists(model.trees)
    assert started_rounds == [1, 2, 3, 4, 4]


def test_partition_count_is_configurable(people):
    df = TrainingSet(with_labels(people), partitions=11).matrix.rows
    assert len(collect_multiset(df.select(spark_partition_id()))) == 11


def test_cross_validation_predictions_are_out_of_fold(people, store):
    # Only fold 1 has severity 9, along with a feature value that perfectly predicts it.
    in_first_fold = assign_fold(PERSON_KEY, 2, SETTINGS.seed) == 1
    modified_df = people.withColumns(
        {
            name: when(in_first_fold, "9").otherwise(people[name])
            for name in ("grav", "agg")
        }
    )
    predictions_df = cross_validate_job(
        modified_df, store, replace(SETTINGS, rounds=1), folds=2
    )
    assert set(
        collect_multiset(predictions_df.selectExpr("fold", "prediction = 8"))
    ) == {(1, False), (2, True)}


def test_backtest_trains_only_on_earlier_years(people):
    # Severity 9 first appears in 2002, so only a model trained on 2002 or 2010 can predict it.
    modified_df = people.withColumn("grav", expr("if(an = '1', grav, '9')"))
    metrics_df = backtest_job(
        modified_df, replace(SETTINGS, rounds=1, column_sample=1.0)
    )
    assert dict(metrics_df.select("test_year", "accuracy").collect()) == {
        2002: 0,
        2010: 1,
    }


def test_calibration_ignores_test_split_and_is_saved(spark, people, tmp_path):
    settings = replace(SETTINGS, rounds=1)
    first_path = str(tmp_path / "first")
    first_df = calibrate_job(people, first_path, settings)
    test_ids = [row.num_acc for row in first_df.filter("side = 'test'").collect()]
    permuted_severity = when(
        col("num_acc").isin(test_ids), translate("grav", "127", "271")
    )
    modified_df = people.withColumn("grav", permuted_severity.otherwise(col("grav")))
    second_df = calibrate_job(modified_df, str(tmp_path / "second"), settings)
    rescored_df = load_model(spark, first_path).risks(people)
    risks = [
        dict(df.select("num_acc", "probabilities").collect())
        for df in (first_df, second_df, rescored_df)
    ]
    assert risks[0] == risks[1] == risks[2]
    assert all(
        p[2:6] == [0] * 4 and sum(p) == pytest.approx(1) for p in risks[0].values()
    )


def test_probabilities_sum_to_one_with_insufficient_calibration_data(model, people):
    for condition in ("false", "grav = '2'"):
        calibrated = model.calibrated_on(with_labels(people.filter(condition)))
        assert sum(calibrated.risks(people).first().probabilities) == pytest.approx(1)


def test_cache_eviction_does_not_change_the_trees(
    spark, training_set, model, monkeypatch
):
    sum_leaves = boosting._sum_leaves

    def clear_cache_and_sum_leaves(*args):
        spark.catalog.clearCache()
        return sum_leaves(*args)

    monkeypatch.setattr(boosting, "_sum_leaves", clear_cache_and_sum_leaves)
    assert trees_to_lists(training_set.fit(SETTINGS).trees) == trees_to_lists(
        model.trees
    )


def test_warm_start_requires_same_settings_except_rounds(training_set, model, store):
    training_set.fit(replace(SETTINGS, rounds=2, rate=0.9), progress=store)
    training_set.fit(replace(SETTINGS, rounds=3), progress=store)
    assert trees_to_lists(
        training_set.fit(SETTINGS, progress=store).trees
    ) == trees_to_lists(model.trees)


def test_promotion_is_atomic_and_requires_a_better_model(
    spark, training_set, model, people, tmp_path, monkeypatch
):
    def count_saved_rounds() -> int:
        return len(load_model(spark, path).trees) // 3

    def run_promotion(candidate) -> str:
        return promote_job(candidate, path, people).filter("kept").first().model

    path = str(tmp_path)
    weak_model = training_set.fit(replace(SETTINGS, rounds=1, depth=1))
    save_model(spark, weak_model, path)
    assert run_promotion(weak_model) == "current"
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Transaction, "publish", stop)
        run_promotion(model)
    assert count_saved_rounds() == 1
    assert (run_promotion(model), count_saved_rounds()) == ("retrained", 4)


def test_backtest_is_empty_for_a_single_year(people):
    assert backtest_job(people.filter("an = '10' OR an IS NULL"), SETTINGS).isEmpty()


def test_missing_labels_and_missing_model_raise_clear_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="no labelled people"):
        train_classifier(
            with_labels(make_people_df(spark, [{**PEOPLE[0], "grav": "?"}]))
        )
    with pytest.raises(FileNotFoundError, match="no saved model"):
        load_model(spark, str(tmp_path))


def test_trees_are_fitted_sequentially_when_memory_is_low(
    training_set, model, monkeypatch
):
    monkeypatch.setattr("kerbstone.runtime.CACHE_SHARE", 0, raising=False)
    concurrency = track_concurrent_calls(monkeypatch, boosting, "_search_splits")
    trees = training_set.fit(replace(SETTINGS, rounds=1)).trees
    assert concurrency == [1, 1, 1]
    assert trees_to_lists(trees) == trees_to_lists(model.trees[:3])


def test_running_scores_are_cached_serialized(training_set, monkeypatch):
    storage_levels = []
    monkeypatch.setattr(
        boosting,
        "_sum_leaves",
        lambda df, *_: stop(storage_levels.append(df.storageLevel)),
    )
    with pytest.raises(InjectedFailure):
        training_set.fit(replace(SETTINGS, depth=1))
    assert storage_levels[0].useMemory and not storage_levels[0].deserialized


def test_leaf_assignment_does_not_reslice_feature_vectors(
    training_set, model, monkeypatch
):
    slice_calls = track_concurrent_calls(monkeypatch, boosting, "_with_features")
    trees = training_set.fit(replace(SETTINGS, rounds=2)).trees
    assert len(slice_calls) == len(trees) == 6
    assert trees_to_lists(trees) == trees_to_lists(model.trees[:6])


def test_training_rows_are_evaluated_once_per_tree(spark, training_set, monkeypatch):
    evaluation_count = spark.sparkContext.accumulator(0)
    with_features = boosting._with_features

    @udf(VectorUDT())
    def count_evaluations(features):
        evaluation_count.add(1)
        return features

    monkeypatch.setattr(
        boosting,
        "_with_features",
        lambda *args: with_features(*args).withColumn(
            "features", count_evaluations("features")
        ),
    )
    trees = training_set.fit(replace(SETTINGS, rounds=1, row_sample=1.0)).trees
    assert evaluation_count.value == len(trees) * len(PEOPLE)
