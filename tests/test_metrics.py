import pytest

from kerbstone.operators.metrics import (
    classification_report,
    confusion_matrix,
    count_outcomes,
    overall_scores,
)
from tests.support import macro_f1

# Class 1 is never predicted.
LABEL_PREDICTION_PAIRS = [
    (0, 0),
    (0, 0),
    (0, 0),
    (0, 3),
    (1, 2),
    (2, 2),
    (2, 0),
    (3, 3),
    (3, 3),
    (3, 0),
]
SCHEMA = "label BIGINT, prediction BIGINT"


@pytest.fixture
def outcomes(spark):
    return count_outcomes(spark.createDataFrame(LABEL_PREDICTION_PAIRS, SCHEMA))


def test_confusion_matrix_includes_zero_counts(outcomes):
    counts = [row.n for row in sorted(confusion_matrix(outcomes).collect())]
    assert counts == [3, 0, 0, 1, 0, 0, 1, 0, 1, 0, 1, 0, 1, 0, 0, 2]


def test_classification_report_matches_hand_computed_values(outcomes):
    report = {row.entry: row[1:] for row in classification_report(outcomes).collect()}
    expected = {
        "0": (0.6, 0.75, 0.666667, 4),
        "1": (0, 0, 0, 1),
        "2": (0.5, 0.5, 0.5, 2),
        "3": (0.666667, 0.666667, 0.666667, 3),
        "accuracy": (0.6, 0.6, 0.6, 10),
        "macro avg": (0.441667, 0.479167, 0.458333, 10),
        "weighted avg": (0.54, 0.6, 0.566667, 10),
    }
    assert report == {
        entry: pytest.approx(values, abs=1e-6) for entry, values in expected.items()
    }


def test_grouped_scores_use_only_classes_present_in_each_group(spark):
    groups = {"750": LABEL_PREDICTION_PAIRS, None: [(0, 0), (0, 5)]}
    rows = [(*pair, dep) for dep, pairs in groups.items() for pair in pairs]
    outcomes_df = count_outcomes(
        spark.createDataFrame(rows, f"{SCHEMA}, dep STRING"), by=["dep"]
    )
    scores = {
        row.dep: row[1:] for row in overall_scores(outcomes_df, by=["dep"]).collect()
    }
    assert scores["750"] == pytest.approx((10, 0.6, macro_f1(LABEL_PREDICTION_PAIRS)))
    assert scores[None] == pytest.approx((2, 0.5, 1 / 3))


def test_metrics_handle_empty_input(spark):
    outcomes_df = count_outcomes(spark.createDataFrame([], SCHEMA))
    assert confusion_matrix(outcomes_df).isEmpty()
    assert classification_report(outcomes_df).isEmpty()
    assert tuple(overall_scores(outcomes_df).first()) == (0, 0, 0)
