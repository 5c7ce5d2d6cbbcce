"""Classification metrics.

Scored rows are scanned once, by ``count_outcomes``. Every metric is derived from those counts, of
which there are at most 9 x 9 per group. The classes are the union of the observed labels and
predictions. A ratio with a zero denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr


def count_outcomes(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each observed (``label``, ``prediction``) pair."""
    return predictions_df.groupBy(*by, "label", "prediction").agg(expr("count(*) AS n"))


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Return the outcome count for every pair of classes, with 0 for unobserved pairs."""
    matrix_df = outcomes.selectExpr(
        "array_union(collect_set(label), collect_set(prediction)) AS classes",
        "map_from_entries(collect_list(struct(array(label, prediction), n))) AS cells",
    )
    return (
        matrix_df.withColumn("label", explode("classes"))
        .withColumn("prediction", explode("classes"))
        .selectExpr(
            "label", "prediction", "coalesce(cells[array(label, prediction)], 0) AS n"
        )
    )


def class_scores(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class metrics.

    Returns ``support``, ``n_predicted``, ``n_correct``, ``precision``, ``recall`` and ``f1``.
    """
    # Each confusion matrix cell contributes to both its true class and its predicted class.
    contributions_df = outcomes.selectExpr(
        *by,
        """stack(2, label, n, 0L, if(label = prediction, n, 0L), prediction, 0L, n, 0L)
           AS (label, support, n_predicted, n_correct)""",
    )
    sum_exprs = [
        expr(f"sum({name}) AS {name}")
        for name in ("support", "n_predicted", "n_correct")
    ]
    class_counts = contributions_df.groupBy(*by, "label").agg(*sum_exprs)
    return class_counts.selectExpr(
        "*",
        "coalesce(try_divide(n_correct, n_predicted), 0) AS precision",
        "coalesce(try_divide(n_correct, support), 0) AS recall",
        "2 * n_correct / (support + n_predicted) AS f1",
    )


def overall_scores(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_scored``, ``accuracy`` and ``f1_macro``, the unweighted mean of per-class F1.

    Spark ML's ``f1`` weights classes by support, which would mask the rare fatal class.
    """
    class_scores_df = class_scores(outcomes, by)
    return class_scores_df.groupBy(*by).agg(
        expr("coalesce(sum(support), 0) AS n_scored"),
        expr("coalesce(sum(n_correct) / sum(support), 0) AS accuracy"),
        # Sorting makes the floating-point sum deterministic, so equal outcomes tie exactly.
        expr(
            "aggregate(sort_array(collect_list(f1)), 0D, (total, f1) -> total + f1)"
            " / greatest(count(*), 1) AS f1_macro"
        ),
    )


def classification_report(outcomes: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted means."""
    # Each entry is a weighted mean over classes. A class contributes to its own entry and to each
    # summary entry.
    weighted_terms_df = class_scores(outcomes).selectExpr(
        "support",
        """stack(4,
             string(label), 1L, precision, recall, f1,
             'accuracy', support, double(n_correct), double(n_correct), double(n_correct),
             'macro avg', 1L, precision, recall, f1,
             'weighted avg', support, support * precision, support * recall, support * f1
           ) AS (entry, weight, precision, recall, f1)""",
    )
    metric_names = ("precision", "recall", "f1")
    mean_exprs = [expr(f"sum({name}) / sum(weight) AS {name}") for name in metric_names]
    return weighted_terms_df.groupBy("entry").agg(
        *mean_exprs, expr("sum(support) AS support")
    )
