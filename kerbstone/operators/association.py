"""Label association and drift metrics for categorical features.

Each metric scans the input once to compute category counts. Per-feature or per-label totals are
derived from those counts and broadcast, since they have a small, fixed number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from kerbstone.operators.classes import rank_classes
from kerbstone.operators.encoding import count_categories
from kerbstone.runtime import truncate_lineage


def _build_contingency_table(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n`` by feature, category and label, with ``n_label``, ``n_all``, ``n_labels``."""
    counts = truncate_lineage(count_categories(labelled, features, by=["label"]))
    # Each row has exactly one category per feature, so any single feature gives the label totals.
    first_feature_counts = counts.filter(col("feature") == features[0])
    class_counts = rank_classes(
        first_feature_counts.groupBy("label").agg(expr("sum(n) AS n"))
    )
    label_totals = class_counts.selectExpr("label", "n AS n_label", "n_all", "n_labels")
    return counts.join(broadcast(label_totals), "label")


def label_lift(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each label's ``share`` of a category and ``lift``, the ratio to its overall share."""
    share = expr("n / sum(n) OVER (PARTITION BY feature, category)")
    shares = _build_contingency_table(labelled, features).withColumn("share", share)
    return shares.selectExpr(
        "feature",
        "category",
        "label",
        "n",
        "share",
        "share / (n_label / n_all) AS lift",
    )


def label_association(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Measure each feature's association with the label.

    Returns ``n_categories``, Pearson's ``chi_square`` and ``cramers_v`` per feature.
    """
    cells = (
        _build_contingency_table(labelled, features)
        .withColumn("n_category", expr("sum(n) OVER (PARTITION BY feature, category)"))
        .withColumn("expected", expr("double(n_category) * n_label / n_all"))
    )
    # A zero-count cell contributes its expected count, so those cells need not be materialized.
    categories = cells.groupBy(
        "feature", "category", "n_category", "n_all", "n_labels"
    ).agg(
        expr("""sum(pow(n - expected, 2) / expected)
               + double(n_category) * (n_all - sum(n_label)) / n_all AS deviation""")
    )
    totals = categories.groupBy("feature", "n_all", "n_labels").agg(
        expr("count(*) AS n_categories"),
        expr("least(count(*), n_labels) - 1 AS freedom"),
        expr("sum(deviation) AS deviation"),
    )
    return totals.selectExpr(
        "feature",
        "n_categories",
        "if(freedom > 0, deviation, 0) AS chi_square",
        "if(freedom > 0, sqrt(deviation / (n_all * freedom)), 0) AS cramers_v",
    )


def category_drift(df: DataFrame, features: Sequence[str], is_new: Column) -> DataFrame:
    """Compute each feature's total variation ``distance`` between baseline and new rows, and count
    previously unseen categories and their rows. The result is empty if either group is empty.
    """
    counts = truncate_lineage(
        count_categories(df.withColumn("is_new", is_new), features, ["is_new"])
    )

    def period_sums(prefix: str) -> list[Column]:
        return [
            expr(f"sum(if(is_new, 0, n)) AS {prefix}_earlier"),
            expr(f"sum(if(is_new, n, 0)) AS {prefix}_new"),
        ]

    totals = (
        counts.groupBy("feature")
        .agg(*period_sums("all"))
        .filter("all_earlier > 0 AND all_new > 0")
    )
    categories = counts.groupBy("feature", "category").agg(*period_sums("n"))
    return (
        categories.join(broadcast(totals), "feature")
        .groupBy("feature")
        .agg(
            expr(
                "least(sum(abs(n_earlier / all_earlier - n_new / all_new)) / 2, 1) AS distance"
            ),
            expr("count_if(n_earlier = 0) AS n_unseen_categories"),
            expr("sum(if(n_earlier = 0, n_new, 0)) AS n_unseen_people"),
        )
    )
