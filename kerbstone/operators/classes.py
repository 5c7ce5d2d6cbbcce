"""Class counts, balanced class weights and the train/test split.

Labels are derived from single-digit severity codes, so per-class tables have at most nine rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kerbstone.functions.draws import assign_split
from kerbstone.schema import PERSON_KEY

# Holdout fraction and default seed for the train/test split.
TEST_FRACTION = 0.2
SPLIT_SEED = 42


def rank_classes(class_counts: DataFrame) -> DataFrame:
    """Add ``n_all``, ``n_labels`` and ``size_rank`` to a DataFrame of ``label`` and ``n``."""
    totals = class_counts.selectExpr(
        "sum(n) AS n_all",
        "count(*) AS n_labels",
        "sort_array(collect_list(struct(-n AS negated, label, n))) AS largest_first",
    )
    ranked = totals.selectExpr("*", "posexplode(largest_first) AS (position, class)")
    return ranked.selectExpr(
        "class.label", "class.n", "n_all", "n_labels", "position + 1 AS size_rank"
    )


def class_distribution(labelled: DataFrame) -> DataFrame:
    """Return each label's row count ``n``, ``share``, ``size_rank`` and the per-row ``weight``
    that gives every class the same total weight."""
    class_counts = labelled.groupBy("label").agg(expr("count(*) AS n"))
    return rank_classes(class_counts).selectExpr(
        "label",
        "n",
        "n / n_all AS share",
        "n_all / (n_labels * n) AS weight",
        "size_rank",
    )


def with_balanced_weights(labelled: DataFrame) -> DataFrame:
    """Add each row's balanced class ``weight``. Scans the input twice."""
    weights = class_distribution(labelled).select("label", "weight")
    return labelled.join(broadcast(weights), "label").select(
        *labelled.columns, "weight"
    )


def with_split(people: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add a ``side`` column of ``train`` or ``test``, assigned deterministically by person key."""
    return people.withColumn("side", assign_split(PERSON_KEY, TEST_FRACTION, seed))


def split_people(
    people: DataFrame, seed: int = SPLIT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split ``people`` into training and test DataFrames."""
    df = with_split(people, seed)
    return df.filter("side = 'train'").drop("side"), df.filter("side = 'test'").drop(
        "side"
    )
