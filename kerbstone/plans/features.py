"""Label and feature queries on clean person records: encoding, train/test split and analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbstone.functions.numbers import parse_digits
from kerbstone.operators.association import (
    category_drift,
    label_association,
    label_lift,
)
from kerbstone.operators.classes import (
    class_distribution,
    with_balanced_weights,
    with_split,
)
from kerbstone.operators.columns import melt, union_all
from kerbstone.operators.encoding import (
    CategoryCodes,
    build_dictionary,
    coerce_to_integers,
)
from kerbstone.operators.people import with_labels
from kerbstone.plans.defaults import CUTOVER
from kerbstone.plans.inputs import (
    read_clean_people,
    read_labelled_people,
    stage_model_input,
)
from kerbstone.runtime import materialize
from kerbstone.schema import (
    FEATURES,
    PERSON_KEY,
    RECEIVED_ON,
    SEVERITY,
    VEHICLES,
    WIDE_COLUMNS,
)
from kerbstone.sources.deliveries import received_before
from kerbstone.sources.store import open_store

NUMERIC_FEATURES = ("an_nais", "hrmn", "nbv", "pr1")

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity class distribution and class weights of the clean person records."""
    return class_distribution(read_labelled_people(spark, data_dir))


def balanced_weights(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """Assign class-balanced sample weights to person records received before ``cutover``."""
    people = read_labelled_people(spark, data_dir, [*PERSON_KEY, RECEIVED_ON])
    training = people.filter(received_before(cutover)).drop(RECEIVED_ON)
    return with_balanced_weights(materialize(training, "labels"))


def split_train_test(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the ``train`` and ``test`` sets with their features and return split assignments."""
    people_with_split = with_split(
        read_labelled_people(spark, data_dir, [*PERSON_KEY, *FEATURES])
    )
    draft = open_store(spark, target).draft()
    partitions = draft.write_parts("split", people_with_split, col("side"))
    for split in ("train", "test"):
        draft.replace(split, partitions[split])
    draft.publish()
    return union_all(map(draft.read, ("train", "test"))).select(
        *PERSON_KEY, "label", "side"
    )


def category_dictionary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and save the dictionary that maps each feature's categories to integer codes."""
    dictionary = build_dictionary(
        read_clean_people(spark, data_dir, FEATURES), FEATURES
    )
    return open_store(spark, target).save("categories", dictionary)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix of zero-based labels and ordinal-encoded features per person."""
    people = with_labels(stage_model_input(spark, data_dir)).select(
        *PERSON_KEY, "label", *FEATURES
    )
    return CategoryCodes.fit(people, FEATURES).encode(people)


def encode_new_arrivals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Encode new person records using a dictionary built and saved from historical data.

    Unseen categories map to one additional code per feature.
    """
    people = stage_model_input(spark, data_dir)
    is_historical = received_before(cutover)
    dictionary = build_dictionary(people.filter(is_historical), FEATURES)
    encoder = CategoryCodes(
        open_store(spark, target).save("categories", dictionary), FEATURES
    )
    encoded = encoder.encode(
        people.filter(~is_historical).select(*PERSON_KEY, *FEATURES)
    )
    return encoded.withColumn("n_unseen", encoder.count_unseen())


def coerce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix using integer coercion instead of ordinal encoding."""
    people = read_clean_people(spark, data_dir, [*PERSON_KEY, *FEATURES])
    return coerce_to_integers(people, FEATURES)


def encoding_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew if training used ordinal codes and scoring used coercion."""
    dictionary = build_dictionary(
        read_clean_people(spark, data_dir, FEATURES), FEATURES
    )
    encodings = coerce_to_integers(
        dictionary.withColumnRenamed("category", "number"), ["number"]
    )
    return encodings.groupBy("feature").agg(
        expr("count(*) AS n_values"),
        expr("count_if(code != number) AS n_values_differing"),
        expr("sum(if(code != number, n_people, 0)) AS n_people_differing"),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of the numeric features to inspect ranges and outliers."""
    people = read_clean_people(spark, data_dir, NUMERIC_FEATURES)
    percentiles = f"array({', '.join(f'{pct / 100}D' for pct in range(1, 100))})"
    return (
        melt(people, NUMERIC_FEATURES, name="feature")
        .withColumn("value", parse_digits("cell", max_digits=9))
        .groupBy("feature")
        .agg(
            expr("count(value) AS n_values"),
            expr(
                f"percentile_approx(value, {percentiles}, {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "feature", "n_values", "posexplode(quantiles) AS (position, quantile)"
        )
        .selectExpr("feature", "position + 1 AS pct", "n_values", "quantile")
    )


def severity_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate features against severity to find conditions linked to worse outcomes."""
    return label_lift(read_labelled_people(spark, data_dir, FEATURES), FEATURES)


def feature_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's association with severity, including columns the model does not use."""
    candidates = [
        column for column in WIDE_COLUMNS if column not in (*VEHICLES.key, SEVERITY)
    ]
    metrics = label_association(
        read_labelled_people(spark, data_dir, candidates), candidates
    )
    return metrics.select(
        col("feature").alias("column_name"),
        col("feature").isin(*FEATURES).alias("is_feature"),
        "n_categories",
        "chi_square",
        "cramers_v",
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """Measure feature drift between historical and new data to decide when to retrain."""
    people = read_clean_people(spark, data_dir, [*FEATURES, RECEIVED_ON])
    return category_drift(people, FEATURES, is_new=~received_before(cutover))
