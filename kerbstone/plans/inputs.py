"""Shared query helpers for reading clean person records and resolving model paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.people import clean_people, with_labels
from kerbstone.runtime import materialize, create_scratch_dir
from kerbstone.schema import FEATURES, PEOPLE_TABLES, PERSON_KEY, RECEIVED_ON, SEVERITY
from kerbstone.sources.deliveries import read_deliveries


def read_clean_people(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return clean_people(read_deliveries(spark, data_dir, PEOPLE_TABLES), columns)


def read_labelled_people(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` and ``label`` for clean person records with a valid severity."""
    return with_labels(read_clean_people(spark, data_dir, [*columns, SEVERITY])).drop(
        SEVERITY
    )


def stage_model_input(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialize the training and scoring input to avoid recomputing the joins on every pass."""
    columns = [*PERSON_KEY, SEVERITY, RECEIVED_ON, *FEATURES, *extra_columns]
    return materialize(read_clean_people(spark, data_dir, columns), "people")


def model_path(spark: SparkSession, target: str | None, name: str = "model") -> str:
    """Return the model path under ``target``, falling back to a scratch directory."""
    return f"{target or create_scratch_dir(spark, 'model')}/{name}"
