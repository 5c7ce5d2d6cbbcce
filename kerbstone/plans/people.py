"""Plans that build the wide people table under different cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.jobs.preparation import prepare_job
from kerbstone.operators.people import clean_people, join_people
from kerbstone.schema import PEOPLE_TABLES
from kerbstone.sources.deliveries import read_deliveries
from kerbstone.sources.store import open_store


def prepare_people(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned wide table, joining each person to their vehicle, accident and site."""
    return prepare_job(
        read_deliveries(spark, data_dir, PEOPLE_TABLES), open_store(spark, target)
    )


def prepare_complete_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned wide table, keeping only rows with no null values."""
    return clean_people(
        read_deliveries(spark, data_dir, PEOPLE_TABLES), complete_only=True
    )


def join_people_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table before cleaning, keeping every person and flagging unmatched rows."""
    return join_people(read_deliveries(spark, data_dir, PEOPLE_TABLES))
