"""Read, validate and load the source CSV files.

The data directory archives these files line by line. File-based queries first restore them to a
shared scratch directory, then read them as regular CSV files. Fields in archived lines always
follow the table's column order, so they are mapped by position rather than by header.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.filesystem import files_fingerprint
from kerbstone.jobs.end_to_end import end_to_end_job
from kerbstone.jobs.exploration import explore_job
from kerbstone.jobs.loading import load_files_job
from kerbstone.jobs.preparation import prepare_from_store
from kerbstone.models.boosting import BoostingSettings
from kerbstone.plans.defaults import default_settings
from kerbstone.runtime import create_scratch_dir
from kerbstone.schema import (
    ACCIDENTS,
    PEOPLE_TABLES,
    PERSON_KEY,
    ROW_ORDER,
    SEVERITY,
    TABLES,
    TableSpec,
)
from kerbstone.sources.csv_files import (
    FilePaths,
    find_invalid_lines,
    scan_csv,
    restore_files,
    filter_well_formed,
)
from kerbstone.sources.deliveries import LINE_ARCHIVE, read_line_archive, table_path
from kerbstone.sources.store import TableStore, open_store


def explore_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five files before loading: row counts, non-null counts and inferred types."""
    return explore_job(
        spark, _restore_to_scratch(spark, data_dir, *TABLES), by_header=False
    )


def check_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed lines in the archive so the data provider can fix them."""
    return find_invalid_lines(read_line_archive(spark, data_dir))


def read_accident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the accident file into its 16 columns."""
    path = _restore_to_scratch(spark, data_dir, ACCIDENTS)[ACCIDENTS]
    return filter_well_formed(scan_csv(spark, path, ACCIDENTS, by_header=False)).drop(
        ROW_ORDER
    )


def load_csv_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the five files into keyed tables, quarantine invalid lines and reconcile row counts."""
    paths = _restore_to_scratch(spark, data_dir, *TABLES)
    return load_files_job(open_store(spark, target), paths, by_header=False).counts


def prepare_people_from_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the files into keyed tables, then build and write the clean wide table from them."""
    store = open_store(spark, target)
    load_files_job(
        store, _restore_to_scratch(spark, data_dir, *PEOPLE_TABLES), by_header=False
    )
    return prepare_from_store(store)


def files_to_predictions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Load the files, prepare the person records, train the model and score every record.

    Rerunning with the same ``target`` skips completed stages.
    """
    settings = settings or default_settings()
    store = open_store(spark, target)
    paths = _restore_to_store(store, data_dir)
    predictions = end_to_end_job(
        store, paths, f"{store.root}/model", settings, by_header=False
    )
    return predictions.select(*PERSON_KEY, SEVERITY, "prediction")


def _restore_to_scratch(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> FilePaths:
    output_dir = f"{create_scratch_dir(spark, 'csv')}/files"
    return restore_files(read_line_archive(spark, data_dir), output_dir, specs)


def _restore_to_store(store: TableStore, data_dir: str) -> FilePaths:
    """Restore the files into the store, reusing existing ones if the archive is unchanged."""
    fingerprint = files_fingerprint(store.spark, [table_path(data_dir, LINE_ARCHIVE)])
    if store.notes.get("restored files", {}).get("origin") != fingerprint:
        draft = store.draft()
        output_dir = str(store.root / draft.new_folder("_csv_files"))
        paths = restore_files(read_line_archive(store.spark, data_dir), output_dir)
        draft.notes["restored files"] = {
            "origin": fingerprint,
            "paths": list(paths.values()),
        }
        draft.publish()
    return dict(zip(TABLES, store.notes["restored files"]["paths"]))
