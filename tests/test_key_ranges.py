"""Test that incremental changes touch only the key-range partitions of the affected accidents."""

import pyarrow.parquet as pq
import pytest

from kerbstone.jobs.loading import (
    append_job,
    compact_job,
    delete_job,
    load_job,
    merge_job,
)
from kerbstone.schema import ACCIDENTS, PEOPLE_TABLES, REMOVALS, USERS
from kerbstone.sources.key_ranges import ACCIDENTS_PER_RANGE, MAX_RANGES
from kerbstone.sources.store import Snapshot
from tests.made_up import make_raw_dataframes

ACCIDENT_NUMBERS = [year * 10**8 + n for year in (2005, 2006, 2007) for n in (1, 2)]
CHANGED_ACCIDENT = ACCIDENT_NUMBERS[2]
CHANGED_PARTITION = f"key_range={CHANGED_ACCIDENT // ACCIDENTS_PER_RANGE % MAX_RANGES}"


def make_rows(spec, *accident_numbers: int) -> list[dict]:
    return [
        {**dict.fromkeys(spec.attributes, f"cell of {n}"), "num_acc": n}
        for n in accident_numbers
    ]


@pytest.fixture
def loaded(spark, store):
    """Load input with every row duplicated, so the quarantine tables hold a copy of each."""
    load_job(
        store,
        make_raw_dataframes(
            spark,
            {
                s: make_rows(s, *ACCIDENT_NUMBERS, *ACCIDENT_NUMBERS)
                for s in PEOPLE_TABLES
            },
        ),
    )
    return store


@pytest.fixture
def removal(spark):
    return make_raw_dataframes(
        spark, {REMOVALS: [{"num_acc": CHANGED_ACCIDENT, "num_veh": None}]}
    )[REMOVALS]


def get_input_files(store) -> set[str]:
    return {file for name in store.tables for file in store.read(name).inputFiles()}


def test_merge_and_delete_rewrite_only_the_affected_partition(spark, loaded, removal):
    updates_df = make_raw_dataframes(
        spark, {ACCIDENTS: [{"num_acc": CHANGED_ACCIDENT}]}
    )[ACCIDENTS]
    for job in (
        lambda: merge_job(loaded, ACCIDENTS, updates_df),
        lambda: delete_job(loaded, removal),
    ):
        files_before = get_input_files(loaded)
        job()
        changed_files = files_before ^ get_input_files(loaded)
        assert changed_files and all(
            CHANGED_PARTITION in file for file in changed_files
        )
    assert [df.count() for df in loaded.read_all(PEOPLE_TABLES).values()] == [5] * 4


def test_append_and_compaction_touch_only_the_affected_partition(
    spark, loaded, monkeypatch
):
    scanned_folders = []
    read_files = Snapshot.read_files
    files_before = get_input_files(loaded)
    with monkeypatch.context() as patch:
        patch.setattr(
            Snapshot,
            "read_files",
            lambda s, f: scanned_folders.extend(f.folders) or read_files(s, f),
        )
        batch = {
            spec: make_rows(spec, CHANGED_ACCIDENT, CHANGED_ACCIDENT + 7)
            for spec in PEOPLE_TABLES
        }
        append_job(loaded, make_raw_dataframes(spark, batch))
    assert scanned_folders and all(
        folder.endswith(CHANGED_PARTITION) for folder in scanned_folders
    )

    compact_job(loaded)
    assert all(
        CHANGED_PARTITION in file for file in files_before ^ get_input_files(loaded)
    )
    assert (
        loaded.read(USERS.name).count(),
        len(loaded.read(USERS.name).inputFiles()),
    ) == (7, 3)


def test_skewed_key_is_split_across_files(spark, store, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "'7' AS num_acc", "string(id) AS num_veh"
    )
    txn = store.draft()
    assert (
        len(txn.read_files(txn.write_by_range("vehicles", skewed_df)).inputFiles()) == 8
    )
