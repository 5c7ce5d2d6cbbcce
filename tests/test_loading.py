import shutil

import pytest

from kerbstone.jobs.loading import (
    append_job,
    delete_job,
    load_files_job,
    load_job,
    merge_job,
    reset_tables,
    verify_keys,
)
from kerbstone.operators.classes import class_distribution
from kerbstone.operators.people import clean_people, with_labels
from kerbstone.schema import (
    ACCIDENTS,
    PERSON_KEY,
    PLACES,
    REMOVALS,
    TABLES,
    USERS,
    VEHICLES,
)
from kerbstone.sources.csv_files import find_files
from kerbstone.sources.store import Transaction, TableStore
from tests.made_up import (
    make_raw_dataframes,
    make_records,
    make_small_delivery,
    write_csv_folder,
)
from tests.support import InjectedFailure, multiset, collect_multiset, stop


@pytest.fixture(scope="module")
def delivery(spark):
    return make_raw_dataframes(spark, make_small_delivery())


@pytest.fixture(scope="module")
def loaded_once(spark, delivery, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    load_job(TableStore(spark, str(root)), delivery)
    return root


@pytest.fixture
def loaded(spark, loaded_once, tmp_path):
    """Return a per-test copy of the loaded store. A plain directory copy is sufficient."""
    return TableStore(spark, str(shutil.copytree(loaded_once, tmp_path / "loaded")))


@pytest.fixture
def later(spark):
    return make_raw_dataframes(
        spark,
        {
            ACCIDENTS: make_records(
                "num_acc adr", (101, "corrected"), (105, "new"), (105, "newer")
            ),
            VEHICLES: make_records(
                "num_acc num_veh", (105, "A01"), (102, "Z09"), (999, "A01")
            ),
            USERS: make_records(
                "num_acc num_veh place", (105, "A01", "1"), (102, "A01", None)
            ),
        },
    )


@pytest.fixture
def removals(spark):
    requests = make_records(
        "num_acc num_veh", (102, None), (102, "A01"), (101, "B01"), (None, None)
    )
    return make_raw_dataframes(spark, {REMOVALS: requests * 2})[REMOVALS]


def collect_published_rows(store: TableStore) -> list:
    published_store = TableStore(store.spark, str(store.root))
    return [collect_multiset(df) for df in published_store.read_all().values()]


def sizes(store: TableStore) -> list[int]:
    return [rows.total() for rows in collect_published_rows(store)]


def collect_violations(tables) -> set:
    violations_df = verify_keys(tables).filter("n_bad_keys + n_orphans > 0")
    return set(collect_multiset(violations_df))


def test_load_files_keeps_first_row_per_key(spark, store, tmp_path):
    paths = find_files(spark, write_csv_folder(tmp_path / "csv", make_small_delivery()))
    load_files_job(store, paths)
    assert sizes(store) == [4, 3, 5, 8, 2]
    assert ("101", "rue de l'Été") in collect_multiset(
        store.read("caracteristics"), "num_acc", "adr"
    )
    assert collect_multiset(store.read("holidays"), "holiday") == multiset(
        ("Zeta",), ("Beta",)
    )
    assert collect_multiset(
        store.read("users_rejected"), "row_seq", "grav", "reason"
    ) == multiset((4, "4", "repeated"), (8, "4", "repeated"), (10, "3", "orphan"))


def test_clean_people_matches_for_loaded_and_raw_tables(loaded, delivery):
    people_df = clean_people(loaded.read_all())
    assert collect_multiset(people_df) == collect_multiset(clean_people(delivery))
    assert collect_multiset(
        class_distribution(with_labels(people_df)), "label", "n", "weight"
    ) == multiset((0, 3, 0.5), (1, 1, 1.5), (2, 1, 1.5), (3, 1, 1.5))
    assert collect_multiset(
        clean_people(loaded.read_all(), PERSON_KEY, complete_only=True)
    ) == multiset(("101", "A01", "1"), ("101", "A01", "2"), ("101", "B01", "1"))


def test_loading_removes_all_key_violations(loaded, delivery):
    assert collect_violations(delivery) == {
        ("caracteristics", 1, 0),
        ("vehicles", 1, 0),
        ("users", 2, 1),
        ("holidays", 1, 0),
    }
    assert collect_violations(loaded.read_all()) == set()


def test_full_load_overwrites_existing_data(loaded, delivery, later):
    before = collect_published_rows(loaded)
    append_job(loaded, later)
    load_job(loaded, delivery)
    assert collect_published_rows(loaded) == before


def test_reset_truncates_tables_and_preserves_schemas(loaded):
    reset_tables(loaded)
    assert sizes(loaded) == [0] * 5
    assert [loaded.read(spec.name).schema for spec in TABLES] == [
        t.stored_schema for t in TABLES
    ]


def test_reload_truncates_only_dependent_tables(loaded, delivery):
    load_job(loaded, {ACCIDENTS: delivery[ACCIDENTS]})
    assert sizes(loaded) == [4, 0, 0, 0, 2]


def test_strict_load_aborts_on_orphan_places_but_not_orphan_users(
    spark, store, delivery
):
    assert not load_job(store, delivery, strict=True).refused
    before = collect_published_rows(store)
    invalid_tables = make_raw_dataframes(spark, {PLACES: [{"num_acc": 999}], USERS: []})
    assert load_job(store, {**delivery, **invalid_tables}, strict=True).refused
    assert collect_published_rows(store) == before


def test_allowlist_ignores_case_and_rejects_unknown_columns(store, delivery):
    accidents = {ACCIDENTS: delivery[ACCIDENTS]}
    with pytest.raises(ValueError, match="street"):
        load_job(store, accidents, allowed={ACCIDENTS: ["num_acc", "street"]})
    assert store.version == 0
    load_job(store, accidents, allowed={ACCIDENTS: ["DEP", "Num_Acc"]})
    assert set(collect_multiset(store.read(ACCIDENTS.name), "dep", "adr")) == {
        ("1", None)
    }


def test_append_inserts_only_new_keys_and_is_idempotent(loaded, later):
    before = collect_published_rows(loaded)
    append_job(loaded, later)
    after = collect_published_rows(loaded)
    assert sizes(loaded) == [5, 3, 7, 9, 2]
    assert all(old <= new for old, new in zip(before, after))
    assert ("105", "new") in collect_multiset(
        loaded.read(ACCIDENTS.name), "num_acc", "adr"
    )
    append_job(loaded, later)
    assert collect_published_rows(loaded) == after


def test_merge_upserts_latest_row_and_is_idempotent(loaded, later):
    merged_df = merge_job(loaded, ACCIDENTS, later[ACCIDENTS]).filter(
        "outcome != 'untouched'"
    )
    assert collect_multiset(merged_df, "adr", "outcome") == multiset(
        ("corrected", "updated"), ("newer", "inserted")
    )
    after = collect_published_rows(loaded)
    rerun_df = merge_job(loaded, ACCIDENTS, later[ACCIDENTS])
    assert set(collect_multiset(rerun_df, "outcome")) == {
        ("unchanged",),
        ("untouched",),
    }
    assert collect_published_rows(loaded) == after


def test_merge_is_null_safe_on_place_and_skips_orphans(loaded, later):
    merged_df = merge_job(loaded, USERS, later[USERS]).filter("outcome != 'untouched'")
    assert collect_multiset(merged_df, "num_acc", "place", "outcome") == multiset(
        ("102", None, "updated")
    )


def test_delete_cascades_and_is_idempotent(loaded, removals):
    deleted_df = delete_job(loaded, removals)
    assert collect_multiset(deleted_df.filter("num_acc = '101'")) == multiset(
        ("vehicles", "101", "B01", None, "vehicle"),
        ("users", "101", "B01", "1", "vehicle"),
    )
    assert set(collect_multiset(deleted_df.filter("num_acc = '102'"), "cause")) == {
        ("accident",)
    }
    assert sizes(loaded) == [3, 2, 3, 4, 2]
    assert collect_violations(loaded.read_all()) == set()
    assert delete_job(loaded, removals).isEmpty()


def test_failed_jobs_leave_published_tables_unchanged(
    loaded, later, removals, monkeypatch
):
    before = collect_published_rows(loaded)
    monkeypatch.setattr(Transaction, "publish", stop)
    for job in (
        lambda: load_job(loaded, later),
        lambda: append_job(loaded, later),
        lambda: merge_job(loaded, ACCIDENTS, later[ACCIDENTS]),
        lambda: delete_job(loaded, removals),
    ):
        with pytest.raises(InjectedFailure):
            job()
        assert collect_published_rows(loaded) == before

    monkeypatch.undo()
    append_job(loaded, later)
    assert sizes(loaded) == [5, 3, 7, 9, 2]
