from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from kerbstone.jobs.loading import compact_job
from kerbstone.sources.store import ConcurrentWriteError, TableStore


def reopen_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, str(store.root))


def test_transaction_commits_atomically(spark, store):
    store.save("a", spark.range(1))
    txn = store.draft()
    txn.append("a", spark.range(2))
    txn.replace("b", spark.range(5))
    assert txn.read("a").count() == 3
    assert list(reopen_store(store).tables) == ["a"]
    assert reopen_store(store).read("a").count() == 1

    txn.publish()
    assert [reopen_store(store).read(name).count() for name in "ab"] == [3, 5]


def test_overwriting_table_from_itself_keeps_old_snapshot_readable(spark, store):
    old_df = store.save("a", spark.range(4))
    new_df = store.save("a", old_df.filter("id > 2"))
    assert (old_df.count(), new_df.count()) == (4, 1)


def test_conflicting_write_fails_and_can_be_retried(spark, store):
    stale_txn = store.draft()
    stale_txn.replace("a", spark.range(1))
    reopen_store(store).save("b", spark.range(2))
    with pytest.raises(ConcurrentWriteError):
        stale_txn.publish()
    store.save("a", spark.range(1))
    assert sorted(reopen_store(store).tables) == ["a", "b"]


def test_append_rejects_schema_mismatch(spark, store):
    store.save("a", spark.range(1))
    with pytest.raises(ValueError, match="must be"):
        store.draft().append("a", spark.range(1).toDF("other"))


def test_tables_can_be_queried_with_sql(spark, store):
    store.save("numbers", spark.range(4))
    reopen_store(store).create_views()
    assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 6


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="people"):
        store.read("people")


def test_empty_partitions_are_read_as_empty_tables(spark, store):
    txn = store.draft()
    partitions = txn.write_parts("a", spark.range(5), expr("if(id < 2, 'low', 'high')"))
    tables = [txn.read_files(partitions[name]) for name in ("low", "high", "none")]
    assert [table.count() for table in tables] == [2, 3, 0]
    assert all(table.columns == ["id"] for table in tables)

    txn.replace("a", spark.range(10))
    txn.append("a", partitions["low"])
    assert (txn.read("a").count(), txn.read("a").columns) == (12, ["id"])


def test_append_clears_table_origin(spark, store):
    store.save("a", spark.range(1), origin="monday")
    assert reopen_store(store).origin_of("a") == "monday"
    txn = store.draft()
    txn.append("a", spark.range(1))
    txn.publish()
    assert reopen_store(store).origin_of("a") is None


def test_compaction_preserves_rows_and_retains_old_files(spark, store):
    for _ in range(3):
        txn = store.draft()
        txn.append("a", spark.range(10))
        txn.publish()
    assert store.unused_folders() == []

    compact_job(store)
    assert store.read("a").count() == 30
    assert len(store.read("a").inputFiles()) == 1
    assert [Path(folder).is_dir() for folder in store.unused_folders()] == [True] * 3
