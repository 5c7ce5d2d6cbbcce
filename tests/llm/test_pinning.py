from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbstone.llm.pinning import ADDRESS, PinnedRows
from tests.llm.corpus import get_executed_plan


def test_attach_joins_sparse_results_without_shuffle(spark, scattered):
    df = spark.range(0, 30_000, 1, 5).filter("id < 6000 OR id > 17000")
    pinned = PinnedRows(df, ["id"], id=col("id"))
    results = pinned.summary.filter("id % 997 = 5").selectExpr(ADDRESS, "-id AS answer")
    attached = pinned.attach(results)
    expected = {row.id: -row.id if row.id % 997 == 5 else None for row in df.collect()}
    assert dict(attached.collect()) == expected
    assert "Exchange" not in get_executed_plan(attached)


def test_partitioning_is_stable_when_file_split_config_changes(
    spark, configure, tmp_path
):
    spark.range(0, 1000, 1, 16).write.parquet(str(tmp_path / "rows"))
    pinned = PinnedRows(
        spark.read.parquet(str(tmp_path / "rows")), ["id"], copy=col("id")
    )
    configure("spark.sql.files.minPartitionNum", "1")
    assert all(row.id == row.copy for row in pinned.attach(pinned.summary).collect())


def test_attach_preserves_values_of_any_type(spark):
    df = spark.range(1).selectExpr(
        "id",
        "string(X'FF41') AS broken",
        "map('k', array(1.5)) AS m",
        "DATE '1500-03-01' AS day",
    )
    pinned = PinnedRows(df, ["id"], answer=lit(1))
    row = pinned.attach(pinned.summary).withColumn("broken", F.hex("broken")).first()
    assert tuple(row) == (0, "FF41", {"k": [1.5]}, date(1500, 3, 1), 1)
