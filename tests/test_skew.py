"""Test that a hot key with a third of all rows neither changes results nor skews partitions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from kerbstone.operators import ranking
from kerbstone.operators.constraints import validate_row_keys
from kerbstone.operators.dedup import distinct_rows
from kerbstone.operators.joins import find_hot_keys, lookup_join
from kerbstone.operators.people import clean_people
from kerbstone.schema import PEOPLE_TABLES, PERSON_KEY, USERS, VEHICLES
from tests.support import collect_multiset

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")


def largest_task_share(df) -> float:
    partition_sizes = collect_multiset(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def make_skewed_tables(spark, distinct_by: str | None) -> dict:
    """Build tables where accident 0 has a third of the rows, differing only in ``distinct_by``."""

    def make_table(spec):
        column_exprs = dict.fromkeys(spec.columns, "string(id % 1)")
        column_exprs["num_acc"] = "if(id % 3 = 0, 0, id)"
        if distinct_by in spec.key:
            column_exprs[distinct_by] = "string(id)"
        return spark.range(NUM_ROWS).selectExpr(
            "id AS row_seq", *[f"{v} `{c}`" for c, v in column_exprs.items()]
        )

    return {spec: make_table(spec) for spec in PEOPLE_TABLES}


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, how, hot_key):
    child_df = spark.range(NUM_ROWS).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 5000) AS key", "id"
    )
    parent_df = spark.range(4000).selectExpr("id AS key", "-id AS detail")
    hot_keys = find_hot_keys(child_df, ["key"])
    assert len(hot_keys["key",]) == 1
    joined_df = lookup_join(
        child_df, parent_df, ["key"], how, hot=hot_keys, spread_by=["id"]
    )
    assert collect_multiset(joined_df) == collect_multiset(
        child_df.join(parent_df, "key", how)
    )
    assert largest_task_share(joined_df) < 0.25


def test_detects_hot_prefix_when_composite_key_is_not_hot(spark):
    people_df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, 0, id) AS num_acc", "id AS num_veh"
    )
    assert list(find_hot_keys(people_df, ["num_acc", "num_veh"])) == [("num_acc",)]


def test_nulls_match_only_in_nullable_keys(spark):
    df = spark.sql("SELECT 1 AS a, string(NULL) AS b")
    assert lookup_join(df, df, ["a", "b"]).count() == 0
    assert lookup_join(df, df, ["a", "b"], nullable=["b"]).count() == 1


@pytest.mark.parametrize("distinct_by", ["num_veh", "place"])
def test_hot_accident_or_vehicle_key_is_spread_across_partitions(spark, distinct_by):
    people_df = clean_people(make_skewed_tables(spark, distinct_by), PERSON_KEY)
    assert people_df.count() == NUM_ROWS
    assert largest_task_share(people_df) < 0.2


def test_duplicates_are_dropped_before_shuffle(spark, capsys):
    people_df = clean_people(make_skewed_tables(spark, distinct_by=None), PERSON_KEY)
    assert people_df.count() == NUM_ROWS - NUM_ROWS // 3 + 1
    people_df.explain()
    assert len(re.findall("WindowGroupLimit .*Partial", capsys.readouterr().out)) == 4


@pytest.mark.parametrize("distinct_by", [None, "num_veh", "place"])
def test_key_validation_preserves_all_rows_without_skew(spark, distinct_by):
    users_df = make_skewed_tables(spark, distinct_by)[USERS]
    vehicles_df = users_df.select(*VEHICLES.key).distinct().filter("num_acc != 1")
    validated_df = validate_row_keys(users_df, USERS, vehicles_df)
    num_duplicates = 0 if distinct_by else NUM_ROWS // 3 - 1
    expected = {
        ("repeated",): num_duplicates,
        ("orphan",): 1,
        (None,): NUM_ROWS - num_duplicates - 1,
    }
    assert collect_multiset(validated_df, "reason") == Counter(expected)
    assert largest_task_share(validated_df) < 0.2


@pytest.mark.parametrize("max_blocks", [ranking.MAX_BROADCAST_BLOCKS, 1])
def test_row_numbering_spreads_skewed_group_across_partitions(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_BLOCKS", max_blocks)
    df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, NULL, 'big') AS g", "string(id) AS text"
    )
    expected_df = df.selectExpr("*", "row_number() OVER (PARTITION BY g ORDER BY text)")
    numbered_df = ranking.row_number_in_group(df, ["g"], ["text"], "n")
    assert collect_multiset(numbered_df) == collect_multiset(expected_df)
    assert largest_task_share(numbered_df) < 0.3


def test_distinct_rows_limits_partition_size(spark, monkeypatch, configure):
    monkeypatch.setattr(
        "kerbstone.operators.dedup.GROUPED_ROWS_PER_TASK", 1000, raising=False
    )
    configure("spark.sql.shuffle.partitions", "2")
    df = spark.range(NUM_ROWS).selectExpr(
        "id AS row_seq", "if(id % 3 = 0, NULL, id div 2) AS cell"
    )
    distinct_df = distinct_rows(df, ["cell"])
    assert collect_multiset(distinct_df) == collect_multiset(
        df.groupBy("cell").agg(F.min("row_seq"), count("*"))
    )
    assert (
        max(collect_multiset(distinct_df.select(spark_partition_id())).values()) <= 1000
    )
