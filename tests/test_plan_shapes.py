"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from kerbstone.plans import audits, exploration, features, files, people, reports


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    configure("spark.sql.debug.maxToStringFields", "200")

    def explain_query(query) -> str:
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        audits.check_foreign_keys,
        audits.cleaning_funnel,
        exploration.profile_tables,
        features.coerce_features,
        features.encode_features,
        files.check_csv_lines,
        files.explore_csv_files,
        people.join_people_wide,
        reports.holiday_accidents,
        reports.worst_roads,
    ],
)
def test_queries_avoid_python_udfs_and_non_equi_joins(plan_of, query):
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_of(query))


def test_people_join_scans_each_table_once_without_broadcast(plan_of):
    plan = plan_of(people.prepare_complete_people)
    assert plan.count("FileScan") == 4
    assert plan.count("Exchange hashpartitioning") == 5
    assert "Broadcast" not in plan


def test_foreign_key_check_does_not_broadcast_parent_keys(plan_of):
    plan = plan_of(audits.check_foreign_keys)
    assert plan.count("SortMergeJoin") == 3
    assert "Broadcast" not in plan


def test_unused_columns_are_pruned_before_shuffle(plan_of):
    assert set(re.findall(r"struct\((\w+), \w+#", plan_of(features.class_balance))) <= {
        "grav"
    }


def test_primary_key_check_reads_only_key_columns(plan_of):
    schemas = " ".join(
        re.findall("ReadSchema: (.*)", plan_of(audits.check_primary_keys))
    )
    assert set(re.findall(r"(\w+):", schemas)) == {
        "row_seq",
        "num_acc",
        "num_veh",
        "place",
        "ds",
    }


def test_trace_accident_uses_predicate_pushdown(plan_of):
    plan = plan_of(exploration.trace_accident)
    assert plan.count("EqualTo(num_acc,200800028239)") == 3
    assert "Exchange" not in plan


def test_preview_uses_predicate_pushdown(plan_of):
    plan = plan_of(exploration.preview_tables)
    assert plan.count("PushedFilters: [In(row_seq") == 5
    assert "Exchange" not in plan


def test_profiling_does_not_sort_distinct_values(plan_of):
    assert "Sort" not in plan_of(exploration.profile_tables)
