"""Test that sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from kerbstone.operators.profiling import estimate_distinct, estimate_frequent
from kerbstone.plans.exploration import approx_distinct_counts, approx_frequent_values
from kerbstone.plans.exploration_sql import EXACT_VALUE_COUNTS, PROFILE_TABLES
from kerbstone.plans.features import approx_feature_quantiles
from kerbstone.plans.features_sql import SORTED_NUMERIC_FEATURES
from kerbstone.schema import HOLIDAYS
from tests.support import collect_multiset, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, data_dir):
    columns = "table_name, column_name, n_filled, n_distinct"
    profile = run_sql(data_dir, f"SELECT {columns} FROM ({PROFILE_TABLES})")
    assert sorted(map(tuple, approx_distinct_counts(spark, data_dir).collect())) == [
        (*column_info, pytest.approx(exact, rel=0.05))
        for *column_info, exact in sorted(profile.rows)
    ]


def test_distinct_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "string(id) AS ds", "'' AS holiday"
    )
    duplicated_df = df.union(df).repartition(7)
    baseline_df, actual_df = (
        estimate_distinct({HOLIDAYS: table}) for table in (df, duplicated_df)
    )
    assert collect_multiset(actual_df) == collect_multiset(
        baseline_df.withColumn("n_filled", baseline_df.n_filled * 2)
    )


def test_frequent_values(spark, data_dir):
    exact = {row[:3]: row[3:] for row in run_sql(data_dir, EXACT_VALUE_COUNTS).rows}
    rows = approx_frequent_values(spark, data_dir).collect()
    reported = {row[:3] for row in rows}
    assert len(reported) == len(rows)
    assert reported >= {
        value for value, (n_rows, n) in exact.items() if n >= 0.02 * n_rows
    }
    for row in rows:
        n_rows, n = exact[row[:3]]
        assert row.n_rows == n_rows
        assert n >= 0.01 * n_rows
        assert abs(row.approx_count - n) <= 0.01 * n_rows


def test_frequent_values_are_found_across_partitions(spark):
    ds = "CASE WHEN id < 4000 THEN 'early' WHEN id % 40 = 0 THEN 'spread' ELSE string(id) END AS ds"
    holiday = "if(id % 101 = 0, 'rare', NULL) AS holiday"
    df = spark.range(200_000, numPartitions=11).selectExpr(ds, holiday)
    estimates = (
        estimate_frequent({HOLIDAYS: df}, 0.015)
        .select("cell", "approx_count")
        .collect()
    )
    assert dict(estimates) == pytest.approx({"early": 4000, "spread": 4900}, abs=400)


def test_quantiles(spark, data_dir):
    exact = dict(run_sql(data_dir, SORTED_NUMERIC_FEATURES).rows)
    rows = sorted(approx_feature_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (f, pct) for f in sorted(exact) for pct in range(1, 100)
    ]
    assert rows == sorted(rows, key=lambda row: (row.feature, row.quantile))
    for feature, pct, n_values, quantile in rows:
        values = exact[feature]
        lower_rank = bisect_left(values, quantile)
        upper_rank = bisect_right(values, quantile)
        assert n_values == len(values)
        assert lower_rank < upper_rank
        assert 100 * lower_rank <= (pct + 0.5) * n_values
        assert 100 * upper_rank >= (pct - 0.5) * n_values
