from collections import Counter
from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from kerbstone.functions.cells import has_placeholder, placeholder_columns
from kerbstone.functions.dates import accident_date
from kerbstone.functions.draws import assign_fold, assign_split
from kerbstone.functions.labels import label_status, parse_label, shift_label
from kerbstone.functions.numbers import (
    coerce_numeric,
    strip_leading_zeros,
    truncate_to_int,
)
from tests.support import collect_multiset


def check(spark, expression, expected: dict) -> None:
    df = spark.createDataFrame(
        pa.table({"cell": pa.array(list(expected), pa.string())})
    )
    assert dict(df.select("cell", expression).collect()) == expected


def test_strings_are_coerced_to_integers(spark):
    numbers = {
        "1": 1,
        "1.0": 1,
        "-2.7": -2,
        "1e2": 100,
        "1E2": 100,
        "007": 7,
        " 3 ": 3,
        "+.5e1": 5,
    }
    unparseable = [
        "NaN",
        "inf",
        "-",
        "M",
        "2A",
        "1d",
        "12,5",
        "",
        None,
        "3\n",
        "\t3",
        "٣",
        ".",
    ]
    boundary_cases = {"999999999999999": 999999999999999, "1e15": 0, "-1e999": 0}
    expression = truncate_to_int(coerce_numeric(col("cell")))
    check(
        spark,
        expression,
        {**numbers, **dict.fromkeys(unparseable, 0), **boundary_cases},
    )


def test_strips_leading_zeros_from_integers_of_any_length(spark):
    expected = {
        "0930": "930",
        "0000": "0",
        "0": "0",
        "-007": "-7",
        "100": "100",
        None: None,
    }
    check(
        spark, strip_leading_zeros(col("cell")), {**expected, "0" + "9" * 50: "9" * 50}
    )


def test_label_must_be_a_single_nonzero_digit(spark):
    invalid_labels = dict.fromkeys(["0", "-1", "10", "01", " 1", "1\n", "?", "", None])
    check(spark, shift_label(parse_label("cell")), {"1": 0, "9": 8, **invalid_labels})


def test_label_status(spark):
    expected = {"4": "ok", None: "missing", "-1": "other_integer", "+1": "not_integer"}
    check(spark, label_status("cell"), expected)


@pytest.mark.parametrize("severity", ["?", None])
def test_strict_label_parsing_raises_on_invalid_severity(spark, severity):
    with pytest.raises(SparkRuntimeException, match="unusable severity"):
        check(spark, parse_label("cell", strict=True), {"1": 1, severity: None})


def test_placeholder_requires_exact_match(spark):
    check(
        spark,
        has_placeholder(["cell"]),
        {"-": True, " -": False, "--": False, None: False},
    )
    check(spark, placeholder_columns(["cell"]), {"-": ["cell"], "a-b": [], None: []})


def test_accident_date_is_null_for_invalid_dates(spark):
    expected = {
        ("8", "2", "29"): date(2008, 2, 29),
        ("05", "01", "07"): date(2005, 1, 7),
        ("9", "2", "29"): None,
        ("9", "0", "1"): None,
        ("2009", "1", "1"): None,
        ("9", " 1", "1"): None,
        ("9", "1", None): None,
    }
    df = spark.createDataFrame(list(expected), "an STRING, mois STRING, jour STRING")
    assert {
        row[:3]: row[3] for row in df.select("*", accident_date()).collect()
    } == expected


def test_splits_and_folds_are_uniform_independent_and_partition_invariant(spark):
    def collect_assignments(partitions: int, seed: int) -> Counter:
        keys_df = spark.range(10_000).repartition(partitions)
        split = assign_split(["id"], 0.2, seed)
        fold = assign_fold(["id"], 5, seed)
        return collect_multiset(keys_df.select("id", split, fold))

    assignments = collect_assignments(partitions=1, seed=42)
    assert (
        assignments
        == collect_assignments(partitions=7, seed=42)
        != collect_assignments(partitions=1, seed=43)
    )
    test_fold_counts = Counter(
        fold for _, split, fold in assignments if split == "test"
    )
    assert test_fold_counts == {
        fold: pytest.approx(400, abs=80) for fold in range(1, 6)
    }
