import pytest

from kerbstone.operators import encoding
from kerbstone.operators.encoding import CategoryCodes, build_dictionary
from tests.made_up import EDGE_CASE_VALUES
from tests.support import multiset, collect_multiset

SCHEMA = "id INT, catv STRING, gps STRING"


def test_categories_are_ranked_by_code_point_with_null_as_nan(spark):
    df = spark.createDataFrame(
        [(0, c, "M") for c in ["2", "10", None, "NaN", "a", "M"]], SCHEMA
    )
    assert collect_multiset(
        build_dictionary(df, ["catv"]), "category", "code", "n_people"
    ) == multiset(("10", 0, 1), ("2", 1, 1), ("M", 2, 1), ("NaN", 3, 2), ("a", 4, 1))


@pytest.mark.parametrize(
    "limits",
    [{}, {"INLINE_BYTES": 0}, {"INLINE_BYTES": 0, "BROADCAST_BYTES": 0}],
    ids=["literal", "broadcast", "shuffle"],
)
def test_all_lookup_strategies_produce_the_same_codes(
    spark, monkeypatch, capsys, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(encoding, name, limit)
    train_rows = [(index, value, "M") for index, value in enumerate(EDGE_CASE_VALUES)]
    categories = sorted({value for value in EDGE_CASE_VALUES if value is not None})
    codes = CategoryCodes.fit(
        spark.createDataFrame(train_rows, SCHEMA), ["catv", "gps"]
    )

    encoded_df = codes.encode(
        spark.createDataFrame([*train_rows, (-1, "unseen", None)], SCHEMA)
    )
    assert collect_multiset(
        encoded_df.withColumn("n_unseen", codes.count_unseen())
    ) == multiset(
        *[
            (n, categories.index("NaN" if value is None else value), 0, 0)
            for n, value, _ in train_rows
        ],
        (-1, len(categories), 1, 2),
    )
    encoded_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (
        list(limits) == ["INLINE_BYTES"]
    )


def test_all_categories_are_unseen_after_fitting_on_empty_input(spark):
    codes = CategoryCodes.fit(spark.createDataFrame([], SCHEMA), ["catv", "gps"])
    encoded_df = codes.encode(spark.createDataFrame([(1, "7", None)], SCHEMA))
    assert collect_multiset(
        encoded_df.withColumn("n_unseen", codes.count_unseen())
    ) == multiset((1, 0, 0, 2))
