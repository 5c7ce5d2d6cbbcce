import pytest
from pyspark.sql import functions as F

from kerbstone.operators.columns import (
    conform_to_schema,
    drop_columns,
    lowercase_columns,
    transform_columns,
    select_columns,
    text_columns,
)
from kerbstone.schema import (
    FEATURES,
    TABLES,
    VEHICLES,
    WIDE_COLUMNS,
    group_by_dependency_level,
)


@pytest.fixture
def vehicle(spark):
    return spark.sql(
        "SELECT 'A01' AS num_veh, 101L AS Num_Acc, '7' AS CATV, 'x' AS remark"
    )


def test_schema_definitions_are_consistent():
    assert sum(len(spec.columns) for spec in TABLES) == 57
    assert len(set(WIDE_COLUMNS)) == 51
    assert [column for column in WIDE_COLUMNS if column in FEATURES] == list(FEATURES)
    assert len(FEATURES) == 35
    levels = [
        [spec.name for spec in level] for level in group_by_dependency_level(TABLES)
    ]
    assert levels == [["caracteristics", "holidays"], ["places", "vehicles"], ["users"]]


def test_column_selection_is_case_insensitive(vehicle):
    assert select_columns(vehicle, ["catv", "NUM_VEH"]).columns == ["CATV", "num_veh"]
    assert drop_columns(vehicle, ["catv", "remark"]).columns == ["num_veh", "Num_Acc"]
    assert text_columns(vehicle) == ["num_veh", "CATV", "remark"]


@pytest.mark.parametrize("choose", [select_columns, drop_columns])
def test_unknown_column_raises(vehicle, choose):
    with pytest.raises(ValueError, match="colour"):
        choose(vehicle, ["catv", "colour"])


def test_lowercase_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="only in case"):
        lowercase_columns(spark.sql("SELECT 1 AS dep, 2 AS DEP"))


def test_conform_to_schema_produces_stored_schema(vehicle):
    conformed_df = conform_to_schema(vehicle, VEHICLES)
    assert conformed_df.schema.simpleString() == VEHICLES.stored_schema.simpleString()
    assert tuple(conformed_df.first()) == (
        "101",
        None,
        "7",
        None,
        None,
        None,
        None,
        None,
        "A01",
    )


def test_conform_to_schema_requires_key_columns(vehicle):
    with pytest.raises(ValueError, match="key columns"):
        conform_to_schema(vehicle, VEHICLES, allowed=["num_acc", "catv"])


def test_transform_columns_preserves_other_columns_and_order(vehicle):
    result_df = transform_columns(
        vehicle, ["remark", "num_veh"], F.length, lambda length, i: length * 10 + i
    )
    assert result_df.first().asDict() == {
        "num_veh": 31,
        "Num_Acc": 101,
        "CATV": "7",
        "remark": 10,
    }
