"""Aggregate vehicles and people to the accident level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from kerbstone.operators.constraints import select_distinct_keys
from kerbstone.operators.people import dedup_table
from kerbstone.schema import (
    ACCIDENTS,
    IN_HOSPITAL,
    KILLED,
    SEVERITY,
    SLIGHTLY_HURT,
    UNHARMED,
    USERS,
    VEHICLES,
    Tables,
)

# Maps each count column to its severity code, ordered from most to least severe.
CASUALTY_COUNTS = {
    "n_killed": KILLED,
    "n_hospital": IN_HOSPITAL,
    "n_slight": SLIGHTLY_HURT,
    "n_unharmed": UNHARMED,
}
PEOPLE_COUNTS = ("n_people", *CASUALTY_COUNTS)


def count_people() -> list[Column]:
    """Return the aggregate expressions for ``PEOPLE_COUNTS``."""
    casualty_aggs = [
        expr(f"count_if({SEVERITY} = '{code}') AS {name}")
        for name, code in CASUALTY_COUNTS.items()
    ]
    return [expr("count(*) AS n_people"), *casualty_aggs]


def sum_counts(count_cols: Sequence[str]) -> list[Column]:
    """Return expressions that sum finer-grained count columns, preserving their names."""
    return [expr(f"sum({name}) AS {name}") for name in count_cols]


def worst_severity() -> Column:
    """Return the worst severity with a positive count, or null if there is none."""
    return coalesce(
        *[when(col(name) > 0, code) for name, code in CASUALTY_COUNTS.items()]
    )


def roll_up_accidents(tables: Tables, columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per accident retained on load, with ``columns`` and vehicle and people counts.

    Child tables are aggregated by parent key before joining, so all joins are one-to-one.
    """
    people = dedup_table(tables[USERS], USERS, {SEVERITY: col(SEVERITY)})
    per_vehicle = people.groupBy(*VEHICLES.key).agg(*count_people())
    per_accident = (
        select_distinct_keys(tables[VEHICLES], VEHICLES)
        .join(per_vehicle.hint("merge"), list(VEHICLES.key), "left")
        .groupBy("num_acc")
        .agg(expr("count(*) AS n_vehicles"), *sum_counts(PEOPLE_COUNTS))
    )
    accidents = dedup_table(
        tables[ACCIDENTS], ACCIDENTS, {name: col(name) for name in columns}
    )
    rolled_up = accidents.join(per_accident.hint("merge"), "num_acc", "left")
    return rolled_up.fillna(0, ["n_vehicles", *PEOPLE_COUNTS])
