"""Road-safety reports on accident timing, location and severity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, expr, lit

from kerbstone.functions.cells import all_not_null
from kerbstone.functions.dates import accident_date
from kerbstone.functions.numbers import parse_digits
from kerbstone.operators.accidents import (
    sum_counts,
    count_people,
    roll_up_accidents,
    worst_severity,
)
from kerbstone.operators.columns import cast_to_string
from kerbstone.operators.people import clean_accidents, dedup_table
from kerbstone.operators.zones import merge_touching_cells
from kerbstone.runtime import truncate_lineage
from kerbstone.schema import ACCIDENTS, HOLIDAYS, PEOPLE_TABLES, USERS
from kerbstone.sources.deliveries import read_delivery, read_deliveries
from kerbstone.sources.store import open_store

# Coordinates are in units of 0.00001 degrees, so a grid cell spans about 550 m north to south.
CELL_SIZE = 500
BUSY_CELL_ACCIDENTS = 2


def accident_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row per accident with its vehicle count, casualty counts and worst severity."""
    accidents = roll_up_accidents(
        read_deliveries(spark, data_dir, [*USERS.ancestors, USERS])
    )
    summary = cast_to_string(accidents, ["num_acc"]).withColumn(
        "worst_grav", worst_severity()
    )
    return open_store(spark, target).save("accident_summary", summary)


def casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accident and casualty counts by district, year and month, with subtotals."""
    dimensions = ["dep", "an", "mois"]
    tables = read_deliveries(spark, data_dir, PEOPLE_TABLES)
    count_columns = ["n_people", "n_killed", "n_hospital", "n_slight"]
    # Each accident belongs to one month, so accident counts are additive like the other measures.
    monthly_counts = (
        clean_accidents(tables, dimensions, count_people())
        .groupBy(*dimensions)
        .agg(expr("count(*) AS n_accidents"), *sum_counts(count_columns))
    )
    grain = expr(
        """CASE WHEN grouping(dep) = 1 THEN 'all' WHEN grouping(an) = 1 THEN 'district'
                WHEN grouping(mois) = 1 THEN 'year' ELSE 'month' END AS grain"""
    )
    totals = monthly_counts.rollup(*dimensions).agg(
        grain, *sum_counts(["n_accidents", *count_columns])
    )
    return totals.filter("n_accidents > 0").select("grain", *monthly_counts.columns)


def holiday_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accidents per day on each public holiday with non-holidays."""
    tables = read_deliveries(spark, data_dir, [ACCIDENTS, HOLIDAYS])
    accidents = dedup_table(tables[ACCIDENTS], ACCIDENTS, {"day": accident_date()})
    holidays = dedup_table(
        tables[HOLIDAYS], HOLIDAYS, {"holiday": col("holiday"), "listed": lit(True)}
    )
    # Years have two digits, so the date range spans at most 100 years.
    daily_counts = truncate_lineage(accidents.groupBy("day").agg(expr("count(*) AS n")))
    calendar = daily_counts.selectExpr("explode(sequence(min(day), max(day))) AS day")
    return (
        calendar.join(daily_counts, "day", "left")
        .withColumn("ds", date_format("day", "yyyy-MM-dd"))
        .join(holidays, "ds", "left")
        .groupBy(expr("listed IS NOT NULL AS is_holiday"), "holiday")
        .agg(expr("count(*) AS n_days"), expr("coalesce(sum(n), 0) AS n_accidents"))
        .withColumn("per_day", expr("n_accidents / n_days"))
    )


def worst_roads(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Rank each district's numbered roads by the number of people killed or hospitalised."""
    road_key = ["dep", "catr", "voie"]
    tables = read_deliveries(spark, data_dir, PEOPLE_TABLES)
    road_totals = (
        clean_accidents(tables, road_key, count_people())
        .filter(all_not_null(road_key) & expr("voie != '0'"))
        .groupBy(*road_key)
        .agg(
            expr("sum(n_killed + n_hospital) AS n_serious"),
            expr("sum(n_people) AS n_people"),
            expr("count(*) AS n_accidents"),
        )
    )
    rank = "row_number() OVER (PARTITION BY dep ORDER BY n_serious DESC, catr, voie) AS road_rank"
    return (
        road_totals.filter("n_serious > 0")
        .selectExpr("dep", rank, "catr", "voie", "n_serious", "n_people", "n_accidents")
        .filter(col("road_rank") <= top)
    )


def accident_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with multiple accidents into zones (connected components)."""
    coords = {
        axis: parse_digits(axis, max_digits=8, signed=True) for axis in ("lat", "long")
    }
    geolocated = dedup_table(
        read_delivery(spark, data_dir, ACCIDENTS), ACCIDENTS, coords
    ).filter(all_not_null(list(coords)) & expr("lat != 0 OR long != 0"))
    cell_key = [expr(f"floor({axis} / {CELL_SIZE}) AS cell_{axis}") for axis in coords]
    cell_counts = geolocated.groupBy(*cell_key).agg(expr("count(*) AS n_accidents"))
    return merge_touching_cells(
        cell_counts.filter(f"n_accidents >= {BUSY_CELL_ACCIDENTS}")
    )
