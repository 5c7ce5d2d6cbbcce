"""Data quality checks for key violations and records dropped during loading and cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from kerbstone.functions.cells import all_not_null
from kerbstone.functions.labels import label_status, parse_label, shift_label
from kerbstone.operators.accidents import roll_up_accidents
from kerbstone.operators.columns import union_all
from kerbstone.operators.constraints import (
    check_foreign_key,
    check_primary_key,
    select_distinct_keys,
    pair_repeats,
)
from kerbstone.operators.people import inspect_people
from kerbstone.operators.profiling import (
    COLUMN_ID,
    fill_missing_column_stats,
    union_per_table,
)
from kerbstone.plans.inputs import read_clean_people
from kerbstone.schema import (
    PEOPLE_TABLES,
    PERSON_KEY,
    PLACES,
    ROW_ORDER,
    SEVERITY,
    USERS,
)
from kerbstone.sources.deliveries import read_deliveries
from kerbstone.sources.store import open_store


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in all five source tables."""
    return union_per_table(read_deliveries(spark, data_dir), check_primary_key).select(
        "table_name", "first_row_seq", *PERSON_KEY, "ds", "problem", "n_rows"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned site, vehicle and person rows in the source tables."""
    tables = read_deliveries(spark, data_dir, PEOPLE_TABLES)
    child_tables = {spec: df for spec, df in tables.items() if spec.parent}
    orphans = union_per_table(
        child_tables, lambda df, spec: check_foreign_key(df, tables[spec.parent], spec)
    )
    return orphans.select("table_name", ROW_ORDER, "num_acc", "num_veh", "problem")


def check_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each severity value in the clean data is a valid label, and if not, why."""
    people = read_clean_people(spark, data_dir, [SEVERITY])
    return people.groupBy(SEVERITY).agg(
        label_status(SEVERITY).alias("verdict"),
        shift_label(parse_label(SEVERITY)).alias("label"),
        expr("count(*) AS n_people"),
    )


def conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column data loss from deduplicating to the first row per key."""
    tables = read_deliveries(spark, data_dir)
    value_pairs = union_per_table(tables, pair_repeats)
    counts = value_pairs.groupBy(*COLUMN_ID).agg(
        expr("count(*) AS n_repeats"),
        expr("count_if(cell <=> kept) AS n_same"),
        expr("count_if(kept IS NULL AND cell IS NOT NULL) AS n_filled_in"),
        expr("count_if(kept IS NOT NULL AND cell IS NULL) AS n_blanked"),
        expr("count_if(cell != kept) AS n_changed"),
    )
    column_stats = fill_missing_column_stats(
        counts, {spec: spec.attributes for spec in tables}
    )
    return column_stats.drop("column_no").fillna(0)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows remaining after each stage by severity, to detect loading and cleaning bias."""
    tables = read_deliveries(spark, data_dir, PEOPLE_TABLES)
    # Predicates apply cumulatively: a row counts only if it passes this stage and all prior ones.
    stage_predicates = {
        "n_kept": f"{ROW_ORDER} IS NOT NULL",
        "n_loaded": "has_vehicle AND has_accident",
        "n_joined": "has_site",
        "n_clean": "size(dash_columns) = 0",
        "n_complete": "is_complete",
    }
    predicates = list(stage_predicates.values())
    stage_counts = [
        expr(f"count_if({' AND '.join(predicates[: index + 1])}) AS {name}")
        for index, name in enumerate(stage_predicates)
    ]
    raw_people = tables[USERS].selectExpr(SEVERITY, "true AS is_raw")
    combined = union_all([raw_people, inspect_people(tables)])
    return combined.groupBy(SEVERITY).agg(
        expr("count_if(is_raw) AS n_raw"), *stage_counts
    )


def rejected_people(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine source person rows excluded from the clean table, with a rejection reason."""
    tables = read_deliveries(spark, data_dir, PEOPLE_TABLES)
    raw_people = tables[USERS].select(ROW_ORDER, *PERSON_KEY)
    reason = (
        when(~all_not_null(USERS.required_key), "null_key")
        .when(expr("has_vehicle IS NULL"), "repeated")
        .when(expr("NOT has_vehicle"), "no_vehicle")
        .when(expr("NOT has_accident"), "no_accident")
        .when(expr("NOT has_site"), "no_site")
        .when(expr("size(dash_columns) > 0"), "dash")
    )
    rejected = (
        raw_people.join(inspect_people(tables), ROW_ORDER, "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            *raw_people.columns,
            "reason",
            "if(reason = 'dash', array_join(dash_columns, ','), NULL) AS dash_columns",
        )
    )
    return open_store(spark, target).save("people_rejected", rejected)


def incomplete_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accidents with no site, vehicle or person rows, so the missing data can be requested."""
    tables = read_deliveries(spark, data_dir, PEOPLE_TABLES)
    sites = select_distinct_keys(tables[PLACES], PLACES).withColumn("site", lit(True))
    return (
        roll_up_accidents(tables, ["dep"])
        .join(sites.hint("merge"), "num_acc", "left")
        .filter("site IS NULL OR n_vehicles = 0 OR n_people = 0")
        .selectExpr(
            "string(num_acc) AS num_acc",
            "dep",
            "site IS NOT NULL AS has_site",
            "n_vehicles",
            "n_people",
        )
    )
