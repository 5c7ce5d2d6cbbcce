"""Data profiling: row counts, samples, and exact or approximate column statistics.

Reports with one row per table or column also include empty tables.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from kerbstone.functions.cells import PLACEHOLDER, pack_columns
from kerbstone.functions.numbers import is_decimal, is_integer
from kerbstone.functions.sql_text import cast_to_string_sql, quoted
from kerbstone.operators.columns import cast_to_string, literal_rows, melt, union_all
from kerbstone.operators.dedup import distinct_rows
from kerbstone.operators.ranking import row_number_in_group
from kerbstone.runtime import run_concurrently
from kerbstone.schema import ROW_ORDER, Tables, TableSpec

COLUMN_ID = ["table_name", "column_name"]

# Per-partition sketches are merged in two stages: first into this many groups, then into one.
SKETCH_GROUPS = 256

PREVIEW_BUCKETS = 256

# 2^14 hashes per column: exact up to that cardinality, with a standard error of 0.8% above it.
DISTINCT_SKETCH_BITS = 14

# This many counters keep the frequency error below 0.2% of the row count.
FREQUENCY_SKETCH_ITEMS = 2000


def union_per_table(
    tables: Tables, transform: Callable[[DataFrame, TableSpec], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to all tables concurrently and union the results, adding ``table_name``."""

    def transform_table(spec: TableSpec) -> DataFrame:
        return transform(tables[spec], spec).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )

    spark = next(iter(tables.values())).sparkSession
    return union_all(run_concurrently(spark, transform_table, tables))


def fill_missing_column_stats(
    stats_df: DataFrame, columns: Mapping[TableSpec, Sequence[str]]
) -> DataFrame:
    """Add null rows for ``columns`` missing from ``stats_df``, and each column's ``column_no``."""
    columns_df = literal_rows(
        stats_df.sparkSession,
        (
            {"table_name": spec.name, "column_name": name, "column_no": position}
            for spec, names in columns.items()
            for position, name in enumerate(names, 1)
        ),
    )
    return columns_df.join(broadcast(stats_df), COLUMN_ID, "left")


def row_counts(**stages: Tables) -> DataFrame:
    """Return one row per table, with a row count column for each stage passed by keyword."""
    count_dfs = [
        df.selectExpr(
            f"'{spec.name}' AS table_name", f"'{stage}' AS stage", "count(*) AS n"
        )
        for stage, tables in stages.items()
        for spec, df in tables.items()
    ]
    sum_exprs = [
        expr(f"sum(if(stage = '{stage}', n, 0)) AS {stage}") for stage in stages
    ]
    return union_all(count_dfs).groupBy("table_name").agg(*sum_exprs)


def filter_by_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return rows where ``column`` equals ``value``. Casts the value to allow predicate pushdown."""
    return df.filter(col(column) == lit(value).try_cast(df.schema[column].dataType))


def head(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return one row whose ``head`` array holds the first ``n`` rows by ``order_by``, nulls first."""
    fields = [*order_by, *[column for column in df.columns if column not in order_by]]
    first_rows_df = df.orderBy(*order_by).limit(n)
    return first_rows_df.agg(
        sort_array(collect_list(pack_columns(fields))).alias("head")
    )


def preview(df: DataFrame, n: int) -> DataFrame:
    """Return the first and last ``n`` raw rows, without overlap, with a zero-based ``row_index``.

    One pass over ``row_seq`` computes the count, minimum and maximum of each hash bucket. The
    ``n`` lowest minima and highest maxima tightly bound the requested rows, so later scans can
    use filters to skip nearly all the data.
    """
    row_seq = col(ROW_ORDER)
    bucket_id = pmod(xxhash64(row_seq), lit(max(PREVIEW_BUCKETS, 2 * n)))
    bucket_stats = (
        df.groupBy(bucket_id).agg(count("*"), F.min(row_seq), F.max(row_seq)).collect()
    )
    counts, min_seqs, max_seqs = (
        sorted(row[field] for row in bucket_stats) for field in (1, 2, 3)
    )
    is_candidate = (
        (row_seq <= min_seqs[n - 1]) | (row_seq >= max_seqs[-n])
        if len(bucket_stats) >= n
        else lit(True)
    )
    candidate_seqs = sorted(
        row[0] for row in df.filter(is_candidate).select(row_seq).collect()
    )
    n_rows = sum(counts)
    head_pairs = zip(candidate_seqs[:n], range(n_rows))
    tail_pairs = zip(candidate_seqs[::-1][:n], reversed(range(n_rows)))
    index_by_seq = dict([*head_pairs, *tail_pairs])
    keys, values = (
        lit(list(items)).cast("array<bigint>")
        for items in (index_by_seq, index_by_seq.values())
    )
    preview_df = df.filter(col(ROW_ORDER).isin(list(index_by_seq)))
    return preview_df.withColumn(
        "row_index", map_from_arrays(keys, values)[col(ROW_ORDER)]
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values, including null, ranked by first ``appearance``."""
    distinct_df = distinct_rows(melt(df, columns, [ROW_ORDER]), ["column_name", "cell"])
    return row_number_in_group(
        distinct_df, ["column_name"], ["first_row_seq"], "appearance"
    )


def _all_columns(tables: Tables) -> dict[TableSpec, Sequence[str]]:
    return {spec: spec.columns for spec in tables}


def _melt_tables(tables: Tables) -> DataFrame:
    return union_per_table(tables, lambda df, spec: melt(df, spec.columns))


def profile_columns(tables: Tables) -> DataFrame:
    """Compute exact non-null, placeholder and distinct counts and min/max per column in one scan."""
    qualified_columns = [
        (spec.name, column) for spec in tables for column in spec.columns
    ]

    # Tasks hold one entry per distinct value, so use an index instead of table and column names.
    def melt_with_column_index(spec: TableSpec) -> DataFrame:
        explode_expr = (
            f"posexplode(array({cast_to_string_sql(spec.columns)})) AS (position, cell)"
        )
        offset = qualified_columns.index((spec.name, spec.columns[0]))
        return (
            tables[spec]
            .selectExpr(explode_expr)
            .selectExpr(f"position + {offset} AS number", "cell")
        )

    melted_df = union_all(map(melt_with_column_index, tables))
    value_counts = melted_df.groupBy("number", "cell").agg(expr("count(*) AS n"))
    aggregated_df = value_counts.groupBy("number").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(n) FILTER (WHERE cell IS NOT NULL) AS n_filled"),
        expr(f"sum(n) FILTER (WHERE cell = '{PLACEHOLDER}') AS n_dash"),
        expr("count(cell) AS n_distinct"),
        expr("min(cell) AS min_text"),
        expr("max(cell) AS max_text"),
        # collect_set makes Spark use ObjectHashAggregate. Otherwise it would sort all distinct
        # values by column to compute the string min and max.
        expr("array_max(collect_set(length(cell))) AS max_length"),
    )
    id_columns = [
        lit(list(values))[col("number")].alias(name)
        for name, values in zip(COLUMN_ID, zip(*qualified_columns))
    ]
    stats_df = aggregated_df.select(*id_columns, *aggregated_df.columns[1:])
    profile_df = fill_missing_column_stats(stats_df, _all_columns(tables)).drop(
        "column_no"
    )
    return profile_df.fillna(0, ["n_rows", "n_filled", "n_dash", "n_distinct"])


def measure_columns(tables: Tables) -> DataFrame:
    """Count rows, non-null values and characters per column, to reconcile two copies of a table."""
    melted_df = _melt_tables(tables)
    stats_df = melted_df.groupBy(*COLUMN_ID).agg(
        expr("count(*) AS n_rows"),
        expr("count(cell) AS n_filled"),
        expr("sum(length(cell)) AS n_chars"),
    )
    return (
        fill_missing_column_stats(stats_df, _all_columns(tables))
        .drop("column_no")
        .fillna(0)
    )


def infer_column_types(tables: Tables) -> DataFrame:
    """Return the row count, non-null count and ``inferred_type`` of every column.

    A column is ``integer`` if it contains only integers and no nulls, otherwise ``float`` if all
    its non-null values are numeric, otherwise ``text``.
    """
    # Infer the widest type required by any value in the column.
    types = ["integer", "float", "text"]
    type_index = (
        when(is_integer("cell"), types.index("integer"))
        .when(isnull("cell") | is_decimal("cell"), types.index("float"))
        .otherwise(types.index("text"))
    )
    melted_df = _melt_tables(tables)
    stats_df = melted_df.groupBy(*COLUMN_ID).agg(
        expr("count(*) AS n_rows"),
        expr("count(cell) AS n_filled"),
        lit(types)[F.max(type_index)].alias("inferred_type"),
    )
    profile_df = fill_missing_column_stats(stats_df, _all_columns(tables))
    return profile_df.fillna({"n_rows": 0, "n_filled": 0, "inferred_type": "float"})


def _sketch_columns(
    tables: Tables, build_sketch_sql: Callable[[str], str]
) -> DataFrame:
    """Build up to ``SKETCH_GROUPS`` partial sketches per column, with ``n_rows`` and ``n_filled``."""

    def sketch_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        sketch_structs = ", ".join(
            f"struct('{name}' AS column_name, count(*) AS n_rows,"
            f" count({quoted(name)}) AS n_filled, {build_sketch_sql(quoted(name))} AS sketch)"
            for name in spec.columns
        )
        return (
            cast_to_string(df, spec.columns)
            .withColumn("_group", expr(f"pmod(spark_partition_id(), {SKETCH_GROUPS})"))
            .groupBy("_group")
            .agg(expr(f"array({sketch_structs}) AS partials"))
            .selectExpr("inline(partials)")
        )

    return union_per_table(tables, sketch_table)


def estimate_distinct(tables: Tables) -> DataFrame:
    """Return each column's non-null and ``approx_distinct`` counts, shuffling only sketches.

    A theta sketch keeps the smallest hashes, so row order and duplicates don't affect it.
    """
    # The sketch ignores empty strings, which count as values here, so prefix every value.
    sketches_df = _sketch_columns(
        tables,
        lambda column: f"theta_sketch_agg(concat('=', {column}), {DISTINCT_SKETCH_BITS})",
    )
    merged_sketch = theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    stats_df = sketches_df.groupBy(*COLUMN_ID).agg(
        expr("sum(n_filled) AS n_filled"),
        theta_sketch_estimate(merged_sketch).alias("approx_distinct"),
    )
    return (
        fill_missing_column_stats(stats_df, _all_columns(tables))
        .drop("column_no")
        .fillna(0)
    )


def estimate_frequent(tables: Tables, min_fraction: float) -> DataFrame:
    """Return the values whose ``approx_count`` is at least ``min_fraction`` of their table's rows."""
    sketches_df = _sketch_columns(
        tables,
        lambda column: f"approx_top_k_accumulate({column}, {FREQUENCY_SKETCH_ITEMS})",
    )
    # Upper bound on the number of values that can reach the threshold, plus one slot for null.
    top_k = int(1 / min_fraction) + 2
    merged_sketch = f"approx_top_k_combine(sketch, {FREQUENCY_SKETCH_ITEMS})"
    return (
        sketches_df.groupBy(*COLUMN_ID)
        .agg(expr("sum(n_rows) AS n_rows"), expr(f"{merged_sketch} AS sketch"))
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (cell, approx_count)",
        )
        .filter(f"cell IS NOT NULL AND approx_count >= {min_fraction} * n_rows")
        .select(*COLUMN_ID, "cell", "n_rows", "approx_count")
    )
