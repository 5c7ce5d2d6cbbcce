"""Primary and foreign key constraints: detect violations and select the rows that can be stored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from kerbstone.functions.cells import all_not_null, pack_columns
from kerbstone.functions.sql_text import quoted
from kerbstone.operators.dedup import dedup_by_key, distinct_rows, flag_first_rows
from kerbstone.operators.joins import (
    HotKeys,
    choose_unskewed_keys,
    find_hot_keys,
    lookup_join,
)
from kerbstone.runtime import truncate_lineage
from kerbstone.schema import ACCIDENTS, PERSON_KEY, ROW_ORDER, VEHICLES, TableSpec


def filter_valid_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows whose required key columns are all non-null."""
    return rows.filter(all_not_null(spec.required_key))


def select_distinct_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the distinct valid values of ``spec``'s key in ``rows``, which may be a child table."""
    return filter_valid_keys(rows, spec).select(*spec.key).distinct()


def check_primary_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key with a ``null_key`` or ``repeated`` violation, with its ``n_rows``.

    For raw input, ``first_row_seq`` gives the key's first occurrence.
    """
    agg_exprs = [expr("count(*) AS n_rows")]
    if ROW_ORDER in rows.columns:
        agg_exprs.append(expr(f"min({ROW_ORDER}) AS first_row_seq"))
    has_null_key = ~all_not_null(spec.required_key)
    violation = when(has_null_key, "null_key").when(expr("n_rows > 1"), "repeated")
    key_counts = rows.groupBy(*spec.key).agg(*agg_exprs)
    return key_counts.withColumn("problem", violation).filter("problem IS NOT NULL")


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the orphan rows of table ``spec``, labelled ``null_reference`` or ``no_parent``."""
    # Force a sort-merge join: Spark estimates the size of the key columns from their share of the
    # compressed files, and would broadcast millions of keys.
    parent_keys = select_distinct_keys(parent_df, spec.parent).hint("merge")
    hot = find_hot_keys(child_df, spec.link)
    orphans_df = lookup_join(
        child_df,
        parent_keys,
        spec.link,
        "anti",
        hot=hot,
        spread_by=_row_id_columns(child_df, spec),
    )
    violation = when(all_not_null(spec.link), "no_parent").otherwise("null_reference")
    return orphans_df.withColumn("problem", violation)


def flag_has_parent(
    rows: DataFrame, parent_df: DataFrame | None, spec: TableSpec, hot: HotKeys
) -> DataFrame:
    """Add ``has_parent`` by looking up each row in ``parent_df``, which must have unique keys.

    Pass ``None`` if table ``spec`` has no parent; the flag is then always true.
    """
    if parent_df is None:
        return rows.withColumn("has_parent", lit(True))
    parent_keys = parent_df.selectExpr(*map(quoted, spec.link), "true AS has_parent")
    joined_df = lookup_join(
        rows,
        parent_keys,
        spec.link,
        "left",
        hot=hot,
        spread_by=_row_id_columns(rows, spec),
    )
    return joined_df.withColumn("has_parent", expr("has_parent IS NOT NULL"))


def validate_row_keys(
    rows: DataFrame, spec: TableSpec, parent_df: DataFrame | None
) -> DataFrame:
    """Validate each raw row's primary key, and its foreign key against the loaded ``parent_df``.

    ``reason`` is the first violation among ``null_key``, ``repeated`` (an earlier row has the same
    key) and ``orphan``, or null for a valid row. Without hot keys, both checks share a single
    shuffle.
    """
    hot = find_hot_keys(filter_valid_keys(rows, spec), spec.key)
    payload_columns = [
        column for column in rows.columns if column not in (*spec.key, ROW_ORDER)
    ]
    # Rows with a null key go through the same shuffle. Substitute their row_seq for the first key
    # column so that they don't all land in one partition.
    first_key = spec.key[0]
    has_key = all_not_null(spec.required_key)
    surrogate_key = col(ROW_ORDER).cast(rows.schema[first_key].dataType)
    packed_df = rows.select(
        when(has_key, col(first_key)).otherwise(surrogate_key).alias(first_key),
        *spec.key[1:],
        ROW_ORDER,
        has_key.alias("has_key"),
        when(~has_key, col(first_key)).alias("displaced"),
        pack_columns(payload_columns).alias("others"),
    )
    flagged_df = flag_first_rows(
        packed_df,
        [*spec.key, "has_key"],
        choose_unskewed_keys(hot, spec.link, spec.key),
    )
    checked_df = flag_has_parent(
        flagged_df, parent_df.hint("merge") if spec.parent else None, spec, hot
    )
    select_exprs = {name: f"others.{quoted(name)}" for name in payload_columns}
    select_exprs[first_key] = (
        f"if(has_key, {quoted(first_key)}, displaced) AS {quoted(first_key)}"
    )
    return checked_df.selectExpr(
        *[select_exprs.get(name, quoted(name)) for name in rows.columns],
        """CASE WHEN NOT has_key THEN 'null_key' WHEN NOT is_first THEN 'repeated'
                WHEN NOT has_parent THEN 'orphan' END AS reason""",
    )


def semi_join(stored_df: DataFrame, batch_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the stored rows of table ``spec`` whose key occurs in ``batch_df``.

    Prefiltering a stored table before an outer join lets Spark broadcast the batch's keys if they
    are small enough, so that the stored table is scanned but not shuffled.
    """
    return lookup_join(
        stored_df,
        select_distinct_keys(batch_df, spec),
        spec.key,
        "semi",
        nullable=spec.nullable_key,
    )


def find_new_rows(
    batch_df: DataFrame, stored_df: DataFrame | None, spec: TableSpec
) -> DataFrame:
    """Return the batch's first row for each valid key that is not yet in ``stored_df``."""
    deduped_df = dedup_by_key(filter_valid_keys(batch_df, spec), spec.key)
    if stored_df is None:
        return deduped_df
    existing_keys = semi_join(stored_df, batch_df, spec).selectExpr(
        *map(quoted, spec.key), "true AS _known"
    )
    # Avoid an anti join: Spark would push it below the deduplication, where keys can still be hot.
    joined_df = lookup_join(
        deduped_df, existing_keys, spec.key, "left", nullable=spec.nullable_key
    )
    return joined_df.filter("_known IS NULL").drop("_known")


def upsert_rows(
    stored_df: DataFrame, corrections_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Upsert corrections by key, replacing matched rows in full and inserting the rest.

    Both inputs must have one row per key. ``outcome`` is ``inserted``, ``updated``, ``unchanged``
    (the correction equals the stored row) or ``untouched`` (the row has no correction).
    """
    join_sides = [
        df.select(*spec.key, pack_columns(spec.columns).alias("cells")).alias(alias)
        for alias, df in (("old", stored_df), ("new", corrections_df))
    ]
    join_condition = " AND ".join(
        f"old.{key} <=> new.{key}" for key in map(quoted, spec.key)
    )
    merged_df = join_sides[0].join(join_sides[1], expr(join_condition), "full")
    return merged_df.selectExpr(
        "coalesce(new.cells, old.cells) AS cells",
        """CASE WHEN old.cells IS NULL THEN 'inserted' WHEN new.cells IS NULL THEN 'untouched'
                WHEN old.cells = new.cells THEN 'unchanged' ELSE 'updated' END AS outcome""",
    ).select("cells.*", "outcome")


def mark_deleted(stored_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Add ``_cause``: ``accident`` or ``vehicle`` if that deletion applies to the row, else null.

    A deleted row keeps only its key; all other columns are set to null. Each row's key is prefixed
    by the keys of all its ancestors, so cascading deletes need no chain of joins.
    """
    deletes_by_cause = {
        "accident": (ACCIDENTS, requests_df.filter("num_veh IS NULL")),
        "vehicle": (VEHICLES, requests_df),
    }
    key_columns = [column for column in PERSON_KEY if column in stored_df.columns]
    hot = find_hot_keys(stored_df, key_columns)
    marked_df = stored_df.withColumn("_cause", lit(None).cast("string"))
    for cause, (target_spec, deletes_df) in deletes_by_cause.items():
        if set(target_spec.key) <= set(key_columns):
            delete_keys = select_distinct_keys(deletes_df, target_spec).withColumn(
                "_asked", lit(cause)
            )
            marked_df = lookup_join(
                marked_df, delete_keys, target_spec.key, "left", hot=hot
            )
            marked_df = marked_df.withColumn(
                "_cause", coalesce("_cause", "_asked")
            ).drop("_asked")
    select_exprs = [
        (
            quoted(name)
            if name in key_columns
            else f"if(_cause IS NULL, {quoted(name)}, NULL) {quoted(name)}"
        )
        for name in stored_df.columns
    ]
    return marked_df.selectExpr(*select_exprs, "_cause")


def pair_repeats(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Pair each duplicate row's values with those of the first row with the same key.

    Returns one row per duplicate and non-key column, with ``column_name``, the duplicate's value
    (``cell``) and the first row's value (``kept``).
    """
    valid_df = filter_valid_keys(rows, spec)
    hot = find_hot_keys(valid_df, spec.key)

    def join_on_key(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return lookup_join(
            child_df,
            parent_df,
            spec.key,
            hot=hot,
            spread_by=[ROW_ORDER],
            nullable=spec.nullable_key,
        )

    duplicate_keys = (
        distinct_rows(valid_df, spec.key).filter("n_copies > 1").drop("n_copies")
    )
    packed_df = valid_df.select(
        *spec.key, ROW_ORDER, pack_columns(spec.attributes).alias("cells")
    )
    duplicate_groups_df = truncate_lineage(join_on_key(packed_df, duplicate_keys))
    first_rows_df = duplicate_groups_df.filter(
        f"{ROW_ORDER} = first_row_seq"
    ).selectExpr(*spec.key, "cells AS firsts")
    pairs_df = join_on_key(
        duplicate_groups_df.filter(f"{ROW_ORDER} > first_row_seq"), first_rows_df
    )
    stack_args = ", ".join(
        f"'{c}', cells.{quoted(c)}, firsts.{quoted(c)}" for c in spec.attributes
    )
    stack_expr = f"stack({len(spec.attributes)}, {stack_args})"
    return pairs_df.selectExpr(f"{stack_expr} AS (column_name, cell, kept)")


def _row_id_columns(rows: DataFrame, spec: TableSpec) -> Sequence[str]:
    """Return the columns that uniquely identify a row in either a raw or a loaded table."""
    return [ROW_ORDER] if ROW_ORDER in rows.columns else spec.key
