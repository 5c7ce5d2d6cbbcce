"""Build the wide table by joining each person to their vehicle, accident and site.

Every function accepts the four tables in either raw or loaded form. Raw tables, which have a
``row_seq`` column, are first deduplicated to the first row per key.

Row-level checks, such as placeholder detection, are evaluated during the scan. Only their results
and the requested columns are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, when

from kerbstone.functions.cells import (
    all_not_null,
    has_placeholder,
    pack_columns,
    placeholder_columns,
)
from kerbstone.functions.labels import parse_label, shift_label
from kerbstone.functions.sql_text import quoted
from kerbstone.operators.columns import text_columns
from kerbstone.operators.constraints import filter_valid_keys
from kerbstone.operators.dedup import dedup_by_key
from kerbstone.operators.joins import (
    HotKeys,
    choose_unskewed_keys,
    find_hot_keys,
    lookup_join,
)
from kerbstone.schema import (
    ACCIDENTS,
    PEOPLE_TABLES,
    PERSON_KEY,
    PLACES,
    RECEIVED_ON,
    ROW_ORDER,
    SEVERITY,
    USERS,
    VEHICLES,
    WIDE_COLUMNS,
    Tables,
    TableSpec,
)

# Source table of each wide-table column. Ingestion metadata comes from the person's own row.
SOURCE_TABLE_BY_COLUMN = {
    **{column: spec for spec in PEOPLE_TABLES for column in spec.attributes},
    ROW_ORDER: USERS,
    RECEIVED_ON: USERS,
}
MATCH_FLAGS = {"has_vehicle": VEHICLES, "has_accident": ACCIDENTS, "has_site": PLACES}


class _DedupedTables(NamedTuple):
    """The four tables deduplicated by key, and the hot keys of the users table."""

    tables: Tables
    hot: HotKeys


def dedup_table(
    df: DataFrame,
    spec: TableSpec,
    projection: Mapping[str, Column],
    even_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per valid key, with ``projection`` computed from the key's first row."""
    select_exprs = [expr.alias(name) for name, expr in projection.items()]
    if ROW_ORDER not in df.columns:
        return df.select(*spec.key, *select_exprs)
    valid_df = filter_valid_keys(df, spec).select(*spec.key, ROW_ORDER, *select_exprs)
    return dedup_by_key(valid_df, spec.key, even_by=even_by).drop(ROW_ORDER)


def clean_people(
    tables: Tables, columns: Sequence[str] = WIDE_COLUMNS, complete_only: bool = False
) -> DataFrame:
    """Return the people with a matching vehicle, accident and site, and no placeholder values.

    All 51 source columns are checked, regardless of which ``columns`` are returned. Nulls are
    allowed unless ``complete_only`` is set, which drops people with any null value.
    """
    return _unpack_columns(
        _join_tables(_dedup_and_clean_tables(tables, columns, complete_only), "inner"),
        columns,
    )


def join_people(tables: Tables) -> DataFrame:
    """Return every person with a valid key, with all 51 columns and per-table match flags."""
    deduped = _dedup_tables(
        tables, lambda spec: {spec.name: pack_columns(spec.attributes)}
    )
    return _unpack_columns(_join_tables(deduped, "left"), WIDE_COLUMNS, _match_flags())


def inspect_people(tables: Tables) -> DataFrame:
    """Return the results of the cleaning checks for the first raw row of each person key.

    In addition to ``row_seq``, ``grav`` and the match flags, ``dash_columns`` lists the columns
    containing a placeholder and ``is_complete`` is true if no value is null.
    """

    def build_quality_checks(spec: TableSpec) -> dict[str, Column]:
        placeholders = placeholder_columns(
            _placeholder_check_columns(tables[spec], spec)
        ).alias("dashes")
        passthrough_columns = [ROW_ORDER, SEVERITY] if spec == USERS else []
        return {
            spec.name: struct(
                placeholders,
                all_not_null(spec.columns).alias("filled"),
                *passthrough_columns,
            )
        }

    placeholder_arrays = ", ".join(
        f"coalesce({spec.name}.dashes, array())" for spec in PEOPLE_TABLES
    )
    is_complete = " AND ".join(f"{spec.name}.filled" for spec in PEOPLE_TABLES)
    return _unpack_columns(
        _join_tables(_dedup_tables(tables, build_quality_checks), "left"),
        [ROW_ORDER, SEVERITY],
        [
            *_match_flags(),
            f"sort_array(concat({placeholder_arrays})) AS dash_columns",
            f"coalesce({is_complete}, false) AS is_complete",
        ],
    )


def clean_accidents(
    tables: Tables, columns: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Return one row per accident that has clean person rows, with accident and site ``columns``.

    ``agg_exprs`` aggregate those person rows and may reference ``grav``. Aggregation runs before
    the accident join, so even the largest accident contributes only one row to it.
    """
    deduped = _dedup_and_clean_tables(tables, [SEVERITY, *columns], complete_only=False)
    people_df = _join_vehicles(deduped, "inner").select("num_acc", f"{USERS.name}.*")
    totals_df = people_df.groupBy("num_acc").agg(*agg_exprs)
    return _unpack_columns(
        totals_df.join(_join_accident_sites(deduped, "inner"), "num_acc"),
        columns,
        totals_df.columns[1:],
    )


def with_labels(people_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the zero-based ``label``. Drop rows without a valid label, or fail if ``strict``."""
    labelled_df = people_df.withColumn(
        "label", shift_label(parse_label(SEVERITY, strict))
    )
    return labelled_df if strict else labelled_df.filter("label IS NOT NULL")


def _placeholder_check_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the string columns that a table contributes to the wide table."""
    return text_columns(df, spec.columns if spec == USERS else spec.attributes)


def _dedup_tables(
    tables: Tables, build_projection: Callable[[TableSpec], Mapping[str, Column]]
) -> _DedupedTables:
    """Deduplicate the tables, partitioning them for their first join where possible.

    Only the users table is checked for hot keys. The other tables are joined on their full key,
    and their duplicates are dropped before the shuffle anyway.
    """
    hot = find_hot_keys(filter_valid_keys(tables[USERS], USERS), USERS.link)
    partition_keys = {USERS: choose_unskewed_keys(hot, USERS.link)}
    deduped_tables = {
        spec: dedup_table(
            tables[spec], spec, build_projection(spec), partition_keys.get(spec, ())
        )
        for spec in PEOPLE_TABLES
    }
    return _DedupedTables(deduped_tables, hot)


def _dedup_and_clean_tables(
    tables: Tables, columns: Sequence[str], complete_only: bool
) -> _DedupedTables:
    """Deduplicate and filter each table, returning its key and a struct of its own ``columns``."""

    def build_projection(spec: TableSpec) -> dict[str, Column]:
        is_valid = ~has_placeholder(_placeholder_check_columns(tables[spec], spec))
        if complete_only:
            is_valid &= all_not_null(spec.columns)
        selected_columns = [
            column for column in columns if SOURCE_TABLE_BY_COLUMN.get(column) == spec
        ]
        return {
            spec.name: when(
                is_valid,
                pack_columns(selected_columns) if selected_columns else lit(True),
            )
        }

    # Invalid rows keep only their key through deduplication, so a later duplicate can't replace them.
    deduped_tables, hot = _dedup_tables(tables, build_projection)
    return _DedupedTables(
        {
            spec: df.filter(f"{spec.name} IS NOT NULL")
            for spec, df in deduped_tables.items()
        },
        hot,
    )


# The joins below use sort-merge hints: the four tables grow together, so none is a broadcast
# candidate, and deduplication already leaves them sorted by key.


def _join_vehicles(deduped: _DedupedTables, how: str) -> DataFrame:
    users_df = deduped.tables[USERS]
    vehicles_df = deduped.tables[VEHICLES].hint("merge")
    return lookup_join(
        users_df, vehicles_df, VEHICLES.key, how, hot=deduped.hot, spread_by=PERSON_KEY
    )


def _join_accident_sites(deduped: _DedupedTables, how: str) -> DataFrame:
    """Join accidents to their sites. Doing this first avoids an extra shuffle of the person rows."""
    accidents_df = deduped.tables[ACCIDENTS]
    sites_df = deduped.tables[PLACES].hint("merge")
    return accidents_df.join(
        sites_df, "num_acc", "inner" if how == "inner" else "full"
    ).hint("merge")


def _join_tables(deduped: _DedupedTables, how: str) -> DataFrame:
    people_df = _join_vehicles(deduped, how)
    accident_sites_df = _join_accident_sites(deduped, how)
    return lookup_join(
        people_df,
        accident_sites_df,
        ACCIDENTS.key,
        how,
        hot=deduped.hot,
        spread_by=PERSON_KEY,
    )


def _match_flags() -> list[str]:
    return [f"{spec.name} IS NOT NULL AS {flag}" for flag, spec in MATCH_FLAGS.items()]


def _unpack_columns(
    joined_df: DataFrame, columns: Sequence[str], extra_exprs: Sequence[str] = ()
) -> DataFrame:
    select_exprs = [
        (
            f"{SOURCE_TABLE_BY_COLUMN[column].name}.{quoted(column)}"
            if column in SOURCE_TABLE_BY_COLUMN
            else f"CAST({quoted(column)} AS STRING) AS {quoted(column)}"
        )
        for column in columns
    ]
    return joined_df.selectExpr(*select_exprs, *extra_exprs)
