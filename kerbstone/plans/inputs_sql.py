"""DuckDB SQL for shared query steps: deduplication, loading, joining and cleaning.

The statements expect each source table to be registered as a view of the same name.
"""

from collections.abc import Callable, Iterable

from kerbstone.schema import FEATURES, PEOPLE_TABLES, TABLES, WIDE_COLUMNS, TableSpec

BEFORE_CUTOVER = "received_on < DATE '2015-01-01'"
DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` for each column and join the results with ``separator``.

    ``@`` is replaced with the quoted column name and ``#`` with the unquoted name.
    """
    return separator.join(
        template.replace("@", f'"{c}"').replace("#", c) for c in columns
    )


def union_per_table(
    build_query: Callable[[TableSpec], str], specs: Iterable[TableSpec] = TABLES
) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({build_query(spec)})" for spec in specs)


def union_per_column(template: str, specs: Iterable[TableSpec] = TABLES) -> str:
    """Render ``template`` for every column of every table and union the results.

    Supports the ``render_per_column`` placeholders, plus ``{table}`` for the table name.
    """
    return union_per_table(
        lambda spec: render_per_column(
            template.format(table=spec.name), spec.columns, " UNION ALL "
        ),
        specs,
    )


def first_row_per_key_sql(
    spec: TableSpec, source: str, order_by: str = "row_seq"
) -> str:
    """Build a query that keeps the first row per valid key and casts source columns to strings."""
    return f"""
    SELECT * REPLACE ({render_per_column("@::VARCHAR AS @", spec.columns)}) FROM {source}
    WHERE {render_per_column("@ IS NOT NULL", spec.required_key, " AND ")}
    QUALIFY row_number() OVER (PARTITION BY {render_per_column("@", spec.key)} ORDER BY {order_by}) = 1"""


def kept(source_template: str = "{table}") -> str:
    """Build the ``kept_<table>`` CTEs that deduplicate the four person-related tables by key."""
    return ",\n".join(
        f"kept_{spec.name} AS ({first_row_per_key_sql(spec, source_template.format(table=spec.name))})"
        for spec in PEOPLE_TABLES
    )


def loaded(prefix: str, source_template: str = "{table}") -> str:
    """Build the CTEs that load each table.

    ``<prefix>_first_<table>`` deduplicates by key, and ``<prefix>_<table>`` then drops orphan rows.
    """
    ctes = []
    for spec in TABLES:
        dedup_cte = f"{prefix}_first_{spec.name}"
        parent = spec.parent
        join_clause = (
            f"SEMI JOIN {prefix}_{parent.name} USING ({render_per_column('@', parent.key)})"
            if parent
            else ""
        )
        ctes.append(
            f"{dedup_cte} AS ({first_row_per_key_sql(spec, source_template.format(table=spec.name))})"
        )
        ctes.append(
            f"{prefix}_{spec.name} AS (SELECT * FROM {dedup_cte} {join_clause})"
        )
    return ",\n".join(ctes)


def categories(source: str, columns: Iterable[str] = FEATURES) -> str:
    """Build a subquery that unpivots ``columns`` to one row per person and ``feature``.

    Values are stored in ``category``; all other columns are preserved.
    """
    columns = list(columns)
    return f"""(
    UNPIVOT (SELECT * REPLACE ({render_per_column("coalesce(@, 'NaN') AS @", columns)}) FROM {source})
    ON {render_per_column("@", columns)} INTO NAME feature VALUE category)"""


WITH_LOADED = f"WITH {loaded('loaded')}"

WITH_HISTORY = (
    f"{WITH_LOADED}, {loaded('history', f'(FROM {{table}} WHERE {BEFORE_CUTOVER})')}"
)

WITH_DEDUPLICATED = f"WITH {kept()}"

JOINED_CTE = """
joined AS (
    SELECT u.*, v.* EXCLUDE (row_seq, num_acc, num_veh, received_on),
           a.* EXCLUDE (row_seq, num_acc, received_on), p.* EXCLUDE (row_seq, num_acc, received_on),
           v.row_seq IS NOT NULL AS has_vehicle, a.row_seq IS NOT NULL AS has_accident,
           p.row_seq IS NOT NULL AS has_site
    FROM kept_users u
    LEFT JOIN kept_vehicles v ON u.num_acc = v.num_acc AND u.num_veh = v.num_veh
    LEFT JOIN kept_caracteristics a ON u.num_acc = a.num_acc
    LEFT JOIN kept_places p ON u.num_acc = p.num_acc
)"""

WITH_JOINED = f"{WITH_DEDUPLICATED}, {JOINED_CTE}"

CLEAN_CTE = f"""
clean AS (
    SELECT * FROM joined
    WHERE has_vehicle AND has_accident AND has_site
      AND {render_per_column("@ IS DISTINCT FROM '-'", WIDE_COLUMNS, " AND ")}
)"""

WITH_CLEAN = f"{WITH_JOINED}, {CLEAN_CTE}"

WITH_LABELLED = f"""{WITH_CLEAN},
labelled AS (
    SELECT *, try_cast(grav AS BIGINT) - 1 AS label FROM clean
    WHERE regexp_full_match(grav, '[1-9]')
)"""

ACCIDENT_DATE = """
CASE WHEN regexp_full_match(an || '/' || mois || '/' || jour, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2}')
THEN try_cast('20' || lpad(an, 2, '0') || '-' || mois || '-' || jour AS DATE) END"""
