"""DuckDB SQL for the results of load and maintenance jobs on the keyed tables."""

from kerbstone.plans.inputs_sql import (
    BEFORE_CUTOVER,
    WITH_HISTORY,
    WITH_LOADED,
    render_per_column,
    first_row_per_key_sql,
    union_per_column,
    union_per_table,
)
from kerbstone.schema import ACCIDENTS, TABLES, USERS, TableSpec


def _count_sql(source: str) -> str:
    return f"(SELECT count(*) FROM {source})"


def _load_counts_sql(spec: TableSpec) -> str:
    null_key = render_per_column("@ IS NULL", spec.required_key, " OR ")
    n_deduped = _count_sql(f"loaded_first_{spec.name}")
    n_loaded = _count_sql(f"loaded_{spec.name}")
    return f"""
    SELECT '{spec.name}' AS table_name, count(*) AS n_read,
           count(*) FILTER ({null_key}) AS n_null_key,
           count(*) FILTER (NOT ({null_key})) - {n_deduped} AS n_repeated,
           {n_deduped} - {n_loaded} AS n_orphan, {n_loaded} AS n_loaded
    FROM {spec.name}"""


def _rejected_rows_sql(spec: TableSpec) -> str:
    return f"""
    SELECT '{spec.name}' AS table_name, row_seq, {render_per_column("@::VARCHAR AS @", spec.key)},
           CASE WHEN {render_per_column("@ IS NULL", spec.required_key, " OR ")} THEN 'null_key'
                WHEN row_seq IN (SELECT row_seq FROM loaded_first_{spec.name}) THEN 'orphan'
                ELSE 'repeated' END AS reason
    FROM {spec.name} ANTI JOIN loaded_{spec.name} USING (row_seq)"""


def _strict_load_counts_sql(spec: TableSpec) -> str:
    n_loaded = _count_sql(f"loaded_{spec.name}")
    return f"""
    SELECT '{spec.name}' AS table_name, {_count_sql(f"history_{spec.name}")} AS n_before,
           {n_loaded} AS n_valid, {_count_sql(f"loaded_first_{spec.name}")} - {n_loaded} AS n_orphan"""


def _keys_after_append_cte(spec: TableSpec) -> str:
    key = render_per_column("@", spec.key)
    parent = spec.parent
    batch = first_row_per_key_sql(
        spec, f"(FROM {spec.name} WHERE NOT {BEFORE_CUTOVER})"
    )
    join = (
        f"SEMI JOIN after_{parent.name} USING ({render_per_column('@', parent.key)})"
        if parent
        else ""
    )
    return f"""after_{spec.name} AS (
    SELECT {key} FROM history_{spec.name} UNION SELECT {key} FROM ({batch}) {join})"""


def _append_counts_sql(spec: TableSpec) -> str:
    n_before = _count_sql(f"history_{spec.name}")
    n_after = _count_sql(f"after_{spec.name}")
    return f"""
    SELECT '{spec.name}' AS table_name, {n_before} AS n_before, count(*) AS n_offered,
           {n_after} - {n_before} AS n_inserted, {n_after} AS n_after
    FROM {spec.name} WHERE NOT {BEFORE_CUTOVER}"""


LOAD_TABLES = f"{WITH_LOADED} {union_per_table(_load_counts_sql)}"

QUARANTINED_ROWS = f"""{WITH_LOADED}
SELECT table_name, row_seq, num_acc, num_veh, place, ds, reason FROM ({union_per_table(_rejected_rows_sql)})
"""

LOAD_PEOPLE = (
    f"{WITH_LOADED} SELECT {render_per_column('@', USERS.columns)} FROM loaded_users"
)

LOAD_LISTED_COLUMNS = f"""{WITH_LOADED}
SELECT * EXCLUDE (row_seq, received_on)
         REPLACE ({render_per_column("NULL::VARCHAR AS @", ["adr", "lat", "long"])})
FROM loaded_caracteristics
"""

LOAD_STRICT = f"""{WITH_HISTORY},
attempt AS (
    SELECT *, bool_or(n_orphan > 0 AND table_name IN ('places', 'vehicles')) OVER () AS refused
    FROM ({union_per_table(_strict_load_counts_sql)})
)
SELECT *, if(refused, n_before, n_valid) AS n_after FROM attempt
"""

APPEND_NEW_ROWS = f"""{WITH_HISTORY}, {", ".join(map(_keys_after_append_cte, TABLES))}
{union_per_table(_append_counts_sql)}
"""

MERGE_CORRECTED_ACCIDENTS = f"""{WITH_HISTORY},
batch AS (
    SELECT * EXCLUDE (row_seq, received_on)
    FROM ({first_row_per_key_sql(ACCIDENTS, f"(FROM caracteristics WHERE NOT {BEFORE_CUTOVER})", "row_seq DESC")})
),
stored AS (SELECT * EXCLUDE (row_seq, received_on) FROM history_caracteristics)
SELECT *, 'inserted' AS outcome FROM batch ANTI JOIN stored USING (num_acc)
UNION ALL SELECT *, 'untouched' FROM stored ANTI JOIN batch USING (num_acc)
UNION ALL SELECT *, 'unchanged' FROM (FROM batch INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM batch EXCEPT FROM stored) SEMI JOIN stored USING (num_acc)
"""

RELOAD_VEHICLES_CASCADE = f"""{WITH_HISTORY}
SELECT 'vehicles' AS table_name, 'reloaded' AS outcome, count(*) AS n_before,
       {_count_sql("loaded_first_vehicles SEMI JOIN history_caracteristics USING (num_acc)")} AS n_after
FROM history_vehicles
UNION ALL SELECT 'users', 'emptied', count(*), 0 FROM history_users
UNION ALL SELECT 'caracteristics', 'untouched', count(*), count(*) FROM history_caracteristics
UNION ALL SELECT 'places', 'untouched', count(*), count(*) FROM history_places
"""

DELETE_CASCADE = f"""{WITH_LOADED},
stored AS (
    SELECT 'users' AS table_name, num_acc, num_veh, place FROM loaded_users
    UNION ALL SELECT 'vehicles', num_acc, num_veh, NULL FROM loaded_vehicles
    UNION ALL SELECT 'places', num_acc, NULL, NULL FROM loaded_places
    UNION ALL SELECT 'caracteristics', num_acc, NULL, NULL FROM loaded_caracteristics
)
SELECT s.*, min(if(r.num_veh IS NULL, 'accident', 'vehicle')) AS cause
FROM stored s JOIN (SELECT DISTINCT num_acc, num_veh FROM removals) r
  ON s.num_acc = r.num_acc::VARCHAR AND (r.num_veh IS NULL OR r.num_veh = s.num_veh)
GROUP BY ALL
"""

_COLUMN_SIZES_TEMPLATE = """
SELECT '{table}' AS table_name, '#' AS column_name, count(*) AS n_rows, count(@) AS n_filled,
       coalesce(sum(length(@)), 0)::BIGINT AS n_chars
FROM loaded_{table}"""

LOAD_INTO_DATABASE = f"{WITH_LOADED} {union_per_column(_COLUMN_SIZES_TEMPLATE)}"


def _refresh_counts_sql(spec: TableSpec) -> str:
    foreign_key = (
        [spec.parent.name, ",".join(spec.link), "cascade"]
        if spec.parent
        else [None] * 3
    )
    table, columns, on_delete = (
        f"'{text}'" if text else "NULL::VARCHAR" for text in foreign_key
    )
    return f"""
    SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM history_{spec.name}) AS n_before,
           count(*) AS n_after, {len(spec.columns)} AS n_columns,
           '{",".join(spec.key)}' AS key_columns, {table} AS parent_table,
           {columns} AS parent_columns, {on_delete} AS on_delete
    FROM loaded_{spec.name}"""


REFRESH_KEYED_DATABASE = f"{WITH_HISTORY} {union_per_table(_refresh_counts_sql)}"
