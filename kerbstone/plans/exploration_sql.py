"""DuckDB SQL for the exploration queries, plus exact counts for validating the estimates."""

from kerbstone.plans.inputs_sql import (
    render_per_column,
    union_per_column,
    union_per_table,
)
from kerbstone.schema import ACCIDENTS, PEOPLE_TABLES, USERS, VEHICLES, TableSpec


def _head_and_tail_sql(spec: TableSpec) -> str:
    return f"""
    SELECT '{spec.name}' AS table_name, row_number() OVER (ORDER BY row_seq) - 1 AS row_index,
           row_seq, [{render_per_column("@::VARCHAR", spec.columns)}] AS cells
    FROM {spec.name} QUALIFY row_index < 5 OR row_index >= count(*) OVER () - 5"""


_TRACE_COLUMN_TEMPLATE = """
SELECT '{table}' AS table_name, row_seq, '#' AS column_name, @::VARCHAR AS cell
FROM {table} WHERE num_acc = 200800028239 AND '#' <> 'num_acc'"""

TRACE_ACCIDENT = union_per_column(_TRACE_COLUMN_TEMPLATE, [ACCIDENTS, VEHICLES, USERS])

_DISTINCT_CODES_TEMPLATE = """
SELECT '#' AS column_name, row_number() OVER (ORDER BY min(row_seq)) AS appearance, @ AS code,
       min(row_seq) AS first_row_seq
FROM caracteristics GROUP BY @"""

DISTINCT_CODES = render_per_column(
    _DISTINCT_CODES_TEMPLATE, ["int", "atm"], " UNION ALL "
)

PREVIEW_TABLES = union_per_table(_head_and_tail_sql)

_COLUMN_PROFILE_TEMPLATE = """
SELECT '{table}' AS table_name, '#' AS column_name, count(*) AS n_rows, count(cell) AS n_filled,
       count(*) FILTER (cell = '-') AS n_dash, count(DISTINCT cell) AS n_distinct,
       min(cell) AS min_text, max(cell) AS max_text, max(length(cell))::INT AS max_length
FROM (SELECT @::VARCHAR AS cell FROM {table})"""

PROFILE_TABLES = union_per_column(_COLUMN_PROFILE_TEMPLATE)

DISTINCT_PEOPLE_ROWS = f"""
SELECT min(row_seq) AS first_row_seq, {render_per_column("@", USERS.columns)}, count(*) AS n_copies
FROM users GROUP BY ALL
"""

_VALUE_COUNT_TEMPLATE = """
SELECT '{table}' AS table_name, '#' AS column_name, @::VARCHAR AS cell,
       (SELECT count(*) FROM {table}) AS n_rows, count(*) AS n
FROM {table} WHERE @ IS NOT NULL GROUP BY @"""

EXACT_VALUE_COUNTS = union_per_column(_VALUE_COUNT_TEMPLATE, PEOPLE_TABLES)
