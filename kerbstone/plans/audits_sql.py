"""DuckDB SQL for the data quality queries."""

from kerbstone.plans.inputs_sql import (
    WITH_CLEAN,
    WITH_JOINED,
    WITH_LOADED,
    render_per_column,
    union_per_table,
)
from kerbstone.schema import WIDE_COLUMNS, TableSpec


def _primary_key_violations_sql(spec: TableSpec) -> str:
    has_null_key = render_per_column("@ IS NULL", spec.required_key, " OR ")
    return f"""
    SELECT '{spec.name}' AS table_name, min(row_seq) AS first_row_seq, {render_per_column("@", spec.key)},
           if({has_null_key}, 'null_key', 'repeated') AS problem, count(*) AS n_rows
    FROM {spec.name} GROUP BY {render_per_column("@", spec.key)} HAVING {has_null_key} OR count(*) > 1"""


def _duplicate_counts_sql(spec: TableSpec) -> str:
    template = f"""
    SELECT '{spec.name}' AS table_name, '#' AS column_name, count(*) AS n_repeats,
           count(*) FILTER (cell IS NOT DISTINCT FROM kept) AS n_same,
           count(cell) FILTER (kept IS NULL) AS n_filled_in,
           count(kept) FILTER (cell IS NULL) AS n_blanked,
           count(*) FILTER (cell <> kept) AS n_changed
    FROM (
        SELECT @ AS cell, first_value(@) OVER same_key AS kept FROM {spec.name}
        WHERE {render_per_column("@ IS NOT NULL", spec.required_key, " AND ")}
        WINDOW same_key AS (PARTITION BY {render_per_column("@", spec.key)} ORDER BY row_seq)
        QUALIFY row_number() OVER same_key > 1
    )"""
    return render_per_column(template, spec.attributes, " UNION ALL ")


CHECK_PRIMARY_KEYS = f"""
SELECT table_name, first_row_seq, num_acc, num_veh, place, ds, problem, n_rows
FROM ({union_per_table(_primary_key_violations_sql)})
"""

CHECK_FOREIGN_KEYS = """
SELECT 'users' AS table_name, row_seq, num_acc, num_veh,
       if(num_acc IS NULL OR num_veh IS NULL, 'null_reference', 'no_parent') AS problem
FROM users ANTI JOIN (SELECT DISTINCT num_acc, num_veh FROM vehicles) USING (num_acc, num_veh)
UNION ALL
SELECT 'vehicles', row_seq, num_acc, num_veh, if(num_acc IS NULL, 'null_reference', 'no_parent')
FROM vehicles ANTI JOIN caracteristics USING (num_acc)
UNION ALL
SELECT 'places', row_seq, num_acc, NULL, if(num_acc IS NULL, 'null_reference', 'no_parent')
FROM places ANTI JOIN caracteristics USING (num_acc)
"""

CHECK_LABELS = f"""{WITH_CLEAN}
SELECT grav,
       CASE WHEN grav IS NULL THEN 'missing'
            WHEN regexp_full_match(grav, '[1-9]') THEN 'ok'
            WHEN regexp_full_match(grav, '-?[0-9]+') THEN 'other_integer'
            ELSE 'not_integer' END AS verdict,
       if(verdict = 'ok', try_cast(grav AS BIGINT) - 1, NULL) AS label, count(*) AS n_people
FROM clean GROUP BY grav
"""

CONFLICTING_REPEATS = union_per_table(_duplicate_counts_sql)

CLEANING_FUNNEL = f"""{WITH_CLEAN}
SELECT u.grav, count(*) AS n_raw, count(j.row_seq) AS n_kept,
       count(*) FILTER (j.has_vehicle AND j.has_accident) AS n_loaded,
       count(*) FILTER (j.has_vehicle AND j.has_accident AND j.has_site) AS n_joined,
       count(c.row_seq) AS n_clean,
       count(*) FILTER ({render_per_column("c.@ IS NOT NULL", WIDE_COLUMNS, " AND ")}) AS n_complete
FROM users u LEFT JOIN joined j ON u.row_seq = j.row_seq LEFT JOIN clean c ON u.row_seq = c.row_seq
GROUP BY u.grav
"""

REJECTED_PEOPLE = f"""{WITH_JOINED},
findings AS (
    SELECT row_seq, has_vehicle, has_accident, has_site,
           concat_ws(',', {render_per_column("if(@ = '-', '#', NULL)", sorted(WIDE_COLUMNS))}) AS dashes
    FROM joined
)
SELECT row_seq, num_acc, num_veh, place,
       CASE WHEN num_acc IS NULL OR num_veh IS NULL THEN 'null_key'
            WHEN dashes IS NULL THEN 'repeated'
            WHEN NOT has_vehicle THEN 'no_vehicle'
            WHEN NOT has_accident THEN 'no_accident'
            WHEN NOT has_site THEN 'no_site'
            WHEN dashes <> '' THEN 'dash' END AS reason,
       if(reason = 'dash', dashes, NULL) AS dash_columns
FROM users LEFT JOIN findings USING (row_seq) WHERE reason IS NOT NULL
"""

INCOMPLETE_ACCIDENTS = f"""{WITH_LOADED},
counted AS (
    SELECT num_acc, dep, num_acc IN (SELECT num_acc FROM loaded_places) AS has_site,
           (SELECT count(*) FROM loaded_vehicles v WHERE v.num_acc = a.num_acc) AS n_vehicles,
           (SELECT count(*) FROM loaded_users u WHERE u.num_acc = a.num_acc) AS n_people
    FROM loaded_caracteristics a
)
SELECT * FROM counted WHERE NOT has_site OR n_vehicles = 0 OR n_people = 0
"""
