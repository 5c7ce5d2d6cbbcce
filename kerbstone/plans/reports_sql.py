"""DuckDB SQL for the road-safety reports."""

from kerbstone.plans.inputs_sql import ACCIDENT_DATE, WITH_CLEAN, WITH_LOADED

_CASUALTY_COUNTS = """
count(*) FILTER (grav = '2') AS n_killed, count(*) FILTER (grav = '3') AS n_hospital,
count(*) FILTER (grav = '4') AS n_slight"""

ACCIDENT_SUMMARY = f"""{WITH_LOADED}
SELECT num_acc, count(DISTINCT num_veh) AS n_vehicles, count(u.row_seq) AS n_people, {_CASUALTY_COUNTS},
       count(*) FILTER (grav = '1') AS n_unharmed,
       ['2', '3', '4', '1'][min(list_position(['2', '3', '4', '1'], grav))] AS worst_grav
FROM loaded_caracteristics
LEFT JOIN loaded_vehicles USING (num_acc) LEFT JOIN loaded_users u USING (num_acc, num_veh)
GROUP BY num_acc
"""

_TOTALS = f"count(DISTINCT num_acc) AS n_accidents, count(*) AS n_people, {_CASUALTY_COUNTS} FROM clean"

CASUALTY_TOTALS = f"""{WITH_CLEAN}
SELECT 'month' AS grain, dep, an, mois, {_TOTALS} GROUP BY dep, an, mois
UNION ALL SELECT 'year', dep, an, NULL, {_TOTALS} GROUP BY dep, an
UNION ALL SELECT 'district', dep, NULL, NULL, {_TOTALS} GROUP BY dep
UNION ALL SELECT 'all', NULL, NULL, NULL, {_TOTALS} HAVING count(*) > 0
"""

HOLIDAY_ACCIDENTS = f"""{WITH_LOADED},
accidents AS (SELECT {ACCIDENT_DATE} AS happened_on FROM loaded_caracteristics),
calendar AS (
    SELECT unnest(generate_series(min(happened_on), max(happened_on), INTERVAL 1 DAY))::DATE
           AS today
    FROM accidents
)
SELECT ds IS NOT NULL AS is_holiday, holiday, count(DISTINCT today) AS n_days,
       count(happened_on) AS n_accidents, n_accidents / n_days AS per_day
FROM calendar
LEFT JOIN loaded_holidays ON ds = today::VARCHAR LEFT JOIN accidents ON happened_on = today
GROUP BY is_holiday, holiday
"""

WORST_ROADS = f"""{WITH_CLEAN},
roads AS (
    SELECT dep, catr, voie, count(*) FILTER (grav IN ('2', '3')) AS n_serious,
           count(*) AS n_people, count(DISTINCT num_acc) AS n_accidents
    FROM clean WHERE dep IS NOT NULL AND catr IS NOT NULL AND voie <> '0' GROUP BY dep, catr, voie
)
SELECT dep,
       row_number() OVER (PARTITION BY dep ORDER BY n_serious DESC, catr, voie)::INT AS road_rank,
       catr, voie, n_serious, n_people, n_accidents
FROM roads WHERE n_serious > 0 QUALIFY road_rank <= 5
"""

ACCIDENT_ZONES = f"""
WITH RECURSIVE busy AS MATERIALIZED (
    {WITH_LOADED}
    SELECT floor(try_cast(lat AS BIGINT) / 500)::BIGINT AS y,
           floor(try_cast("long" AS BIGINT) / 500)::BIGINT AS x, count(*) AS n
    FROM loaded_caracteristics
    WHERE regexp_full_match(lat, '-?[0-9]{{1,8}}') AND regexp_full_match("long", '-?[0-9]{{1,8}}')
      AND (try_cast(lat AS BIGINT) <> 0 OR try_cast("long" AS BIGINT) <> 0)
    GROUP BY y, x HAVING count(*) >= 2
),
touching AS MATERIALIZED (
    SELECT a.y, a.x, b.y AS next_y, b.x AS next_x
    FROM busy a JOIN busy b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1
),
reached(start_y, start_x, y, x) AS (
    SELECT y, x, y, x FROM busy
    UNION SELECT start_y, start_x, next_y, next_x FROM reached JOIN touching USING (y, x)
),
zones AS (SELECT y, x, min([start_y, start_x]) AS corner FROM reached GROUP BY y, x)
SELECT corner[1] AS cell_lat, corner[2] AS cell_long, count(*) AS n_cells,
       sum(n)::BIGINT AS n_accidents
FROM zones JOIN busy USING (y, x) GROUP BY corner
"""
