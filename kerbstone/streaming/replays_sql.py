"""DuckDB reference queries for the expected streaming output after all rows are processed."""

from kerbstone.plans.files_sql import WITH_RECORDS
from kerbstone.plans.inputs_sql import (
    ACCIDENT_DATE,
    WITH_DEDUPLICATED,
    union_per_table,
    loaded,
)
from kerbstone.plans.loads_sql import LOAD_PEOPLE
from kerbstone.plans.people_sql import PREPARE_PEOPLE
from kerbstone.schema import TableSpec


def _loaded_and_pending_counts_sql(spec: TableSpec) -> str:
    return f"""
    SELECT '{spec.name}' AS table_name, count(*) AS n_loaded,
           (SELECT count(*) FROM loaded_first_{spec.name}) - count(*) AS n_waiting
    FROM loaded_{spec.name}"""


STREAM_LOAD_CSV = f"""{WITH_RECORDS}, {loaded("loaded", "written_{table}")}
{union_per_table(_loaded_and_pending_counts_sql)}
"""

STREAM_LOAD_PEOPLE = LOAD_PEOPLE

STREAM_PREPARE_PEOPLE = PREPARE_PEOPLE

STREAM_CLASS_BALANCE = f"""{WITH_DEDUPLICATED},
counts AS (
    SELECT strftime(received_on, '%Y-%m') AS received_month, try_cast(grav AS BIGINT) - 1 AS label,
           count(*) AS n
    FROM kept_users WHERE regexp_full_match(grav, '[1-9]') GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY received_month) AS share FROM counts
"""

STREAM_DAILY_ACCIDENTS = f"""{WITH_DEDUPLICATED},
dated AS (SELECT {ACCIDENT_DATE} AS accident_date, received_on FROM kept_caracteristics)
SELECT accident_date, count(*) AS n_accidents,
       count(*) FILTER (received_on - accident_date > 60) AS n_late
FROM dated WHERE accident_date IS NOT NULL GROUP BY accident_date
"""
