"""DuckDB SQL for the wide tables."""

from kerbstone.plans.inputs_sql import WITH_CLEAN, WITH_JOINED, render_per_column
from kerbstone.schema import WIDE_COLUMNS

PREPARE_PEOPLE = (
    f"{WITH_CLEAN} SELECT {render_per_column('@', WIDE_COLUMNS)} FROM clean"
)

PREPARE_COMPLETE_PEOPLE = f"{PREPARE_PEOPLE} WHERE {render_per_column('@ IS NOT NULL', WIDE_COLUMNS, ' AND ')}"

JOIN_PEOPLE_WIDE = f"""{WITH_JOINED}
SELECT {render_per_column("@", WIDE_COLUMNS)}, has_vehicle, has_accident, has_site FROM joined
"""
