"""DuckDB SQL for the label and feature queries."""

from kerbstone.plans.inputs_sql import (
    DECIMAL_PATTERN,
    BEFORE_CUTOVER,
    WITH_CLEAN,
    WITH_LABELLED,
    categories,
    render_per_column,
)
from kerbstone.schema import FEATURES, WIDE_COLUMNS

_NUMERIC_CAST_TEMPLATE = f"""
CASE WHEN regexp_full_match(@, {DECIMAL_PATTERN}) AND abs(try_cast(@ AS DOUBLE)) < 1e15
THEN trunc(try_cast(@ AS DOUBLE))::BIGINT ELSE 0 END"""

CLASS_BALANCE = f"""{WITH_LABELLED}
SELECT label, count(*) AS n, count(*) / (SELECT count(*) FROM labelled) AS share,
       (SELECT count(*) / count(DISTINCT label) FROM labelled) / count(*) AS weight,
       row_number() OVER (ORDER BY count(*) DESC, label)::INT AS size_rank
FROM labelled GROUP BY label
"""

BALANCED_WEIGHTS = f"""{WITH_LABELLED}
SELECT num_acc, num_veh, place, label,
       count(*) OVER ()
       / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM labelled WHERE {BEFORE_CUTOVER}
"""

CATEGORY_DICTIONARY = f"""{WITH_CLEAN}
SELECT feature, category, rank() OVER (PARTITION BY feature ORDER BY category) - 1 AS code,
       count(*) AS n_people
FROM {categories("clean")} GROUP BY feature, category
"""

ENCODE_FEATURES = f"""{WITH_LABELLED}
SELECT num_acc, num_veh, place, label,
       {render_per_column("dense_rank() OVER (ORDER BY coalesce(p.@, 'NaN')) - 1 AS @", FEATURES)}
FROM labelled p
"""

ENCODE_NEW_ARRIVALS = f"""{WITH_CLEAN},
cells AS {categories("clean")},
known AS (
    SELECT feature, category, rank() OVER (PARTITION BY feature ORDER BY category) - 1 AS code
    FROM cells WHERE {BEFORE_CUTOVER} GROUP BY feature, category
),
sizes AS (SELECT feature, count(*) AS size FROM known GROUP BY feature)
SELECT num_acc, num_veh, place,
       {render_per_column("max(coalesce(code, size, 0)) FILTER (feature = '#') AS @", FEATURES)},
       count(*) FILTER (code IS NULL)::INT AS n_unseen
FROM cells LEFT JOIN known USING (feature, category) LEFT JOIN sizes USING (feature)
WHERE NOT {BEFORE_CUTOVER} GROUP BY num_acc, num_veh, place
"""

COERCE_FEATURES = f"""{WITH_CLEAN}
SELECT num_acc, num_veh, place, {render_per_column(f"{_NUMERIC_CAST_TEMPLATE} AS @", FEATURES)} FROM clean
"""

ENCODING_MISMATCH = f"""
SELECT feature, count(*) AS n_values, count(*) FILTER (differs) AS n_values_differing,
       coalesce(sum(n_people) FILTER (differs), 0)::BIGINT AS n_people_differing
FROM (SELECT *, code <> {render_per_column(_NUMERIC_CAST_TEMPLATE, ["category"])} AS differs FROM ({CATEGORY_DICTIONARY}))
GROUP BY feature
"""

SORTED_NUMERIC_FEATURES = f"""{WITH_CLEAN}
SELECT feature, list_sort(list(category::BIGINT)) AS sorted_values
FROM {categories("clean", ["an_nais", "hrmn", "nbv", "pr1"])}
WHERE regexp_full_match(category, '[0-9]{{1,9}}') GROUP BY feature
"""

SEVERITY_BY_FEATURE = f"""{WITH_LABELLED},
overall AS (
    SELECT label, count(*) / sum(count(*)) OVER () AS label_share FROM labelled GROUP BY label
),
shares AS (
    SELECT feature, category, label, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY feature, category) AS share
    FROM {categories("labelled")} GROUP BY feature, category, label
)
SELECT shares.*, share / label_share AS lift FROM shares JOIN overall USING (label)
"""

_CANDIDATE_FEATURES = [
    column for column in WIDE_COLUMNS if column not in ("num_acc", "num_veh", "grav")
]

FEATURE_ASSOCIATION = f"""{WITH_LABELLED},
observed AS (
    SELECT feature, category, label, count(*) AS n FROM {categories("labelled", _CANDIDATE_FEATURES)}
    GROUP BY ALL
),
by_category AS (SELECT feature, category, sum(n) AS n_category FROM observed GROUP BY ALL),
by_label AS (SELECT feature, label, sum(n) AS n_label FROM observed GROUP BY ALL),
pairs AS (
    SELECT feature, category, label, coalesce(n, 0) AS n,
           n_category * n_label / (SELECT count(*) FROM labelled) AS expected
    FROM by_category JOIN by_label USING (feature)
    LEFT JOIN observed USING (feature, category, label)
),
totals AS (
    SELECT feature, count(DISTINCT category) AS n_categories, sum(n) AS n_people,
           least(count(DISTINCT category), count(DISTINCT label)) - 1 AS freedom,
           sum((n - expected) ^ 2 / expected) AS total
    FROM pairs GROUP BY feature
)
SELECT feature AS column_name, feature IN ({render_per_column("'#'", FEATURES)}) AS is_feature, n_categories,
       if(freedom = 0, 0, total) AS chi_square,
       if(freedom = 0, 0, sqrt(total / (n_people * freedom))) AS cramers_v
FROM totals
"""

FEATURE_DRIFT = f"""{WITH_CLEAN},
counts AS (
    SELECT feature, count(*) FILTER ({BEFORE_CUTOVER}) AS n_old, count(*) FILTER (NOT {BEFORE_CUTOVER}) AS n_new
    FROM {categories("clean")} GROUP BY feature, category
),
totals AS (
    SELECT feature, sum(n_old) AS all_old, sum(n_new) AS all_new FROM counts GROUP BY feature
)
SELECT feature, sum(abs(n_old / all_old - n_new / all_new)) / 2 AS distance,
       count(*) FILTER (n_old = 0) AS n_unseen_categories,
       coalesce(sum(n_new) FILTER (n_old = 0), 0)::BIGINT AS n_unseen_people
FROM counts JOIN totals USING (feature) WHERE all_old > 0 AND all_new > 0 GROUP BY feature
"""
