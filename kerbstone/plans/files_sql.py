"""DuckDB SQL for the CSV file queries. Archived lines are parsed with a regular expression."""

from kerbstone.plans.inputs_sql import (
    CLEAN_CTE,
    DECIMAL_PATTERN,
    JOINED_CTE,
    render_per_column,
    union_per_table,
    kept,
    loaded,
)
from kerbstone.schema import ACCIDENTS, TABLES, WIDE_COLUMNS, TableSpec

_FILE_METADATA_VALUES = ", ".join(
    f"('{t.file_name}', {len(t.columns)}, '{t.header_line}')" for t in TABLES
)


def _parse_ctes(spec: TableSpec) -> str:
    """Build the ``written_<table>`` and ``parsed_<table>`` CTEs.

    The latter strips leading zeros from columns that contain only integers.
    """
    column_exprs = ", ".join(
        f'cells[{index}] AS "{name}"' for index, name in enumerate(spec.columns, 1)
    )
    normalized_exprs = render_per_column(
        r"""if(bool_and(regexp_full_match(@, '-?[0-9]+')) OVER (),
               regexp_replace(@, '^(-?)0+([0-9])', '\1\2'), @) AS @""",
        spec.columns,
    )
    return f"""
    written_{spec.name} AS (
        SELECT row_seq, received_on, {column_exprs}
        FROM records WHERE file_name = '{spec.file_name}' AND fits
    ),
    parsed_{spec.name} AS (SELECT row_seq, received_on, {normalized_exprs} FROM written_{spec.name})"""


def _line_counts_sql(spec: TableSpec) -> str:
    record_count_sql = (
        f"SELECT count(*) FROM records WHERE file_name = '{spec.file_name}'"
    )
    has_null_key = render_per_column("@ IS NULL", spec.required_key, " OR ")
    dedup_count_sql = f"(SELECT count(*) FROM loaded_first_{spec.name})"
    loaded_count_sql = f"(SELECT count(*) FROM loaded_{spec.name})"
    return f"""
    SELECT '{spec.name}' AS table_name, ({record_count_sql}) AS n_read,
           ({record_count_sql} AND NOT fits) AS n_malformed, count(*) FILTER ({has_null_key}) AS n_null_key,
           count(*) FILTER (NOT ({has_null_key})) - {dedup_count_sql} AS n_repeated,
           {dedup_count_sql} - {loaded_count_sql} AS n_orphan, {loaded_count_sql} AS n_loaded
    FROM parsed_{spec.name}"""


def _column_types_sql(spec: TableSpec) -> str:
    template = f"""
    SELECT '{spec.file_name}' AS file_name, '#' AS column_name,
           list_position({list(spec.columns)}, '#') AS column_no,
           count(*) AS n_rows, count(@) AS n_filled,
           CASE WHEN bool_and(coalesce(regexp_full_match(@, ' *[+-]?[0-9]+ *'), false))
                THEN 'integer'
                WHEN bool_or(NOT regexp_full_match(@, {DECIMAL_PATTERN})) THEN 'text'
                ELSE 'float' END AS inferred_type
    FROM written_{spec.name}"""
    return render_per_column(template, spec.columns, " UNION ALL ")


WITH_LINES = f"""
WITH decoded AS (
    SELECT row_seq, received_on, file_name, n_expected, header, coalesce(array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line), '..')], ''), '') AS text
    FROM csv_lines JOIN (VALUES {_FILE_METADATA_VALUES}) files(file_name, n_expected, header) USING (file_name)
)"""

WITH_RECORDS = f"""{WITH_LINES},
fields AS (
    SELECT *, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS fields
    FROM decoded WHERE text NOT IN ('', header)
),
records AS MATERIALIZED (
    SELECT row_seq, received_on, file_name, len(fields) <= n_expected AS fits,
           [if(field IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, field) FOR field IN fields] AS cells
    FROM fields
),
{",".join(map(_parse_ctes, TABLES))}"""

READ_ACCIDENT_CSV = f"""{WITH_RECORDS}
SELECT {render_per_column("@", ACCIDENTS.columns)} FROM parsed_caracteristics
"""

LOAD_CSV_FILES = f"{WITH_RECORDS}, {loaded('loaded', 'parsed_{table}')} {union_per_table(_line_counts_sql)}"

PREPARE_PEOPLE_FROM_FILES = f"""{WITH_RECORDS}, {kept("parsed_{table}")}, {JOINED_CTE}, {CLEAN_CTE}
SELECT {render_per_column("@", WIDE_COLUMNS)} FROM clean
"""

EXPLORE_CSV_FILES = f"{WITH_RECORDS} {union_per_table(_column_types_sql)}"

CHECK_CSV_LINES = f"""{WITH_LINES},
counted AS (
    SELECT *, string_split(text, '"') AS pieces,
           if(text = '', 0, 1 + list_sum(list_transform(
               pieces, lambda piece, i: (i % 2) * (len(string_split(piece, ',')) - 1)
           )))::INT AS n_fields,
           row_seq > min(row_seq) OVER (PARTITION BY file_name) AS is_later
    FROM decoded
)
SELECT row_seq, file_name,
       CASE WHEN text = '' THEN 'empty'
            WHEN text = header AND is_later THEN 'repeated_header'
            WHEN len(pieces) % 2 = 0 THEN 'open_quote'
            WHEN n_fields < n_expected THEN 'too_few_fields'
            WHEN n_fields > n_expected THEN 'too_many_fields' END AS problem,
       n_fields, text AS line_text
FROM counted WHERE problem IS NOT NULL
"""
