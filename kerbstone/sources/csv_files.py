"""Read the supplier's CSV files: Latin-1, comma-separated, one record per line.

Files are read as text and parsed with ``from_csv``, because ``spark.read.csv`` hides details that
the load needs to track: line numbers, headers repeated within a file, and extra fields.
"""

import csv
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    decode,
    expr,
    from_csv,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.filesystem import SharedPath
from kerbstone.functions.numbers import is_bare_integer, strip_leading_zeros
from kerbstone.functions.sql_text import quoted
from kerbstone.operators.columns import resolve_columns, transform_columns
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.ranking import compute_block_stats, row_number_across_blocks
from kerbstone.runtime import truncate_lineage, materialize, run_concurrently
from kerbstone.schema import ROW_ORDER, TABLES, Tables, TableSpec

FilePaths = Mapping[TableSpec, str]

ENCODING = "ISO-8859-1"
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # Use a character outside Latin-1. The default, NUL, would be stripped from quoted fields.
    "charToEscapeQuoteEscaping": "\uffff",
}

# Values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

# Corrupt record column: holds the raw text of a line with too many fields, otherwise null.
MALFORMED_LINE = "malformed_line"

# Column holding the source file's header layout. If it is absent, the default layout applies.
LAYOUT = "layout"
LAYOUT_TYPE = "STRUCT<header: STRING, width: INT, fields: ARRAY<INT>>"
MAX_LAYOUTS = 10_000
MAX_BROADCAST_FILES = 100_000

BLOCK_COLUMNS = ["part_path", "block_start"]

# The UTF-8 byte order mark that some editors put before a header, decoded as Latin-1.
BYTE_ORDER_MARK = "\xef\xbb\xbf"


def find_files(
    spark: SparkSession, folder: str, specs: Iterable[TableSpec] = TABLES
) -> FilePaths:
    """Find each table's ``<table>.csv`` in ``folder``, matching file names case-insensitively."""
    root = SharedPath(spark, folder)
    paths_by_name = {name.lower(): str(root / name) for name in root.names()}
    paths = {spec: paths_by_name.get(spec.file_name) for spec in specs}
    missing = [spec.file_name for spec, path in paths.items() if path is None]
    if missing:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")
    return paths


def restore_files(
    archive: DataFrame, output_dir: str, specs: Sequence[TableSpec] = TABLES
) -> FilePaths:
    """Restore the source files from archived lines into a new ``output_dir``.

    Each file is written in parallel as a directory of part files whose names preserve line order.
    """
    lines = archive.where(col("file_name").isin([spec.file_name for spec in specs]))
    # The cast reinterprets the bytes without decoding them, so the part files remain Latin-1.
    sorted_lines = lines.orderBy("file_name", ROW_ORDER).selectExpr(
        "file_name", "CAST(line AS STRING)"
    )
    sorted_lines.write.partitionBy("file_name").text(output_dir, lineSep="\r\n")

    root = SharedPath(archive.sparkSession, output_dir)
    paths = {spec: root / f"file_name={spec.file_name}" for spec in specs}
    for path in paths.values():
        path.make_folder()
    return {spec: str(path) for spec, path in paths.items()}


def read_lines(
    spark: SparkSession, path: str, spec: TableSpec, by_header: bool = True
) -> DataFrame:
    """Read a file or directory tree as binary lines with their source path and position.

    With ``by_header``, each file must start with a header, which maps fields to columns
    regardless of order, case or quoting. Omitted columns are null. A header with an unknown or
    duplicate name, or a missing key column, raises ValueError. Without ``by_header``, fields
    map to the table's columns by position and headers are optional.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        f"'{spec.file_name}' AS file_name",
        "_metadata.file_path AS part_path",
        "_metadata.file_block_start AS block_start",
        r"if(endswith(value, '\r'), substring(binary(value), 1, octet_length(value) - 1),"
        " binary(value)) AS line",
    )
    indexed = lines.withColumn("scan_id", monotonically_increasing_id())
    return (
        indexed.join(_infer_layouts(lines, spec), "part_path", "left")
        if by_header
        else indexed
    )


def _infer_layouts(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Infer the ``layout`` of each ``part_path`` from its first non-empty line."""
    first_blocks = lines.where("block_start = 0 AND octet_length(line) > 0")
    indexed = first_blocks.withColumn("scan_id", monotonically_increasing_id())
    headers = truncate_lineage(
        indexed.groupBy("part_path").agg(expr("min_by(line, scan_id) AS line"))
    )
    distinct_headers = headers.select("line").distinct().take(MAX_LAYOUTS + 1)
    if len(distinct_headers) > MAX_LAYOUTS:
        raise ValueError(
            f"the files of {spec.name} begin in over {MAX_LAYOUTS} different ways"
        )
    records = [
        {"line": bytes(line), LAYOUT: _parse_header(line.decode(ENCODING), spec)}
        for (line,) in distinct_headers
    ]
    schema = to_arrow_schema(StructType.fromDDL(f"line BINARY, {LAYOUT} {LAYOUT_TYPE}"))
    layout_lookup = lines.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, schema)
    )
    layouts = headers.join(broadcast(layout_lookup), "line").drop("line")
    return broadcast_if_small(layouts, MAX_BROADCAST_FILES)


def _parse_header(header: str, spec: TableSpec) -> dict:
    """Return the header text, its field count and each column's field index (-1 if absent)."""
    try:
        [names] = csv.reader(
            [header.removeprefix(BYTE_ORDER_MARK)], skipinitialspace=True
        )
        columns = resolve_columns(map(str.strip, names), spec.columns)
        if duplicates := sorted({name for name in columns if columns.count(name) > 1}):
            raise ValueError(f"repeated columns: {', '.join(duplicates)}")
        if missing := [name for name in spec.key if name not in columns]:
            raise ValueError(f"missing key columns: {', '.join(missing)}")
    except (ValueError, csv.Error) as error:
        raise ValueError(f"a header of {spec.file_name} has {error}") from None
    field_indices = [
        columns.index(name) if name in columns else -1 for name in spec.columns
    ]
    return {"header": header, "width": len(columns), "fields": field_indices}


def number_lines(lines: DataFrame, block_stats: DataFrame | None = None) -> DataFrame:
    """Replace the scan positions from ``read_lines`` with ``row_seq``, the per-file line number.

    Positions are not stable across scans, so ``lines`` must already be materialized.
    """
    # Zero-pad numbers in part file names so that part 100000 sorts after part 99999.
    padded_path = regexp_replace("part_path", "([0-9]+)", "0" * 12 + "$1")
    part_sort_key = regexp_replace(padded_path, "0*([0-9]{12,})", "$1")
    order = [part_sort_key, *BLOCK_COLUMNS]
    numbered = row_number_across_blocks(
        lines,
        BLOCK_COLUMNS,
        "scan_id",
        ROW_ORDER,
        order=order,
        group=["file_name"],
        blocks=block_stats,
    )
    return numbered.drop("block_start", "scan_id")


def line_text() -> Column:
    return decode("line", ENCODING)


def field_count(text: Column) -> Column:
    """Count the CSV fields in a line: unquoted commas plus one, or 0 for an empty line."""
    unquoted = when(text.contains('"'), regexp_replace(text, '"[^"]*"?', "")).otherwise(
        text
    )
    n_commas = octet_length(unquoted) - octet_length(replace(unquoted, lit(",")))
    return when(text == "", 0).otherwise(n_commas + 1)


def _split_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``line`` into the source columns, ``malformed_line`` and an ``is_record`` flag."""
    passthrough = [
        quoted(column) for column in lines.columns if column not in ("line", LAYOUT)
    ]
    text = col("text")
    by_header = LAYOUT in lines.columns
    header = spec.header_line
    width = len(spec.columns)
    if by_header:
        header = col(f"{LAYOUT}.header")
        width = col(f"{LAYOUT}.width")
    flagged = lines.withColumn("text", line_text()).withColumns(
        {
            "is_record": ~text.isin("", spec.header_line, header),
            "fits": field_count(text) <= width,
        }
    )
    fields = from_csv(text, spec.stored_schema.toDDL(), CSV_OPTIONS)
    parsed = flagged.withColumn("cells", when(expr("is_record AND fits"), fields))
    if by_header:
        field_exprs = [
            f"get(row, {LAYOUT}.fields[{i}]) {quoted(c)}"
            for i, c in enumerate(spec.columns)
        ]
        in_file_order = parsed.withColumn("row", expr("array(cells.*)"))
        parsed = in_file_order.withColumn(
            "cells", expr(f"struct({', '.join(field_exprs)})")
        )
    flattened = parsed.selectExpr(
        *passthrough,
        "cells.*",
        f"if(fits, NULL, text) AS {MALFORMED_LINE}",
        "is_record",
    )
    return transform_columns(flattened, spec.columns, _null_if_missing)


def _null_if_missing(cell: Column) -> Column:
    return when(~cell.isin(*NULL_MARKERS), cell)


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``lines`` into well-formed records, preserving the source formatting of values.

    Empty and header lines are skipped, short lines are padded with nulls and lines with extra
    fields are dropped. Columns other than ``line`` and ``layout`` are passed through.
    """
    records = _split_lines(lines, spec).where("is_record").drop("is_record")
    return filter_well_formed(records)


def filter_well_formed(records: DataFrame) -> DataFrame:
    return records.where(f"{MALFORMED_LINE} IS NULL").drop(MALFORMED_LINE)


def scan_csv(
    spark: SparkSession, path: str, spec: TableSpec, by_header: bool = True
) -> DataFrame:
    """Read a CSV file into ``row_seq``, the source columns and ``malformed_line`` for loading.

    Leading zeros are stripped from integer-only columns, so that ``0930`` and ``930`` are the
    same code. Detecting these columns takes a separate pass, so the file is parsed once and
    materialized as scratch Parquet.
    """
    lines = materialize(
        _split_lines(read_lines(spark, path, spec, by_header), spec), "parsed"
    )
    integer_checks = [
        bool_and(is_bare_integer(name)).alias(name) for name in spec.columns
    ]
    block_stats = truncate_lineage(
        compute_block_stats(
            lines, ["file_name", *BLOCK_COLUMNS], "scan_id", *integer_checks
        )
    )
    integer_flags = block_stats.agg(*map(bool_and, spec.columns)).first()
    integer_columns = [
        column for column, flag in zip(spec.columns, integer_flags) if flag
    ]
    records = number_lines(lines, block_stats).where("is_record")
    # Transform key columns separately so that key validation can prune the other columns.
    for group in (spec.key, spec.attributes):
        records = transform_columns(
            records, [c for c in group if c in integer_columns], strip_leading_zeros
        )
    return records.select(ROW_ORDER, *spec.columns, MALFORMED_LINE)


def scan_files(spark: SparkSession, paths: FilePaths, by_header: bool = True) -> Tables:
    """Run ``scan_csv`` on multiple files concurrently."""
    dfs = run_concurrently(
        spark, lambda spec: scan_csv(spark, paths[spec], spec, by_header), paths
    )
    return dict(zip(paths, dfs))


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Validate ``lines`` (``row_seq``, ``file_name``, ``line``) and return failures with reasons."""
    file_name = col("file_name")

    def lookup_by_file_name(values: Iterable) -> Column:
        names = lit([spec.file_name for spec in TABLES])
        return map_from_arrays(names, lit(list(values)))[file_name]

    header = lookup_by_file_name(spec.header_line for spec in TABLES)
    n_expected = lookup_by_file_name(len(spec.columns) for spec in TABLES)
    table_lines = lines.where(file_name.isin([spec.file_name for spec in TABLES]))
    file_key = "file_name"
    if LAYOUT in lines.columns:
        file_key = "part_path"
        header = col(f"{LAYOUT}.header")
        n_expected = col(f"{LAYOUT}.width")
        header_candidates = table_lines.where(line_text() == header)
    else:
        header_candidates = table_lines
    first_lines = header_candidates.groupBy(file_key).agg(
        F.min(ROW_ORDER).alias("first_line")
    )

    text = col("line_text")
    n_fields = col("n_fields")
    n_quotes = octet_length(text) - octet_length(replace(text, lit('"')))
    problem = (
        when(n_fields == 0, "empty")
        .when(
            (text == header) & (col(ROW_ORDER) > col("first_line")), "repeated_header"
        )
        .when(n_quotes % 2 == 1, "open_quote")
        .when(n_fields < n_expected, "too_few_fields")
        .when(n_fields > n_expected, "too_many_fields")
    )
    return (
        table_lines.withColumn("line_text", line_text())
        .withColumn("n_fields", field_count(text))
        .join(broadcast_if_small(first_lines, MAX_BROADCAST_FILES), file_key, "left")
        .select(
            ROW_ORDER, "file_name", problem.alias("problem"), "n_fields", "line_text"
        )
        .where("problem IS NOT NULL")
    )
