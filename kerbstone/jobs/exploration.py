"""Jobs that profile, validate and convert CSV files before loading."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbstone.operators.columns import union_all
from kerbstone.operators.profiling import infer_column_types
from kerbstone.runtime import materialize, run_concurrently
from kerbstone.schema import RECEIVED_ON, TableSpec
from kerbstone.sources.csv_files import (
    FilePaths,
    find_invalid_lines,
    scan_csv,
    number_lines,
    parse_lines,
    read_lines,
    filter_well_formed,
)
from kerbstone.sources.deliveries import table_path


def explore_job(
    spark: SparkSession, paths: FilePaths, by_header: bool = True
) -> DataFrame:
    """Return the accepted row count, populated value count and inferred type per file column."""
    tables = {
        spec: parse_lines(read_lines(spark, path, spec, by_header), spec)
        for spec, path in paths.items()
    }
    return infer_column_types(tables).selectExpr(
        "concat(table_name, '.csv') AS file_name",
        "column_name",
        "int(column_no) AS column_no",
        "n_rows",
        "n_filled",
        "inferred_type",
    )


def check_files_job(spark: SparkSession, paths: FilePaths) -> DataFrame:
    """Return the lines that fail schema validation, with their line number as ``row_seq``."""
    lines = union_all(read_lines(spark, path, spec) for spec, path in paths.items())
    return find_invalid_lines(number_lines(materialize(lines, "lines")))


def convert_job(
    spark: SparkSession, paths: FilePaths, data_dir: str, received_on: date
) -> None:
    """Write the well-formed CSV lines as Parquet to a new data folder for the predefined queries.

    Duplicates and orphan rows are kept. A non-integer accident number raises an error.
    """

    def convert_table(spec: TableSpec) -> None:
        records = filter_well_formed(scan_csv(spark, paths[spec], spec))
        dated = records.withColumn(RECEIVED_ON, lit(received_on))
        typed = dated.select(
            *[col(field.name).cast(field.dataType) for field in spec.raw_schema]
        )
        typed.write.parquet(table_path(data_dir, spec.name))

    run_concurrently(spark, convert_table, paths)
