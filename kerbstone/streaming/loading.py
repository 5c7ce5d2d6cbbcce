"""Streaming ingestion into the keyed tables. The stored tables are the only state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from kerbstone.jobs.loading import insert_if_absent
from kerbstone.runtime import cached, run_in_dependency_order
from kerbstone.schema import ROW_ORDER, TABLES, TableSpec
from kerbstone.sources.csv_files import parse_lines
from kerbstone.sources.key_ranges import KeyRanges, get_key_ranges
from kerbstone.sources.store import Transaction, TableStore
from kerbstone.streaming.inbox import into_store


def pending_table_name(spec: TableSpec) -> str:
    return f"{spec.name}_waiting"


def load_row_stream(
    df: DataFrame, spec: TableSpec, store: TableStore
) -> DataStreamWriter:
    """Append streamed rows to one table, skipping existing keys and orphan rows."""
    return into_store(
        df,
        store,
        f"load_{spec.name}",
        lambda txn, batch_df: insert_if_absent(txn, spec, batch_df),
    )


def load_line_stream(lines: DataFrame, store: TableStore) -> DataStreamWriter:
    """Incrementally load all five tables from a stream of CSV lines.

    Orphan rows are buffered in ``<table>_waiting`` and retried whenever a micro-batch touches their
    key range. Values are not normalized, because a stream cannot determine whether a column
    contains only integers.
    """

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        affected: dict[TableSpec, KeyRanges] = {}

        def load_table(spec: TableSpec) -> None:
            affected[spec] = _load_table_lines(
                txn, spec, batch_df, affected.get(spec.parent)
            )

        run_in_dependency_order(store.spark, load_table, TABLES)

    return into_store(lines, store, "load_lines", load_batch)


def _load_table_lines(
    txn: Transaction, spec: TableSpec, batch_df: DataFrame, parent_ranges: KeyRanges
) -> KeyRanges:
    """Load one table's lines and return the key ranges that may have received new rows."""
    lines = batch_df.filter(col("file_name") == spec.file_name).select(
        ROW_ORDER, "line"
    )
    with cached(parse_lines(lines, spec)) as new_df:
        ranges = (
            get_key_ranges(new_df) | parent_ranges
            if spec.parent
            else get_key_ranges(new_df)
        )
        pending_df = txn.read_if_present(pending_table_name(spec), ranges)
        candidates_df = new_df if pending_df is None else new_df.unionByName(pending_df)
        orphans = insert_if_absent(txn, spec, candidates_df, ranges)
    txn.replace_ranges(pending_table_name(spec), ranges, orphans)
    return ranges
