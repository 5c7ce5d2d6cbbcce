"""Jobs that load input batches into the keyed tables and maintain those tables.

Each job commits once, at the end. Readers therefore never see duplicate keys, orphan rows or a
partially loaded table, and a failed job leaves the tables unchanged. Append, merge and delete
read and rewrite only the accident number ranges present in their batch.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kerbstone.jobs.preparation import PEOPLE, people_follow_tables
from kerbstone.operators.columns import conform_to_schema, union_all
from kerbstone.operators.constraints import (
    find_new_rows,
    check_foreign_key,
    check_primary_key,
    flag_has_parent,
    mark_deleted,
    validate_row_keys,
    semi_join,
    upsert_rows,
    filter_valid_keys,
)
from kerbstone.operators.dedup import dedup_by_key
from kerbstone.operators.joins import find_hot_keys
from kerbstone.operators.profiling import union_per_table
from kerbstone.runtime import run_concurrently, run_in_dependency_order
from kerbstone.schema import (
    PEOPLE_TABLES,
    PERSON_KEY,
    REMOVALS,
    ROW_ORDER,
    TABLES,
    USERS,
    Tables,
    TableSpec,
    get_descendants,
)
from kerbstone.sources.csv_files import MALFORMED_LINE, FilePaths, scan_files
from kerbstone.sources.key_ranges import (
    ACCIDENT_NUMBER,
    KEY_RANGE,
    KeyRanges,
    get_key_ranges,
)
from kerbstone.sources.store import Transaction, Snapshot, TableFiles, TableStore

# Reasons for quarantining a row, in order of precedence.
REJECTION_REASONS = ("malformed", "null_key", "repeated", "orphan")


@dataclass(frozen=True)
class LoadResult:
    """Result of a load. ``counts`` has one row per table, where ``n_read`` is the sum of
    ``n_malformed``, ``n_null_key``, ``n_repeated``, ``n_orphan`` and ``n_loaded``. If the load
    was aborted (``refused``), the counts show what it would have done."""

    counts: DataFrame
    refused: bool


def quarantine_name(spec: TableSpec) -> str:
    return f"{spec.name}_rejected"


def reset_tables(store: TableStore, specs: Iterable[TableSpec] = TABLES) -> None:
    """Drop the tables and their dependents if they exist, and recreate them empty."""
    txn = store.draft()
    _truncate_cascade(txn, specs)
    txn.publish()


def load_job(
    store: TableStore,
    batch: Tables,
    *,
    allowed: Mapping[TableSpec, Sequence[str]] | None = None,
    strict: bool = False,
    origin: str | None = None,
) -> LoadResult:
    """Overwrite the tables in ``batch``, parents first, and truncate their other dependents.

    Each row is validated against its table's primary and foreign key before anything is replaced.
    Invalid rows are quarantined in ``<table>_rejected`` with their ``reason``.

    ``allowed`` limits a table to the listed columns and leaves the rest null. A ``strict`` load
    is aborted entirely if a site or vehicle has no parent accident; orphan people never abort it.
    """
    conformed = {
        spec: conform_to_schema(
            df, spec, (allowed or {}).get(spec), carry=_ingestion_columns(df)
        )
        for spec, df in batch.items()
    }
    txn = store.draft()
    _truncate_cascade(txn, conformed)
    run_in_dependency_order(
        store.spark,
        lambda spec: _reload_table(txn, spec, conformed[spec], origin),
        conformed,
    )

    counts = _count_load_outcomes(txn, conformed)
    strict_violations = counts.filter(f"n_orphan > 0 AND table_name != '{USERS.name}'")
    aborted = strict and not strict_violations.isEmpty()
    if not aborted:
        txn.publish()
    return LoadResult(counts, aborted)


def load_files_job(
    store: TableStore, paths: FilePaths, by_header: bool = True, **options
) -> LoadResult:
    """Run ``load_job`` on CSV files. A quarantined row's ``row_seq`` is its source line number.

    A file with an invalid header is rejected before anything is replaced; see ``read_lines``.
    """
    return load_job(store, scan_files(store.spark, paths, by_header), **options)


def append_job(store: TableStore, batch: Tables) -> None:
    """Insert rows with new keys, parents first. Existing rows are kept, so this is idempotent."""
    txn = store.draft()
    run_in_dependency_order(
        store.spark, lambda spec: insert_if_absent(txn, spec, batch[spec]), batch
    )
    txn.publish()


def insert_if_absent(
    txn: Transaction, spec: TableSpec, batch: DataFrame, ranges: KeyRanges = None
) -> TableFiles:
    """Append the batch's first row for each new key, provided its parent row exists.

    Pass ``ranges``, if known, to avoid an extra scan of the batch. Returns the rows rejected only
    for a missing parent, with their ``row_seq``.
    """
    df = conform_to_schema(batch, spec, carry=[ROW_ORDER])
    ranges = get_key_ranges(df) if ranges is None else ranges
    new_rows = find_new_rows(df, txn.read_if_present(spec.name, ranges), spec)
    flagged = _flag_existing_parents(txn, spec, new_rows, df, ranges)
    partition_expr = expr("if(has_parent, 'loaded', 'orphan')")
    partitions = txn.write_parts(spec.name, flagged, partition_expr, ranges)
    txn.append(spec.name, partitions["loaded"].select(spec.columns))
    return partitions["orphan"].select(df.columns)


def merge_job(store: TableStore, spec: TableSpec, batch: DataFrame) -> DataFrame:
    """Upsert the batch's latest row for each key into the table.

    Rows with a null key or a missing parent are ignored. Returns the merged table with each
    row's ``outcome``.
    """
    txn = store.draft()
    df = filter_valid_keys(conform_to_schema(batch, spec, carry=[ROW_ORDER]), spec)
    latest = dedup_by_key(df, spec.key, latest=True)
    ranges = get_key_ranges(df)
    updates = _flag_existing_parents(txn, spec, latest, df, ranges).filter("has_parent")
    upserted = upsert_rows(txn.read(spec.name, ranges), updates, spec)
    untouched = txn.read_files(txn.tables[spec.name].split(ranges)[1])
    merged_files = txn.write_by_range(spec.name, upserted, ranges)
    txn.replace_ranges(spec.name, ranges, merged_files.select(spec.columns))
    txn.publish()
    return txn.read_files(merged_files).union(
        untouched.withColumn("outcome", lit("untouched"))
    )


def delete_job(store: TableStore, removals: DataFrame) -> DataFrame:
    """Delete accidents and vehicles, cascading to all dependent rows.

    Matching rows are also deleted from the quarantine tables, the predictions and any other table
    with accident numbers. ``people`` is dropped if ``current_people`` can rebuild it. Afterwards,
    deleted data remains only in the folders listed by ``unused_folders``.

    Returns the ``table_name``, key and ``cause`` of each row deleted from a keyed table.
    """
    txn = store.draft()
    delete_keys = conform_to_schema(removals, REMOVALS)
    ranges = get_key_ranges(delete_keys)
    keyed_tables = txn.read_all(PEOPLE_TABLES, ranges)
    if people_follow_tables(txn):
        txn.drop(PEOPLE)

    def delete_from(name: str) -> DataFrame:
        existing = txn.read(name, ranges)
        flagged = mark_deleted(existing, delete_keys)
        partition_expr = expr("if(_cause IS NULL, 'kept', 'deleted')")
        partitions = txn.write_parts(name, flagged, partition_expr, ranges)
        txn.replace_ranges(name, ranges, partitions["kept"].select(existing.columns))
        return txn.read_files(partitions["deleted"])

    names = [
        name
        for name, files in txn.tables.items()
        if ACCIDENT_NUMBER in files.schema.names
    ]
    deleted = dict(zip(names, run_concurrently(store.spark, delete_from, names)))
    txn.publish()
    report = union_per_table(
        keyed_tables, lambda _, spec: deleted[spec.name].select(*spec.key, "_cause")
    )
    return report.selectExpr("table_name", *PERSON_KEY, "_cause AS cause")


def compact_job(store: TableStore) -> None:
    """Compact the key ranges and tables that appends have fragmented across multiple folders."""
    txn = store.draft()
    compact_folders(txn, list(txn.tables), max_folders=1)
    txn.publish()


def compact_folders(
    txn: Transaction, table_names: Sequence[str], max_folders: int
) -> None:
    """Compact each key range or unpartitioned table with more than ``max_folders`` folders."""

    def compact_table(name: str) -> None:
        path_parts = [
            folder.rpartition(f"/{KEY_RANGE}=") for folder in txn.tables[name].folders
        ]
        if all(partitioned for _, partitioned, _ in path_parts):
            folder_counts = Counter(int(range_id) for *_, range_id in path_parts)
            if ranges := frozenset(
                range_id for range_id, n in folder_counts.items() if n > max_folders
            ):
                compacted_files = txn.write_by_range(name, txn.read(name, ranges))
                txn.replace_ranges(name, ranges, compacted_files)
        elif len(path_parts) > max_folders:
            txn.replace(
                name, txn.write_by_range(name, txn.read(name).hint("rebalance"))
            )

    run_concurrently(txn.spark, compact_table, table_names)


def verify_keys(tables: Tables) -> DataFrame:
    """Return ``n_bad_keys`` and ``n_orphans`` per table. Both are zero for loaded tables."""

    def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
        violations = [check_primary_key(df, spec).selectExpr("false AS is_orphan")]
        if spec.parent:
            orphans = check_foreign_key(df, tables[spec.parent], spec)
            violations.append(orphans.selectExpr("true AS is_orphan"))
        return union_all(violations).selectExpr(
            "count_if(NOT is_orphan) AS n_bad_keys", "count_if(is_orphan) AS n_orphans"
        )

    return union_per_table(tables, count_violations)


def _ingestion_columns(df: DataFrame) -> list[str]:
    return [ROW_ORDER, MALFORMED_LINE] if MALFORMED_LINE in df.columns else [ROW_ORDER]


def _truncate_cascade(txn: Transaction, specs: Iterable[TableSpec]) -> None:
    for spec in specs:
        for table in (spec, *get_descendants(spec)):
            txn.clear(table.name, table.stored_schema)
            txn.drop(quarantine_name(table))


def _reload_table(
    txn: Transaction, spec: TableSpec, df: DataFrame, origin: str | None
) -> None:
    """Write a table and its quarantine table in a single pass."""
    parent = txn.read(spec.parent.name) if spec.parent else None
    validated = validate_row_keys(df, spec, parent)
    # Malformed lines have no parsed fields, so key validation reports them as null keys.
    if MALFORMED_LINE in df.columns:
        reason = f"if({MALFORMED_LINE} IS NULL, reason, 'malformed')"
        validated = validated.withColumn("reason", expr(reason))
    partition_expr = expr("if(reason IS NULL, 'loaded', 'rejected')")
    # Computing key ranges for CSV input would parse it again, which costs more than it saves.
    ranges = None if MALFORMED_LINE in df.columns else get_key_ranges(df)
    partitions = txn.write_parts(spec.name, validated, partition_expr, ranges)
    txn.replace(spec.name, partitions["loaded"].select(spec.columns), origin)
    txn.replace(quarantine_name(spec), partitions["rejected"])


def _flag_existing_parents(
    snapshot: Snapshot,
    spec: TableSpec,
    deduped: DataFrame,
    batch: DataFrame,
    ranges: KeyRanges,
) -> DataFrame:
    """Add ``has_parent`` to ``deduped``, the deduplicated rows of ``batch``."""
    if not spec.parent:
        return flag_has_parent(deduped, None, spec, hot={})
    parents = semi_join(snapshot.read(spec.parent.name, ranges), batch, spec.parent)
    return flag_has_parent(deduped, parents, spec, find_hot_keys(batch, spec.link))


def _count_load_outcomes(snapshot: Snapshot, specs: Iterable[TableSpec]) -> DataFrame:
    """Count rows by outcome from the written files, so the report reflects what was stored."""
    reason_counts = [
        f"count_if(reason = '{reason}') AS n_{reason}" for reason in REJECTION_REASONS
    ]

    def count_rows(loaded: DataFrame, spec: TableSpec) -> DataFrame:
        rejected = snapshot.read(quarantine_name(spec)).select("reason")
        return union_all([loaded.select(), rejected]).selectExpr(
            "count(*) AS n_read", *reason_counts, "count_if(reason IS NULL) AS n_loaded"
        )

    return union_per_table(snapshot.read_all(specs), count_rows)
