"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet directory deletes the old data before the new data is durable. Jobs therefore
write to new directories and then commit a small JSON manifest listing each table's directories.
A job that fails before the commit has no visible effect and can safely be rerun::

    txn = store.draft()
    txn.replace("vehicles", vehicles)
    txn.append("users", new_users)
    txn.publish()

Keyed tables are partitioned by accident number range, with one directory per range, so a job can
read or overwrite some partitions without touching the others.

The store never deletes data; ``TableStore.unused_folders`` lists what is safe to remove. Only one
writer at a time is supported.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbstone.filesystem import SharedPath
from kerbstone.runtime import create_scratch_dir
from kerbstone.schema import PERSON_KEY, TABLES, TableSpec
from kerbstone.sources.key_ranges import (
    ACCIDENT_NUMBER,
    KEY_RANGE,
    KeyRanges,
    key_range,
)

VERSIONS_DIR = "_versions"
PART = "part"
RUN_DIR_PATTERN = re.compile(r"v\d+-[0-9a-f]{32}")

# Each task writes one file per key range it holds. Above this many ranges, rebalance first.
MAX_RANGES_PER_TASK = 32


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this transaction began."""


@dataclass(frozen=True)
class TableFiles:
    """Parquet directories, relative to the store root, and the schema to read them with.

    ``origin`` is lineage metadata: the inputs a job built them from. Any later change clears it.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    origin: str | None = None

    @classmethod
    def from_json(cls, record: dict) -> TableFiles:
        schema = StructType.fromJson(record["schema"])
        return cls(schema, tuple(record["folders"]), record["origin"])

    def to_json(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "origin": self.origin,
        }

    def select(self, columns: Sequence[str]) -> TableFiles:
        return TableFiles(
            StructType([self.schema[column] for column in columns]), self.folders
        )

    def split(self, ranges: KeyRanges) -> tuple[TableFiles, TableFiles]:
        """Split the directories into those that may contain rows in ``ranges`` and the rest."""
        matched, pruned = [], []
        for folder in self.folders:
            _, separator, range_id = folder.rpartition(f"/{KEY_RANGE}=")
            may_match = ranges is None or not separator or int(range_id) in ranges
            (matched if may_match else pruned).append(folder)
        return TableFiles(self.schema, tuple(matched)), TableFiles(
            self.schema, tuple(pruned)
        )


class Snapshot:
    """A point-in-time view of the tables and their job metadata (``notes``)."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: dict, notes: dict
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.version = version
        self.tables: dict[str, TableFiles] = dict(tables)
        self.notes = dict(notes)

    def read(self, name: str, ranges: KeyRanges = None) -> DataFrame:
        """Read a table, pruning partitions outside ``ranges``.

        The result may still include rows from other ranges. Later changes do not affect it.
        """
        if name not in self.tables:
            raise LookupError(f"no table {name!r} in {self.root}")
        return self.read_files(self.tables[name].split(ranges)[0])

    def read_if_present(self, name: str, ranges: KeyRanges = None) -> DataFrame | None:
        return self.read(name, ranges) if name in self.tables else None

    def read_all(
        self, specs: Iterable[TableSpec] = TABLES, ranges: KeyRanges = None
    ) -> dict[TableSpec, DataFrame]:
        return {spec: self.read(spec.name, ranges) for spec in specs}

    def create_views(self) -> None:
        """Register each table's current data as a temporary view with the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def origin_of(self, name: str) -> str | None:
        return self.tables[name].origin if name in self.tables else None

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a hash that changes whenever any of the named tables changes."""
        folders = [self.tables[name].folders for name in names]
        return hashlib.sha256(json.dumps(folders).encode()).hexdigest()

    def version_file(self, version: int) -> SharedPath:
        return self.root / VERSIONS_DIR / f"{version:012d}.json"

    def partitions_of(self, folder: str) -> list[str]:
        return [
            f"{folder}/{entry}"
            for entry in (self.root / folder).names()
            if "=" in entry
        ]

    def read_files(self, files: TableFiles) -> DataFrame:
        if not files.folders:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in files.schema
            ]
            return self.spark.range(0).select(*nulls)
        paths = [str(self.root / folder) for folder in files.folders]
        return self.spark.read.schema(files.schema).parquet(*paths)


class TableStore(Snapshot):
    """The committed tables under ``root``, as of opening the store or its last transaction."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, version=0, tables={}, notes={})
        manifests = [
            name
            for name in (self.root / VERSIONS_DIR).names()
            if name.endswith(".json")
        ]
        if manifests:
            self._open(int(manifests[-1].removesuffix(".json")))

    def refresh(self) -> None:
        """Advance to the latest version committed by any writer."""
        while self.version_file(self.version + 1).exists():
            self._open(self.version + 1)

    def draft(self) -> Transaction:
        """Begin a transaction from the latest version."""
        self.refresh()
        return Transaction(self)

    def save(self, name: str, df: DataFrame, origin: str | None = None) -> DataFrame:
        """Overwrite one table, commit, and return the table read back from the store."""
        txn = self.draft()
        txn.replace(name, df, origin)
        txn.publish()
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed jobs. Do not call during a write."""
        referenced = {
            folder for table in self.tables.values() for folder in table.folders
        }
        ancestors = {
            folder.rsplit("/", levels)[0] for folder in referenced for levels in (1, 2)
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            if folder in ancestors:
                for partition in self.partitions_of(folder):
                    yield from find_unreferenced(partition)
            elif folder not in referenced:
                yield str(self.root / folder)

        return [
            folder
            for name in self.root.names()
            for run_dir in (self.root / name).names()
            if not name.startswith("_") and RUN_DIR_PATTERN.fullmatch(run_dir)
            for folder in find_unreferenced(f"{name}/{run_dir}")
        ]

    def _open(self, version: int) -> None:
        manifest = json.loads(self.version_file(version).read_text())
        self.version, self.notes = version, manifest["notes"]
        self.tables = {
            name: TableFiles.from_json(files)
            for name, files in manifest["tables"].items()
        }


class Transaction(Snapshot):
    """Staged changes, visible only within this transaction until ``publish`` commits them."""

    def __init__(self, store: TableStore):
        super().__init__(
            store.spark, str(store.root), store.version, store.tables, store.notes
        )
        self._store = store

    def new_folder(self, name: str) -> str:
        """Return a root-relative directory path that is unique across all write attempts."""
        return f"{name}/v{self.version + 1}-{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame) -> TableFiles:
        """Stage ``df`` in a new directory for table ``name`` without adding it to the table."""
        folder = self.new_folder(name)
        df.write.parquet(str(self.root / folder))
        return TableFiles(df.schema, (folder,))

    def write_parts(
        self, name: str, df: DataFrame, part: Column, ranges: KeyRanges = None
    ) -> Mapping[str, TableFiles]:
        """Stage ``df`` like ``write``, partitioned by ``part`` in a single pass.

        Data with an accident number column is also partitioned by key range and sorted by key.
        Rebalancing splits a large range or a skewed accident across several files. The shuffle is
        skipped when the data is known to span only a few ``ranges``.
        """
        folder = self.new_folder(name)
        by_range = ACCIDENT_NUMBER in df.columns
        partition_cols = (
            {PART: part, KEY_RANGE: key_range()} if by_range else {PART: part}
        )
        output_df = df.withColumns(partition_cols)
        if by_range:
            sort_key = [column for column in PERSON_KEY if column in df.columns]
            if ranges is None or len(ranges) > MAX_RANGES_PER_TASK:
                output_df = output_df.hint("rebalance", KEY_RANGE)
            output_df = output_df.sortWithinPartitions(*partition_cols, *sort_key)
        output_df.write.partitionBy(*partition_cols).parquet(str(self.root / folder))

        files_by_part = defaultdict(lambda: TableFiles(df.schema))
        for part_dir in self.partitions_of(folder):
            folders = self.partitions_of(part_dir) if by_range else [part_dir]
            files_by_part[part_dir.rpartition("=")[2]] = TableFiles(
                df.schema, tuple(folders)
            )
        return files_by_part

    def write_by_range(
        self, name: str, df: DataFrame, ranges: KeyRanges = None
    ) -> TableFiles:
        """Stage ``df`` by key range, using ``write_parts`` with a single part."""
        return self.write_parts(name, df, lit("all"), ranges)["all"]

    def replace(
        self, name: str, data: DataFrame | TableFiles, origin: str | None = None
    ) -> None:
        files = self.write(name, data) if isinstance(data, DataFrame) else data
        self.tables[name] = TableFiles(files.schema, files.folders, origin)

    def replace_ranges(self, name: str, ranges: KeyRanges, files: TableFiles) -> None:
        """Overwrite the partitions ``read(name, ranges)`` scans, creating the table if needed."""
        if name in self.tables:
            self.tables[name] = self.tables[name].split(ranges)[1]
        self.append(name, files)

    def append(
        self, name: str, data: DataFrame | TableFiles, origin: str | None = None
    ) -> None:
        """Append ``data`` to a table, creating the table if needed."""
        table = self.tables.get(name, TableFiles(data.schema))
        if data.schema.simpleString() != table.schema.simpleString():
            raise ValueError(f"rows for {name!r} must be {table.schema.simpleString()}")
        new_files = self.write(name, data) if isinstance(data, DataFrame) else data
        self.tables[name] = TableFiles(
            table.schema, table.folders + new_files.folders, origin
        )

    def clear(self, name: str, schema: StructType) -> None:
        """Create or replace ``name`` as an empty table."""
        self.tables[name] = TableFiles(schema)

    def drop(self, name: str) -> None:
        """Remove a table from the manifest, if it exists."""
        self.tables.pop(name, None)

    def publish(self) -> None:
        """Commit all staged changes atomically."""
        version = self.version + 1
        tables = {name: table.to_json() for name, table in self.tables.items()}
        manifest = json.dumps({"notes": self.notes, "tables": tables})
        try:
            self.version_file(version).create_text(manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has changed; run the job again"
            ) from error
        self.version = self._store.version = version
        self._store.tables, self._store.notes = dict(self.tables), dict(self.notes)


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Open the store at ``root``, defaulting to an empty one scoped to the Spark application."""
    return TableStore(spark, root or create_scratch_dir(spark, "store"))
