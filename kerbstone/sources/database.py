"""Read and write keyed tables in a relational database.

All row data goes through Spark's JDBC source. A direct JDBC connection handles what that source
cannot: declaring key constraints, truncating tables without dropping them and reading metadata.
"""

from __future__ import annotations

import logging
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace

from kerbstone.operators.columns import conform_to_schema, resolve_columns
from kerbstone.operators.joins import lookup_join
from kerbstone.runtime import (
    materialize,
    run_in_dependency_order,
    is_local_mode,
    create_scratch_dir,
)
from kerbstone.schema import TABLES, Tables, TableSpec, group_by_dependency_level

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.kerbstone.jdbc."
MAX_WRITE_ATTEMPTS = 3

# Databases limit the length of indexed text. Longer keys are rejected, never truncated.
KEY_TYPE = "VARCHAR(255)"

# Primary key columns cannot be null, so a null `place` is stored as this sentinel. It is also
# appended after trailing spaces on databases that ignore them when comparing keys. Both encodings
# are reversed on read.
MARK = "¤"

# Foreign key ON DELETE actions, indexed by JDBC DELETE_RULE code.
DELETE_RULES = ("cascade", "restrict", "set null", "no action", "set default")

# A temporary database needs neither a log file nor durable writes.
DERBY_SETTINGS = {
    "derby.stream.error.file": os.devnull,
    "derby.system.durability": "test",
    "derby.locks.waitTimeout": "-1",
    "derby.storage.pageCacheSize": "10000",
}

# The SQLSTATE that Derby raises after a successful database shutdown.
DERBY_SHUTDOWN_SQLSTATE = "08006"


class TableDefinition(NamedTuple):
    """Table metadata from the database. ``columns`` is empty if the table does not exist."""

    columns: list[str]
    key: list[str]
    parent_table: str | None
    parent_columns: list[str]
    on_delete: str | None


@dataclass(frozen=True)
class Database:
    """A caller-supplied JDBC database.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``. ``connections``
    is the number of tasks that read or write a table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def create_tables(
        self, spark: SparkSession, specs: Iterable[TableSpec] = TABLES
    ) -> None:
        """Create any missing tables, with primary keys and cascading foreign keys."""
        with self.connect(spark) as connection:
            for level in group_by_dependency_level(specs):
                for spec in level:
                    if not connection.definition(spec).columns:
                        connection.create(spec)

    def replace_tables(self, spark: SparkSession, tables: Tables) -> None:
        """Truncate the tables (children first), then reload them (parents first).

        Keys, indexes and grants are preserved. Unlike a store commit, this is not atomic: readers
        can see partially loaded tables. Rerun it if interrupted.
        """
        with self.connect(spark) as connection:
            if missing := [
                spec.name for spec in tables if not connection.definition(spec).columns
            ]:
                raise LookupError(
                    f"create these database tables first: {', '.join(missing)}"
                )
            for level in reversed(group_by_dependency_level(tables)):
                for spec in level:
                    connection.empty(spec)
        run_in_dependency_order(
            spark,
            lambda spec: self._fill(conform_to_schema(tables[spec], spec), spec),
            tables,
        )

    def table_scan(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a table's source columns in parallel, one evenly sized key range per connection."""
        with self.connect(spark) as connection:
            table = connection.definition(spec)
            predicates = connection.key_ranges(spec, table, self.connections)
        df = spark.read.jdbc(
            self.url, spec.name, predicates=predicates, properties=self._options
        )
        decoded_keys = {
            name: regexp_replace(
                nullif(name, lit(MARK)), rf"(?<=[ {MARK}]){MARK}\z", ""
            )
            for name in _get_declared_key(table, spec)
        }
        return conform_to_schema(df, spec).withColumns(decoded_keys)

    def connect(self, spark: SparkSession) -> closing[Connection]:
        return closing(Connection(spark, self.url, self.properties))

    @property
    def _options(self) -> dict[str, str]:
        return {"batchsize": "10000", "fetchsize": "10000", **self.properties}

    def _fill(self, df: DataFrame, spec: TableSpec) -> None:
        """Load ``df`` into an empty table, ensuring that each row is stored exactly once.

        Spark retries a task that is lost just after its transaction commits. A table with a
        primary key rejects the duplicates, and only the missing rows are written again. A table
        without one must be truncated and reloaded.
        """
        spark = df.sparkSession
        expected_count = df.count()
        pending_df = df
        last_error = None
        for _ in range(MAX_WRITE_ATTEMPTS):
            try:
                self._write(pending_df, spec)
                last_error = None
            except Py4JJavaError as error:
                log.warning("writing database table %s failed", spec.name)
                last_error = error
            with self.connect(spark) as connection:
                if not last_error and connection.count(spec) == expected_count:
                    return
                if not connection.definition(spec).key:
                    connection.empty(spec)
            existing_keys = self.table_scan(spark, spec).select(*spec.key)
            missing_df = lookup_join(
                df, existing_keys, spec.key, "anti", nullable=spec.nullable_key
            )
            pending_df = materialize(missing_df, "missing-rows")
        raise RuntimeError(
            f"database table {spec.name} did not take {expected_count} rows"
        ) from last_error

    def _write(self, df: DataFrame, spec: TableSpec) -> None:
        """Append ``df``, range-partitioned and sorted by key for index locality."""
        with self.connect(df.sparkSession) as connection:
            key = _get_declared_key(connection.definition(spec), spec)
            suffix_pattern = (
                f"[ {MARK}]" if connection.ignores_trailing_blanks(spec) else MARK
            )
        encoded = {
            name: regexp_replace(name, rf"(?<={suffix_pattern})\z", MARK)
            for name in key
        }
        for name in set(key) & set(spec.nullable_key):
            encoded[name] = coalesce(encoded[name], lit(MARK))
        partitioned_df = df.withColumns(encoded).repartitionByRange(
            self.connections, *spec.key
        )
        writer = partitioned_df.sortWithinPartitions(*spec.key).write
        writer.jdbc(self.url, spec.name, mode="append", properties=self._options)


def _get_declared_key(table: TableDefinition, spec: TableSpec) -> list[str]:
    return [name for name in map(str.lower, table.key) if name in spec.key]


class Connection:
    """A single JDBC connection for statements with small result sets."""

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str]):
        java = spark._jvm.java
        props = java.util.Properties()
        for name, value in properties.items():
            props.setProperty(name, value)
        if "driver" in properties:
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            self._jdbc = (
                loader.loadClass(properties["driver"]).newInstance().connect(url, props)
            )
        else:
            self._jdbc = java.sql.DriverManager.getConnection(url, props)
        self._spark = spark
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)
        is_mysql = url.startswith("jdbc:mysql:")
        self._skip = (
            "LIMIT 1 OFFSET {}" if is_mysql else "OFFSET {} ROWS FETCH NEXT 1 ROW ONLY"
        )

    def close(self) -> None:
        self._jdbc.close()

    def execute(self, sql: str) -> None:
        with closing(self._jdbc.createStatement()) as statement:
            statement.executeUpdate(sql)

    def first(self, sql: str) -> list | None:
        """Return the first row of a query, or None if the result is empty."""
        with closing(self._jdbc.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return (
                list(map(result_set.getObject, column_indexes))
                if result_set.next()
                else None
            )

    def count(self, spec: TableSpec) -> int:
        return int(self.first(f"SELECT COUNT(*) FROM {spec.name}")[0])

    def create(self, spec: TableSpec) -> None:
        jdbc_type = self._dialect.getJDBCType(
            self._spark._jsparkSession.parseDataType('"string"')
        )
        text_type = (
            jdbc_type.get().databaseTypeDefinition()
            if jdbc_type.isDefined()
            else "TEXT"
        )
        clauses = [
            f"{self._listed([name])} {f'{KEY_TYPE} NOT NULL' if name in spec.key else text_type}"
            for name in spec.columns
        ]
        clauses.append(f"PRIMARY KEY ({self._listed(spec.key)})")
        if spec.parent:
            fk = self._listed(spec.link)
            clauses.append(
                f"FOREIGN KEY ({fk}) REFERENCES {spec.parent.name} ({fk}) ON DELETE CASCADE"
            )
        self.execute(f"CREATE TABLE {spec.name} ({', '.join(clauses)})")

    def empty(self, spec: TableSpec) -> None:
        """Truncate a table, falling back to DELETE.

        Most databases cannot truncate a table that is referenced by a foreign key.
        """
        try:
            self.execute(f"TRUNCATE TABLE {spec.name}")
        except Py4JJavaError:
            self.execute(f"DELETE FROM {spec.name}")

    def definition(self, spec: TableSpec) -> TableDefinition:
        meta = self._jdbc.getMetaData()
        name = spec.name.upper() if meta.storesUpperCaseIdentifiers() else spec.name
        table = (self._jdbc.getCatalog(), self._jdbc.getSchema(), name)

        def fetch_fields(result_set, order_by: str, *fields: str) -> list[list[str]]:
            """Return one list of values per field in ``fields``, sorted by ``order_by``."""
            rows = []
            with closing(result_set):
                while result_set.next():
                    rows.append(
                        [
                            result_set.getInt(order_by),
                            *map(result_set.getString, fields),
                        ]
                    )
            return [[row[i] for row in sorted(rows)] for i in range(1, len(fields) + 1)]

        [columns] = fetch_fields(
            meta.getColumns(*table, "%"), "ORDINAL_POSITION", "COLUMN_NAME"
        )
        [key] = fetch_fields(meta.getPrimaryKeys(*table), "KEY_SEQ", "COLUMN_NAME")
        parents, parent_cols, rules = fetch_fields(
            meta.getImportedKeys(*table),
            "KEY_SEQ",
            "PKTABLE_NAME",
            "PKCOLUMN_NAME",
            "DELETE_RULE",
        )
        if not parents:
            return TableDefinition(columns, key, None, [], None)
        return TableDefinition(
            columns, key, parents[0], parent_cols, DELETE_RULES[int(rules[0])]
        )

    def ignores_trailing_blanks(self, spec: TableSpec) -> bool:
        one_row = f"(SELECT COUNT(*) AS n FROM {spec.name} WHERE 1 = 0) one_row"
        return self.first(f"SELECT n FROM {one_row} WHERE 'a' = 'a '") is not None

    def key_ranges(
        self, spec: TableSpec, table: TableDefinition, n_ranges: int
    ) -> list[str]:
        """Return up to ``n_ranges`` key predicates that together match every row exactly once.

        Each bound is queried at an offset from the previous one, so the bounds follow the
        database's collation and take only one pass over its index.
        """
        key = table.key or resolve_columns(spec.required_key, table.columns)
        nullable = not table.key
        columns = [self._comparable(spec, name) for name in key]
        not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        stride = math.ceil(self.count(spec) / n_ranges)
        lower = [not_null]
        upper = []
        while len(lower) < n_ranges and (
            bound := self.first(
                f"SELECT {', '.join(columns)} FROM {spec.name} WHERE {lower[-1]}"
                f" ORDER BY {', '.join(columns)} {self._skip.format(stride)}"
            )
        ):
            lower.append(f"{not_null} AND {self._compare(columns, '>=', bound)}")
            upper.append(self._compare(columns, "<", bound))
        ranges = [
            f"{start} AND {stop}" for start, stop in zip(lower, [*upper, "1 = 1"])
        ]
        return [
            f"{ranges[0]} OR NOT ({not_null})" if nullable else ranges[0],
            *ranges[1:],
        ]

    def _comparable(self, spec: TableSpec, name: str) -> str:
        """Return a sortable column expression. LOBs cannot be sorted, so use a VARCHAR prefix."""
        column = self._listed([name])
        with closing(
            self._jdbc.prepareStatement(f"SELECT {column} FROM {spec.name}")
        ) as query:
            is_lob = "LOB" in query.getMetaData().getColumnTypeName(1)
        return f"CAST({column} AS {KEY_TYPE})" if is_lob else column

    def _compare(self, columns: Sequence[str], op: str, bound: Sequence[str]) -> str:
        """Build an index-friendly lexicographic comparison of ``columns`` with ``bound``."""
        column = columns[0]
        value = self._dialect.compileValue(bound[0])
        if len(columns) == 1:
            return f"{column} {op} {value}"
        rest = self._compare(columns[1:], op, bound[1:])
        return f"{column} {op[0]}= {value} AND ({column} {op[0]} {value} OR {rest})"

    def _listed(self, columns: Iterable[str]) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, columns))


def get_configured_database(spark: SparkSession) -> Database | None:
    """The database named by ``spark.kerbstone.jdbc.url``, if that is set.

    All other settings under ``spark.kerbstone.jdbc.`` become its properties.
    """
    properties = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    url = properties.pop("url", None)
    connections = int(properties.pop("connections", Database.connections))
    return Database(url, properties, connections) if url else None


def require_database(spark: SparkSession) -> Database:
    database = get_configured_database(spark)
    if database is None:
        raise ValueError(f"name the database in the Spark setting {SETTINGS_PREFIX}url")
    return database


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary Derby database embedded in the driver JVM, for experiments and tests.

    It opens no port, so executors in other processes cannot connect to it. Data is stored in the
    scratch directory if that is on the local file system, and in memory otherwise.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "on a cluster, supply a database that all executors can reach"
        )
    java = spark._jvm.java
    for name, value in DERBY_SETTINGS.items():
        java.lang.System.getProperties().putIfAbsent(name, value)
    db_dir = urlparse(create_scratch_dir(spark, "database"))
    url = f"jdbc:derby:{'' if db_dir.scheme in ('', 'file') else 'memory:'}{db_dir.path}/tables"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url, connections=4)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != DERBY_SHUTDOWN_SQLSTATE:
                raise
