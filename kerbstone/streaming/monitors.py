"""Running counts over deliveries, deduplicated by key.

Previously seen keys are held in Spark's streaming state. That state is unbounded, so it is kept in
RocksDB rather than on the heap, unless the session configures another state store provider.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, datediff, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from kerbstone.functions.dates import accident_date
from kerbstone.functions.labels import parse_label, shift_label
from kerbstone.functions.sql_text import listed
from kerbstone.operators.accidents import sum_counts
from kerbstone.operators.constraints import filter_valid_keys
from kerbstone.runtime import cached
from kerbstone.schema import (
    ACCIDENTS,
    RECEIVED_ON,
    ROW_ORDER,
    SEVERITY,
    USERS,
    TableSpec,
)
from kerbstone.sources.store import Transaction, TableStore
from kerbstone.streaming.inbox import into_store

CLASS_BALANCE_TABLE = "monthly_class_balance"
DAILY_ACCIDENTS_TABLE = "daily_accidents"

LATE_AFTER_DAYS = 60

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_deduplicated_writer(
    df: DataFrame,
    spec: TableSpec,
    columns: Mapping[str, Column],
    store: TableStore,
    name: str,
    update: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that passes ``columns`` of each key's first row to ``update`` exactly once.

    ``dropDuplicates`` would keep an arbitrary row per key within a batch and shuffle all of a key's
    duplicates to one task. An aggregation picks the lowest ``row_seq`` and combines duplicates
    before the shuffle. A key is new if its first ``row_seq`` exceeds the stored high-water mark.
    """
    if df.sparkSession.conf.get(STATE_STORE_PROVIDER_KEY, None) is None:
        df.sparkSession.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    seq_key = f"last row of {name}"

    def update_with_new_keys(txn: Transaction, batch_df: DataFrame) -> None:
        last_seq = txn.notes.get(seq_key)
        with cached(
            batch_df if last_seq is None else batch_df.filter(col(ROW_ORDER) > last_seq)
        ) as new_df:
            update(txn, new_df.drop(ROW_ORDER))
            txn.notes[seq_key] = new_df.agg(
                coalesce(F.max(ROW_ORDER), lit(last_seq))
            ).first()[0]

    by_key = filter_valid_keys(df, spec).withColumns(columns).groupBy(*spec.key)
    earliest_df = by_key.agg(
        expr(f"min(struct({ROW_ORDER}, {listed(columns)})) AS earliest")
    )
    writer = into_store(
        earliest_df.select("earliest.*"), store, name, update_with_new_keys
    )
    return writer.outputMode("update")


def monitor_class_balance(users: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``monthly_class_balance`` with each label's ``n`` and ``share`` per month."""
    columns = {
        "received_month": date_format(RECEIVED_ON, "yyyy-MM"),
        "label": shift_label(parse_label(SEVERITY)),
    }

    def update(txn: Transaction, people: DataFrame) -> None:
        counts = people.filter("label IS NOT NULL").selectExpr("*", "1L AS n")
        totals = _add_to_stored_totals(
            txn, CLASS_BALANCE_TABLE, counts, by=list(columns)
        )
        share = expr("n / sum(n) OVER (PARTITION BY received_month)")
        txn.replace(CLASS_BALANCE_TABLE, totals.withColumn("share", share))

    return build_deduplicated_writer(
        users, USERS, columns, store, CLASS_BALANCE_TABLE, update
    )


def monitor_daily_accidents(reports: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``daily_accidents``. Late reports are counted under their accident date."""
    event_date = accident_date()
    columns = {"accident_date": event_date, "delay": datediff(RECEIVED_ON, event_date)}

    def update(txn: Transaction, accidents: DataFrame) -> None:
        counts = accidents.filter("accident_date IS NOT NULL").selectExpr(
            "accident_date",
            "1L AS n_accidents",
            f"bigint(delay > {LATE_AFTER_DAYS}) AS n_late",
        )
        totals = _add_to_stored_totals(
            txn, DAILY_ACCIDENTS_TABLE, counts, by=["accident_date"]
        )
        txn.replace(DAILY_ACCIDENTS_TABLE, totals)

    return build_deduplicated_writer(
        reports, ACCIDENTS, columns, store, DAILY_ACCIDENTS_TABLE, update
    )


def _add_to_stored_totals(
    txn: Transaction, name: str, counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the totals stored in table ``name`` plus a micro-batch's ``counts``."""
    stored = txn.read_if_present(name)
    combined = (
        counts if stored is None else counts.unionByName(stored.select(*counts.columns))
    )
    return combined.groupBy(*by).agg(
        *sum_counts([column for column in counts.columns if column not in by])
    )
