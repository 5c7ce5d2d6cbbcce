"""Road-accident reports from raw files to severity predictions.

Every command prints one JSON object. A failure gives {"status": "failed", "detail": ...} and
exit code 1.
"""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbstone.jobs import loading
from kerbstone.jobs.end_to_end import end_to_end_job
from kerbstone.jobs.exploration import check_files_job, convert_job, explore_job
from kerbstone.jobs.preparation import (
    current_people,
    prepare_from_database,
    prepare_from_store,
)
from kerbstone.jobs.scoring import predict_job, prediction_reply
from kerbstone.jobs.training import calibrate_job, train_job
from kerbstone.models.boosting import BoostingSettings
from kerbstone.operators.columns import resolve_columns
from kerbstone.operators.encoding import ENCODINGS
from kerbstone.operators.profiling import row_counts
from kerbstone.plans import (
    audits,
    exploration,
    features,
    files,
    loads,
    people,
    reports,
    scoring,
    training,
)
from kerbstone.runtime import build_session
from kerbstone.schema import (
    ACCIDENTS,
    FEATURES,
    PEOPLE_TABLES,
    REMOVALS,
    TABLES,
    USERS,
    Tables,
    TableSpec,
)
from kerbstone.sources.csv_files import find_files, scan_files
from kerbstone.sources.database import require_database
from kerbstone.sources.deliveries import (
    LINE_ARCHIVE,
    LINE_ARCHIVE_SCHEMA,
    read_delivery,
    read_deliveries,
)
from kerbstone.sources.records import as_records
from kerbstone.sources.store import TableStore
from kerbstone.streaming import replays
from kerbstone.streaming.inbox import catch_up, read_inbox
from kerbstone.streaming.loading import load_line_stream, load_row_stream
from kerbstone.streaming.monitors import monitor_class_balance, monitor_daily_accidents
from kerbstone.streaming.people import prepare_streams, score_stream

log = logging.getLogger(__name__)

SPECS = {spec.name: spec for spec in TABLES}
STREAMS = (
    "load-lines",
    "load-people",
    "prepare",
    "score",
    "class-balance",
    "daily-accidents",
)
QUERY_MODULES = (
    files,
    loads,
    people,
    audits,
    exploration,
    features,
    training,
    scoring,
    reports,
    replays,
)


def reset(spark: SparkSession, args: Namespace) -> dict:
    """Drop the keyed tables if present and create them empty."""
    loading.reset_tables(TableStore(spark, args.store))
    return {"status": "reset completed"}


def load(spark: SparkSession, args: Namespace) -> dict:
    """Replace keyed tables by a delivery, and empty the other tables that depend on them."""
    allowed = {SPECS[table]: columns.split(",") for table, columns in args.allow}
    store = TableStore(spark, args.store)
    result = loading.load_job(
        store, _read_input_tables(spark, args), allowed=allowed, strict=args.strict
    )
    status = "load refused" if result.refused else "load completed"
    return {"status": status, "tables": as_records(result.counts)}


def append(spark: SparkSession, args: Namespace) -> dict:
    """Add a delivery's new keys to the keyed tables."""
    store = TableStore(spark, args.store)
    batch = _read_input_tables(spark, args)
    before = store.read_all(batch)
    loading.append_job(store, batch)
    counts = row_counts(n_before=before, n_offered=batch, n_after=store.read_all(batch))
    return {"status": "append completed", "tables": as_records(counts)}


def merge(spark: SparkSession, args: Namespace) -> dict:
    """Upsert a delivery of corrections, one table after the other."""
    store = TableStore(spark, args.store)
    outcomes = {}
    for spec, batch in _read_input_tables(spark, args).items():
        merged = loading.merge_job(store, spec, batch)
        outcomes[spec.name] = dict(merged.groupBy("outcome").count().collect())
    return {"status": "merge completed", "tables": outcomes}


def delete(spark: SparkSession, args: Namespace) -> dict:
    """Withdraw the accidents and vehicles in removals.parquet, with all that depends on them."""
    removals = read_delivery(spark, args.data, REMOVALS)
    deleted = loading.delete_job(TableStore(spark, args.store), removals)
    counts = deleted.groupBy("table_name", "cause").count()
    return {"status": "delete completed", "deleted": as_records(counts)}


def verify(spark: SparkSession, args: Namespace) -> dict:
    """Count broken primary and foreign keys in the keyed tables."""
    violations = loading.verify_keys(TableStore(spark, args.store).read_all())
    return {"status": "verification completed", "tables": as_records(violations)}


def compact(spark: SparkSession, args: Namespace) -> dict:
    """Rewrite tables that appends have scattered, and list the folders no longer in use."""
    store = TableStore(spark, args.store)
    loading.compact_job(store)
    return {"status": "compaction completed", "unused_folders": store.unused_folders()}


def setup(spark: SparkSession, args: Namespace) -> dict:
    """Create the tables that the configured database lacks, with their keys."""
    require_database(spark).create_tables(spark)
    return {"status": "setup completed"}


def export(spark: SparkSession, args: Namespace) -> dict:
    """Replace the rows of the configured database by the keyed tables, creating what it lacks."""
    database = require_database(spark)
    tables = TableStore(spark, args.store).read_all()
    database.create_tables(spark)
    database.replace_tables(spark, tables)
    return {"status": "export completed"}


def explore(spark: SparkSession, args: Namespace) -> dict:
    """Profile CSV files before loading them."""
    profile = explore_job(spark, find_files(spark, args.csv, _selected_specs(args)))
    return {"status": "exploration completed", "columns": as_records(profile)}


def check(spark: SparkSession, args: Namespace) -> dict:
    """Store the lines of CSV files that don't fit their schema, as table bad_lines."""
    problems = check_files_job(
        spark, find_files(spark, args.csv, _selected_specs(args))
    )
    stored = TableStore(spark, args.store).save("bad_lines", problems)
    counts = stored.groupBy("file_name", "problem").count()
    return {"status": "check completed", "problems": as_records(counts)}


def convert(spark: SparkSession, args: Namespace) -> dict:
    """Turn CSV files into a new data folder, on which the ready-made queries can run."""
    convert_job(
        spark,
        find_files(spark, args.csv, _selected_specs(args)),
        args.data,
        args.received_on,
    )
    return {"status": "conversion completed"}


def prepare(spark: SparkSession, args: Namespace) -> dict:
    """Build the clean wide table of people from the keyed tables."""
    job = prepare_from_database if args.from_database else prepare_from_store
    prepared = job(TableStore(spark, args.store), args.complete_only)
    return {"status": "preparation completed", "n_people": prepared.count()}


def train(spark: SparkSession, args: Namespace) -> dict:
    """Train, evaluate and save the severity model from the people as they are now."""
    left_out = resolve_columns(args.without, FEATURES)
    used = [feature for feature in FEATURES if feature not in left_out]
    prepared = current_people(TableStore(spark, args.store))
    options = {
        name: getattr(args, name)
        for name in ("encoding", "strict_labels", "partitions")
    }
    return train_job(
        prepared, args.model, _boosting_settings(args), features=used, **options
    ).reply()


def calibrate(spark: SparkSession, args: Namespace) -> dict:
    """Train, calibrate and save a model, and store everyone's probabilities as table risks."""
    store = TableStore(spark, args.store)
    risks = store.save(
        "risks",
        calibrate_job(current_people(store), args.model, _boosting_settings(args)),
    )
    return {"status": "calibration completed", "n_people": risks.count()}


def predict(spark: SparkSession, args: Namespace) -> dict:
    """Score the people as they are now with the saved model, into table predictions."""
    store = TableStore(spark, args.store)
    return as_records(
        prediction_reply(predict_job(current_people(store), args.model, store))
    )[0]


def run(spark: SparkSession, args: Namespace) -> dict:
    """Load CSV files, prepare, train and score, skipping the stages that are already done."""
    store = TableStore(spark, args.store)
    paths = find_files(spark, args.csv)
    predictions = end_to_end_job(store, paths, args.model, _boosting_settings(args))
    return as_records(prediction_reply(predictions))[0]


def stream(spark: SparkSession, args: Namespace) -> dict:
    """Start or resume a stream over the Parquet deliveries in INBOX/<table>."""
    store = TableStore(spark, args.store)

    def arriving(spec: TableSpec) -> DataFrame:
        return read_inbox(spark, f"{args.inbox}/{spec.name}", spec.raw_schema)

    match args.kind:
        case "load-lines":
            lines = read_inbox(
                spark, f"{args.inbox}/{LINE_ARCHIVE}", LINE_ARCHIVE_SCHEMA
            )
            writer = load_line_stream(lines, store)
        case "load-people":
            writer = load_row_stream(arriving(USERS), USERS, store)
        case "prepare":
            writer = prepare_streams(
                {spec: arriving(spec) for spec in PEOPLE_TABLES}, store
            )
        case "score":
            if not args.model:
                raise ValueError("the score stream needs --model")
            writer = score_stream(arriving(USERS), store, args.model, store)
        case "class-balance":
            writer = monitor_class_balance(arriving(USERS), store)
        case "daily-accidents":
            writer = monitor_daily_accidents(arriving(ACCIDENTS), store)

    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        catch_up(writer)
    return {"status": "stream caught up", "version": store.version}


def query(spark: SparkSession, args: Namespace) -> dict:
    """Run a ready-made query over a data folder, and store the result under its name."""
    chosen = available_queries()[args.name]
    fits_a_model = "settings" in inspect.signature(chosen).parameters
    result = chosen(
        spark,
        args.data,
        **({"settings": _boosting_settings(args)} if fits_a_model else {}),
    )
    stored = TableStore(spark, args.store).save(args.name, result)
    return {"status": "query completed", "table": args.name, "n_rows": stored.count()}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbstone", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    locations = {
        "store": "root folder of the table store",
        "model": "folder of the saved model",
        "csv": "folder with <table>.csv files",
        "data": "folder with delivered <table>.parquet rows",
        "inbox": "folder in which deliveries land",
    }

    def add(handler: Callable, *needed: str) -> argparse.ArgumentParser:
        summary = handler.__doc__
        command = commands.add_parser(
            handler.__name__, help=summary, description=summary
        )
        command.set_defaults(handler=handler)
        for name in needed:
            command.add_argument(f"--{name}", required=True, help=locations[name])
        return command

    def with_tables(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument("--tables", nargs="+", choices=SPECS, default=list(SPECS))
        return command

    def with_delivery(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        source = command.add_mutually_exclusive_group(required=True)
        for name in ("csv", "data"):
            source.add_argument(f"--{name}", help=locations[name])
        return with_tables(command)

    def with_settings(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        for name, kind in (
            ("rounds", int),
            ("depth", int),
            ("rate", float),
            ("seed", int),
        ):
            default = getattr(BoostingSettings, name)
            command.add_argument(
                f"--{name}", type=kind, default=default, help=f"default {default}"
            )
        return command

    with_tables(add(explore, "csv"))
    with_tables(add(check, "csv", "store"))
    command = with_tables(add(convert, "csv", "data"))
    command.add_argument("--received-on", type=date.fromisoformat, default=date.today())

    add(reset, "store")
    command = with_delivery(add(load, "store"))
    command.add_argument(
        "--strict", action="store_true", help="refuse orphan sites and vehicles"
    )
    command.add_argument(
        "--allow",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMNS"),
        help="load only these comma-separated columns of a table",
    )

    with_delivery(add(append, "store"))
    with_delivery(add(merge, "store"))
    add(delete, "store", "data")
    add(setup)
    for handler in (verify, compact, export):
        add(handler, "store")

    command = add(prepare, "store")
    command.add_argument(
        "--complete-only", action="store_true", help="drop people with any null"
    )
    command.add_argument(
        "--from-database", action="store_true", help="read the tables by JDBC"
    )

    command = with_settings(add(train, "store", "model"))
    command.add_argument("--without", nargs="+", default=[], metavar="FEATURE")
    command.add_argument("--encoding", choices=ENCODINGS, default="rank")
    command.add_argument(
        "--strict-labels", action="store_true", help="fail on a bad severity"
    )
    command.add_argument(
        "--partitions", type=int, help="tasks per tree; by default by row count"
    )

    with_settings(add(calibrate, "store", "model"))
    add(predict, "store", "model")
    with_settings(add(run, "csv", "store", "model"))

    command = add(stream, "inbox", "store")
    command.add_argument("kind", choices=STREAMS)
    command.add_argument("--model", help=locations["model"])
    command.add_argument(
        "--every", help="keep running, at an interval such as '10 minutes'"
    )

    command = with_settings(add(query, "data", "store"))
    command.add_argument("name", choices=available_queries(), metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbstone").setLevel(logging.INFO)
    try:
        reply = args.handler(SparkSession.getActiveSession() or build_session(), args)
    except Exception as error:
        log.exception("%s failed", args.handler.__name__)
        print(json.dumps({"status": "failed", "detail": str(error)}))
        return 1
    print(json.dumps(reply))
    return 0


def _selected_specs(args: Namespace) -> list[TableSpec]:
    return [spec for spec in TABLES if spec.name in args.tables]


def _read_input_tables(spark: SparkSession, args: Namespace) -> Tables:
    if args.csv:
        return scan_files(spark, find_files(spark, args.csv, _selected_specs(args)))
    return read_deliveries(spark, args.data, _selected_specs(args))


def _boosting_settings(args: Namespace) -> BoostingSettings:
    return BoostingSettings(
        rounds=args.rounds, depth=args.depth, rate=args.rate, seed=args.seed
    )
