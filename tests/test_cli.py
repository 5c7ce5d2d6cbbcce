import json

import pyarrow.parquet as pq
import pytest

from kerbstone.cli import main
from kerbstone.schema import ACCIDENTS, REMOVALS
from kerbstone.sources.database import embedded_database
from tests.made_up import (
    make_raw_table,
    make_records,
    make_small_delivery,
    write_csv_folder,
    write_data_folder,
)


@pytest.fixture
def kerbstone(spark, capsys, tmp_path):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and parses JSON output."""

    def run(command: str, exit_code: int = 0) -> dict:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == exit_code
        )
        return json.loads(capsys.readouterr().out)

    write_csv_folder(tmp_path / "csv", make_small_delivery())
    write_data_folder(tmp_path / "data", make_small_delivery())
    return run


def test_end_to_end_from_csv_to_predictions(kerbstone, tmp_path):
    assert len(kerbstone("explore --csv @csv")["columns"]) == 57
    assert kerbstone("check --csv @csv --store @store --tables users")["problems"] == []
    loaded = kerbstone("load --csv @csv --store @store --strict")
    assert [table["n_loaded"] for table in loaded["tables"]] == [4, 3, 5, 8, 2]
    assert kerbstone("prepare --store @store")["n_people"] == 6

    trained = kerbstone(
        "train --store @store --model @model --rounds 1 --without an_nais"
    )
    assert trained["status"] == "training completed"
    assert {"accuracy", "f1_macro", "confusion_matrix", "classification_report"} < set(
        trained
    )

    scored = kerbstone("predict --store @store --model @model")
    assert (scored["status"], scored["n_predictions"]) == ("prediction completed", 6)
    assert list(scored["sample_predictions"][0]) == ["num_acc", "num_veh", "prediction"]

    write_data_folder(
        tmp_path / "changes", {REMOVALS: make_records("num_acc num_veh", (101, None))}
    )
    kerbstone("delete --data @changes --store @store")
    scored = kerbstone("predict --store @store --model @model")
    assert [sample["num_acc"] for sample in scored["sample_predictions"]] == ["102"] * 3


def test_maintenance_commands(kerbstone, tmp_path):
    changes = {
        ACCIDENTS: make_records("num_acc adr", (103, "corrected")),
        REMOVALS: make_records("num_acc num_veh", (104, "A01")),
    }
    write_data_folder(tmp_path / "changes", changes)
    kerbstone("reset --store @store")
    appended = kerbstone("append --data @data --store @store")["tables"]
    assert sum(table["n_after"] for table in appended) == 22
    merged = kerbstone("merge --data @changes --store @store --tables caracteristics")[
        "tables"
    ]
    assert merged == {"caracteristics": {"updated": 1, "untouched": 3}}
    assert len(kerbstone("delete --data @changes --store @store")["deleted"]) == 2
    assert kerbstone("compact --store @store")["unused_folders"]
    verified = kerbstone("verify --store @store")["tables"]
    assert [table["n_bad_keys"] + table["n_orphans"] for table in verified] == [0] * 5


def test_jdbc_round_trip(spark, kerbstone, configure):
    kerbstone("load --data @data --store @store --allow caracteristics num_acc,atm")
    with embedded_database(spark) as database:
        configure("spark.kerbstone.jdbc.url", database.url)
        kerbstone("setup")
        kerbstone("export --store @store")
        assert kerbstone("prepare --from-database --store @other")["n_people"] == 7


def test_stream_publishes_a_version(kerbstone, tmp_path):
    landing_dir = tmp_path / "inbox" / ACCIDENTS.name
    landing_dir.mkdir(parents=True)
    pq.write_table(
        make_raw_table(ACCIDENTS, make_small_delivery()[ACCIDENTS]),
        landing_dir / "week-1.parquet",
    )
    assert (
        kerbstone("stream daily-accidents --inbox @inbox --store @store")["version"]
        == 1
    )


def test_query_reads_converted_files(kerbstone):
    kerbstone("convert --csv @csv --data @converted --tables caracteristics")
    assert (
        kerbstone("query distinct_codes --data @converted --store @store")["n_rows"]
        == 5
    )


def test_model_commands_accept_rounds_option(kerbstone):
    result = kerbstone(
        "query boosting_loss_curve --data @data --store @store --rounds 2"
    )
    assert result["n_rows"] == 2
    kerbstone("load --data @data --store @store")
    assert (
        kerbstone("calibrate --store @store --model @model --rounds 1")["n_people"] == 6
    )


def test_failure_is_reported_as_json(kerbstone):
    result = kerbstone("train --store @nowhere --model @model", exit_code=1)
    assert result["status"] == "failed"
    assert "no table 'people'" in result["detail"]
