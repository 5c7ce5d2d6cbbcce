"""Tests for CSV ingestion using synthetic lines, many of them deliberately malformed."""

import csv
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from kerbstone.filesystem import files_fingerprint
from kerbstone.jobs.exploration import check_files_job, explore_job
from kerbstone.jobs.loading import load_files_job
from kerbstone.schema import ACCIDENTS, HOLIDAYS, USERS, VEHICLES
from kerbstone.sources.csv_files import (
    NULL_MARKERS,
    scan_csv,
    find_files,
    parse_lines,
    restore_files,
)
from tests.made_up import format_csv_line, make_line_table
from tests.support import multiset, collect_multiset

CELLS = st.one_of(
    st.text(st.characters(max_codepoint=255, exclude_characters="\n"), max_size=6),
    st.text(" \t\r\0\",\\#'a", max_size=6),
    st.sampled_from([*NULL_MARKERS, "na", " NA", "x" * 5000]),
)
RECORDS = st.tuples(
    st.lists(CELLS, min_size=1, max_size=11),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


def write(path: Path, *lines: str, end: str = "\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode("latin-1"))
    return str(path)


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(RECORDS, min_size=10, max_size=40))
def test_parse_lines_round_trips_csv_writer_output(spark, records):
    n_columns = len(VEHICLES.columns)
    lines = make_line_table(
        (VEHICLES.file_name, format_csv_line(*record)) for record in records
    )
    parsed_df = parse_lines(
        spark.createDataFrame(lines.select(["row_seq", "line"])), VEHICLES
    )
    assert {row[0]: list(row[1:]) for row in parsed_df.collect()} == {
        row_seq: [None if field in NULL_MARKERS else field for field in fields]
        + [None] * (n_columns - len(fields))
        for row_seq, (fields, _) in enumerate(records)
        if len(fields) <= n_columns
    }


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_scan_assigns_line_numbers_and_flags_malformed_lines(spark, tmp_path, end):
    lines = [
        "ds,holiday",
        '01,"Été, ""x"""',
        "",
        "ds,holiday",
        "000",
        "text,b,c",
        "-07,007",
    ]
    path = write(tmp_path / "holidays.csv", *lines, end=end)
    assert collect_multiset(scan_csv(spark, path, HOLIDAYS)) == multiset(
        (2, "1", 'Été, "x"', None),
        (5, "0", None, None),
        (6, None, None, "text,b,c"),
        (7, "-7", "007", None),
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "2009.csv": ['"Num_Acc","mois","jour","hrmn"', "1,1,12,0930"],
        "2010.csv": [
            "",
            "hrmn,jour,mois,num_acc",
            "0930,12,1,2",
            "hrmn,jour,mois,num_acc",
        ],
        "2011.csv": ["\xef\xbb\xbfJOUR, NUM_ACC", "12,3", "12,4,surplus"],
        "2012.csv": [],
    }
    for name, lines in files.items():
        write(tmp_path / "years" / name, *lines, end="\r\n")
    scanned_df = scan_csv(spark, str(tmp_path / "years"), ACCIDENTS)
    assert collect_multiset(
        scanned_df, "row_seq", "num_acc", "mois", "jour", "hrmn", "malformed_line"
    ) == multiset(
        (2, "1", "1", "12", "930", None),
        (5, "2", "1", "12", "930", None),
        (8, "3", None, "12", None, None),
        (9, None, None, None, None, "12,4,surplus"),
    )
    problems_df = check_files_job(spark, {ACCIDENTS: str(tmp_path / "years")})
    assert collect_multiset(problems_df, "row_seq", "problem") == multiset(
        (3, "empty"), (6, "repeated_header"), (9, "too_many_fields")
    )


@pytest.mark.parametrize(
    "header, complaint",
    [
        ("ds,holiday,region", "unknown columns: region"),
        ("ds,DS", "repeated columns: ds"),
        ("holiday", "missing key columns: ds"),
        ("2020-05-01,no header", "unknown columns"),
    ],
)
def test_invalid_header_is_rejected_before_any_write(
    store, tmp_path, header, complaint
):
    with pytest.raises(ValueError, match=f"holidays.csv has {complaint}"):
        load_files_job(store, {HOLIDAYS: write(tmp_path / "h.csv", header, "a,b")})
    assert not Path(str(store.root)).exists()


def test_line_numbers_are_consecutive_across_splits_and_files(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    configure("spark.sql.files.openCostInBytes", "0")
    parts = {99998: range(1, 40), 99999: range(40, 900), 100000: range(900, 990)}
    for part, numbers in parts.items():
        write(
            tmp_path / "parts" / f"part-{part}",
            *[f"{number},day" for number in numbers],
        )
    scanned_df = scan_csv(spark, str(tmp_path / "parts"), HOLIDAYS, by_header=False)
    assert collect_multiset(scanned_df, "row_seq", "ds") == multiset(
        *[(n, str(n)) for n in range(1, 990)]
    )


def test_restore_files_preserves_bytes_and_line_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [f"{number},\xe9\xff" if number % 9 else "" for number in range(400)]
    names = [USERS.file_name, HOLIDAYS.file_name, "other.csv"]
    archive_df = spark.createDataFrame(
        make_line_table((name, line) for line in lines for name in names)
    )
    paths = restore_files(archive_df.repartition(5), str(tmp_path / "files"))

    def read_part_files(spec) -> list[bytes]:
        return [part.read_bytes() for part in sorted(Path(paths[spec]).glob("part-*"))]

    assert len(read_part_files(USERS)) > 1
    assert b"".join(read_part_files(USERS)).decode("latin-1").split("\r\n") == [
        *lines,
        "",
    ]
    assert read_part_files(VEHICLES) == []


def test_check_files_reports_problems_by_line_number(spark, tmp_path):
    lines = ["ds,holiday", 'a,"b,c"', "", "ds,holiday", 'a,"b,c', "é", "a,b,"]
    problems_df = check_files_job(spark, {HOLIDAYS: write(tmp_path / "h.csv", *lines)})
    assert collect_multiset(
        problems_df, "row_seq", "problem", "n_fields", "line_text"
    ) == multiset(
        (3, "empty", 0, ""),
        (4, "repeated_header", 2, "ds,holiday"),
        (5, "open_quote", 2, 'a,"b,c'),
        (6, "too_few_fields", 1, "é"),
        (7, "too_many_fields", 3, "a,b,"),
    )


def test_unclosed_quote_does_not_consume_next_line(spark, tmp_path):
    path = write(tmp_path / "h.csv", 'a,"open', 'b,stray"quote', "c,fine")
    scanned_df = scan_csv(spark, path, HOLIDAYS, by_header=False)
    assert collect_multiset(scanned_df, "ds") == multiset(("a",), ("b",), ("c",))


def test_types_are_inferred_per_column(spark, tmp_path):
    path = write(
        tmp_path / "v.csv", VEHICLES.header_line, "1,1,1.5,1,,1d", " +2 ,,1e3,-,NA,2"
    )
    types = dict(
        collect_multiset(
            explore_job(spark, {VEHICLES: path}), "column_no", "inferred_type"
        ).keys()
    )
    assert [
        types[column_no] for column_no in range(1, 7)
    ] == "integer float float text float text".split()


def test_find_files_is_case_insensitive(spark, tmp_path):
    path = write(tmp_path / "HOLIDAYS.csv", "a,b")
    assert find_files(spark, str(tmp_path), [HOLIDAYS]) == {HOLIDAYS: path}
    with pytest.raises(FileNotFoundError, match="users.csv"):
        find_files(spark, str(tmp_path))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    paths = [write(tmp_path / "h.csv", "a,b")]
    before = files_fingerprint(spark, paths)
    assert files_fingerprint(spark, paths) == before
    write(tmp_path / "h.csv", "a,b", "c,d")
    assert files_fingerprint(spark, paths) != before
