"""Tests for inbox file parsing and bronze ingestion, using Python's CSV reader as a reference."""

from __future__ import annotations

import csv
import io
import random

import pytest

from gridlake.operators.unknown_columns import trace_unknown_fields
from gridlake.plans import bronze
from gridlake.plans.silver import merge_bronze, rebuild_silver
from gridlake.quality.files import detect_header_drift, infer_columns
from gridlake.schema import READING_COLUMNS
from gridlake.sources.files import list_files
from gridlake.sources.inbox import Inbox
from gridlake.sources.senders import Manifest, SingleGrid
from tests import bruteforce
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import EDGE_CASE_REMARKS, csv_text, make_df, write_file, record

HEADER = ",".join(READING_COLUMNS)
RECORDS_WITH_REMARKS = [
    record(f"2024-01-01 {hour}:00", remarks=text)
    for hour, text in enumerate(EDGE_CASE_REMARKS)
]

# Synthetic files, each covering a different edge case or kind of malformed input.
FILES = {
    "plain.csv": csv_text(*RECORDS_WITH_REMARKS),
    "crlf.csv": csv_text(*RECORDS_WITH_REMARKS, lineterminator="\r\n"),
    "quoted.csv": "\ufeff" + csv_text(*RECORDS_WITH_REMARKS, quoting=csv.QUOTE_ALL),
    "reordered.csv": csv_text(
        *RECORDS_WITH_REMARKS, header=[*READING_COLUMNS[::-1], "extra"]
    ),
    "blank lines.csv": f"\ufeff\n\r\n{HEADER}\n\n2024,1\n\r\n\n2025,2\n\n",
    "ragged.csv": f"{HEADER}\n2024,1\n2025{',7' * 20}\n \n\"\"\n,\n2026,3",
    "repeats.csv": csv_text(
        *map(record, ["2024", "2024 ", None, ""]), record("2024", gas="junk")
    ),
    "junk.csv": csv_text(record("2024"), record("2025", coal="1,250")),
    "twice_named.csv": "gas,datetime,gas,,Coal, coal\n1,2024,2,3,4,5\n",
    "stray_quotes.csv": 'datetime,remarks,gas\n2024,5" pipe,1\n2025,"a"b,2\n2026,6",3\n2027,"x\n,"',
    "open_quote.csv": 'datetime,remarks\n2024,"never\nclosed',
    "types.csv": "a,b,c,d,e,f\n 1 ,1,1e2,NA,Infinity,x\n-2,n/a,.5,,1,1\n",
    "no_time.csv": "read_at,gas\n2024,1\n",
    "header_only.csv": HEADER,
    "empty.csv": "",
    "newlines.csv": "\n\r\n",
    "é [1] {a,b} 100%+.csv": csv_text(record("2024")),
    "UPPER.CSV": csv_text(record("2024")),
    "held/plain.csv": csv_text(record("2024")),
    "folder.csv/inner.csv": csv_text(record("2024")),
    "key=value/inner.csv": csv_text(record("2024")),
}
FILE_ROWS = [
    {
        "file_id": 10 * n,
        "grid_id": n % 3,
        "filepath": f"data/incoming/{name}",
        "csv_text": text,
    }
    for n, (name, text) in enumerate(FILES.items())
]
DELIVERED_FILES = [row for row in FILE_ROWS if bruteforce.is_delivery(row["filepath"])]


def expected_rows(parse_records, files=DELIVERED_FILES) -> list[list]:
    return [
        [file["file_id"], record_no, file["grid_id"], *fields]
        for file in files
        for record_no, *fields in parse_records(file["csv_text"])
    ]


def read_bronze_rows(lake):
    return lake.raw_readings.read().select(*bronze.RECORD_COLUMNS)


def test_header_drift_matches_reference(spark):
    expected = [
        (f["file_id"], f["grid_id"], *bruteforce.header_drift(f["csv_text"]))
        for f in FILE_ROWS
    ]
    assert_same_rows(
        detect_header_drift(make_df(spark, "inbox_files", FILE_ROWS), "csv_text"),
        expected,
    )


def test_loads_hidden_files_and_reports_files_missing_from_manifest(
    spark, lake, tmp_path
):
    paths = ["data/incoming/_a.csv", "data/incoming/.b.csv", "data/incoming/.csv"]
    for path in [*paths, "data/incoming/stranger.csv"]:
        write_file(tmp_path, path, csv_text(record("2024")))
    manifest_rows = [
        {"file_id": n, "grid_id": 1, "filepath": path} for n, path in enumerate(paths)
    ]
    inbox = Inbox(
        spark, str(tmp_path), Manifest(make_df(spark, "inbox_files", manifest_rows))
    )
    status_df = bronze.append_files(lake, inbox).select(
        "file_id", "status", "rows_appended"
    )
    assert_same_rows(
        status_df, [(0, "loaded", 1), (1, "loaded", 1), (None, "unknown_sender", 0)]
    )


def test_loads_file_with_colon_in_name(spark, lake, tmp_path):
    for name in ("2024-01-01T10:00.csv", "plain.csv"):
        write_file(tmp_path, f"data/incoming/{name}", csv_text(record("2024")))
    status_df = bronze.append_files(lake, Inbox(spark, str(tmp_path)))
    assert (
        collect_rows(status_df.select("status", "rows_appended")) == [("loaded", 1)] * 2
    )


def test_unknown_columns_are_added_to_silver_schema(spark, lake, tmp_path):
    extra_columns = ["hz", "hz", "", "a.b é", "x,y", "grid_id", "Gas", " hz", "day"]
    header = ",".join(
        f'"{name}"' for name in ["datetime", "gas", "gas", *extra_columns]
    )
    write_file(
        tmp_path,
        "a.csv",
        f"{header}\n2024,1,2,{','.join('ABCDEFGHI')},surplus\n2025,,,,nan",
    )
    write_file(tmp_path, "b.csv", "HZ,datetime,hz\nJ,2026,K\nL,2024,M\n")
    inbox = Inbox(spark, str(tmp_path))
    bronze.append_files(lake, inbox, "a.csv")
    rebuild_silver(lake, lake.raw_readings.read())
    bronze.append_files(lake, inbox, "b.csv")
    merge_bronze(lake, lake.raw_readings.read().filter("delivery = 2"))

    silver_df = lake.readings.read()
    actual = collect_rows(
        silver_df.orderBy("datetime").select("hz", "`a.b é`", "gas", "grid_id")
    )
    assert actual == [("A", "D", 1, 0), (None, None, None, 0), ("K", None, None, 0)]
    expected = [
        (1, record_no, column_no, name, value, value)
        for record_no, values in [(1, "ABCDEFGHI"), (2, [None, "nan", *[None] * 7])]
        for column_no, (name, value) in enumerate(zip(extra_columns, values), 4)
    ]
    expected += [(2, 1, 1, "HZ", "J", "J"), (2, 1, 3, "hz", "K", "K")]
    expected += [(2, 2, 1, "HZ", "L", None), (2, 2, 3, "hz", "M", None)]
    lineage_df = trace_unknown_fields(lake.raw_readings.read(), silver_df)
    assert_same_rows(lineage_df.drop("file_id", "grid_id", "silver_datetime"), expected)


def test_oversized_record_fails_only_its_own_file(spark, lake, tmp_path):
    # Simulate corruption: an unclosed quote, a quote closed past the size limit, and CR-only lines.
    lines = "".join(f"{year},fine\n" for year in range(1000, 2000))
    file_contents = {
        "open.csv": f'datetime,remarks\n2024,"oops\n{lines}',
        "late.csv": f'datetime,remarks\n2024,"oops\n{lines}2025,"quoted"\n{lines}',
        "returns.csv": f"datetime,remarks\n{lines}".replace("\n", "\r"),
        "sound.csv": f'datetime,remarks\n{lines}2024,"{lines[:1500]}"\n',
    }
    for name, text in file_contents.items():
        write_file(tmp_path, f"data/incoming/{name}", text)
    inbox = Inbox(spark, str(tmp_path), block_bytes=500, max_record_bytes=2000)
    status_df = (
        bronze.append_files(lake, inbox)
        .orderBy("filepath")
        .select("status", "rows_appended")
    )
    assert collect_rows(status_df) == [("unreadable", 0)] * 3 + [("loaded", 1001)]
    assert lake.raw_readings.read().count() == 1001


def test_file_listing_is_lazy_and_includes_all_files(spark, tmp_path):
    listing_df = list_files(spark, str(tmp_path), "in")
    file_sizes = {"in/_a": 1, "in/.b": 0, "in/c:d._COPYING_": 2, "in/_deep/.er/e": 3}
    for path, size in file_sizes.items():
        write_file(tmp_path, path, "x" * size)
    assert_same_rows(listing_df, file_sizes.items())
    assert list_files(spark, str(tmp_path), "absent").isEmpty()
    with pytest.raises(FileNotFoundError):
        Inbox(spark, str(tmp_path)).waiting("absent")


def test_files_without_manifest_are_ordered_by_load_then_name(spark, lake, tmp_path):
    inbox = Inbox(spark, str(tmp_path), SingleGrid(7))
    for path in ("data/incoming/c.csv", "data/incoming/b.csv", "later/a.csv"):
        write_file(tmp_path, path, csv_text(record("2024", remarks=path[-5])))
    bronze.append_files(lake, inbox)
    bronze.append_files(lake, inbox, "later/a.csv")
    ordered_df = (
        lake.raw_readings.read().orderBy("file_id").select("remarks", "grid_id")
    )
    assert collect_rows(ordered_df) == [("b", 7), ("c", 7), ("a", 7)]
