"""Tests for CSV exports, ordered multi-part exports, time range reads and JDBC I/O."""

from __future__ import annotations

import csv
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id
from gridlake.plans.exports import export_in_parts, read_time_range
from gridlake.sources.csv_tables import read_csv, write_csv
from gridlake.sources.database import Database
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    edge_case_history,
    make_df,
    write_file,
    make_bronze_row,
    make_reading,
)


def test_export_uses_minimal_quoting_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        make_reading("2024-03-10 02:30", gas=1.5, remarks=" a\\b "),
        make_reading("2024-03-10 02:30:00.000001", remarks='say "no", twice'),
    ]
    readings_df = make_df(spark, "reading_history", rows).coalesce(1)
    readings_df = readings_df.select("datetime", "gas", "remarks")
    for _ in range(2):
        write_csv(readings_df, str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().splitlines() == [
        "datetime,gas,remarks",
        "2024-03-10 02:30:00,1.5, a\\b ",
        '2024-03-10 02:30:00.000001,NULL,"say ""no"", twice"',
    ]
    assert_same_rows(read_csv(spark, str(tmp_path), readings_df.schema), readings_df)


@pytest.mark.parametrize(
    "name", ["notes.txt", "mine.csv", "part-0.parquet", "part_name=a/b.csv"]
)
def test_export_rejects_directory_with_unrelated_files(spark, tmp_path, name):
    write_file(tmp_path, name, "keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep"


@pytest.mark.parametrize(
    ("seqs", "parts"),
    [
        (list(range(11)), 3),
        ([5, 3], 3),
        ([7] * 10, 3),
        ([1, 1, 2, 2, 3, 3, 3, 4, 4], 4),
        ([1, 2] + [2**62] * 9 + [2**62 + 1, -4], 4),
        (list(range(25)), 12),
        ([2, 1], 1),
    ],
)
def test_export_parts_are_contiguous_with_remainder_in_last_part(
    spark, tmp_path, seqs, parts
):
    bronze_df = make_df(
        spark, "raw_readings", [make_bronze_row(seq, "2024") for seq in reversed(seqs)]
    )
    export_in_parts(bronze_df, str(tmp_path), parts)
    part_size = len(seqs) // parts
    for part in range(1, parts + 1):
        files = sorted(tmp_path.glob(f"part_name=part_{part:02d}/*.csv"))
        records = [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        end = part * part_size if part < parts else None
        assert [int(row["seq"]) for row in records] == sorted(seqs)[
            (part - 1) * part_size : end
        ]
        assert all(row["gas"] == "" and row["demand_mw"] == "110" for row in records)
    filenames = [file.name for file in tmp_path.glob("*/*.csv")]
    assert len(set(filenames)) == len(filenames)


def test_adjacent_time_ranges_are_disjoint_and_prune_partitions(spark, lake, tmp_path):
    history = edge_case_history(seed=2)
    lake.readings.append(make_df(spark, "reading_history", history))
    for file in (tmp_path / "lake").rglob("*.parquet"):
        if file.parent.name != "yyyymm=202403":
            file.write_text("made-up damage: reading this file would fail")
    bounds = [datetime(2024, 3, 1), datetime(2024, 3, 10, 2, 30), datetime(2024, 4, 1)]
    for start, end in zip(bounds, bounds[1:]):
        expected = [
            (r["grid_id"], r["datetime"])
            for r in history
            if start <= r["datetime"] < end
        ]
        assert_same_rows(
            read_time_range(lake, start, end).select("grid_id", "datetime"), expected
        )


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return Database.embedded(spark)


@pytest.mark.parametrize("split_by", ["number", "day", "time"])
def test_partitioned_read_returns_each_row_once(spark, database, split_by):
    source_df = spark.range(50).selectExpr(
        "id",
        "nullif(id * id * id, 8) AS number",
        "date_add(DATE '2024-01-01', int(number)) AS day",
        "TIMESTAMP_NTZ '2024-03-10 02:00:00' + make_dt_interval(0, 0, 0, number / 7) AS time",
    )
    database.overwrite("samples", source_df)
    result_df = database.read("samples", split_by)
    assert result_df.rdd.getNumPartitions() == database.connections
    assert_same_rows(result_df, source_df)


def test_partitioned_read_balances_skewed_data(spark, database):
    database.overwrite(
        "clustered", spark.range(800).selectExpr("IF(id = 0, 9999999, id) AS id")
    )
    partition_counts_df = (
        database.read("clustered", "id").groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in collect_rows(partition_counts_df)) <= 105


def test_embedded_database_is_rejected_on_non_local_master(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.master": "yarn"}.get)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.embedded(spark)


@pytest.mark.parametrize("method", ["overwrite", "append"])
def test_retried_task_does_not_duplicate_rows(spark, database, monkeypatch, method):
    original_write, row_counts = Database._write, []

    def write_with_task_retry(self, table, df):
        original_write(self, table, df)
        if len(row_counts) < 4:
            original_write(self, table, df.filter("id < 10"))
        row_counts.append(df.count())

    monkeypatch.setattr(Database, "_write", write_with_task_retry)
    getattr(database, method)(f"retried_{method}", spark.range(40, numPartitions=4))
    assert_same_rows(database.read(f"retried_{method}", "id"), spark.range(40))
    assert row_counts == [40, 10, 10, 10, 10]


def test_failed_overwrite_preserves_all_existing_tables(spark, database):
    database.overwrite_all({"kept_a": spark.range(2), "kept_b": spark.range(3)})
    for expr, error in [
        ("nullif(id, 3)", "NULL"),
        ("IF(id = 3, raise_error('bad'), id)", "bad"),
    ]:
        new_tables = {
            "kept_a": spark.range(9),
            "kept_b": spark.range(9).selectExpr(f"{expr} AS id"),
        }
        with pytest.raises(Exception, match=error):
            database.overwrite_all(new_tables, required=["id"])
    assert (database.count("kept_a"), database.count("kept_b")) == (2, 3)
    table_names = database._query(
        "SELECT tablename FROM sys.systables WHERE tablename LIKE 'kept%'"
    )
    assert_same_rows(table_names, [("kept_a",), ("kept_b",)])


def test_reads_jdbc_settings_from_session_and_omits_password_from_repr(spark, setting):
    # The URL and password are dummy values for this test.
    setting("spark.gridlake.jdbc.url", "jdbc:postgresql://db.example/grid")
    setting("spark.gridlake.jdbc.password", "not-a-real-password")
    setting("spark.gridlake.jdbc.connections", 3)
    database = Database.from_settings(spark)
    assert (database.properties, database.connections) == (
        {"password": "not-a-real-password"},
        3,
    )
    assert "password" not in repr(database)
