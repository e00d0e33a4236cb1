"""End-to-end CLI tests, from workbook ingestion to reports."""

from __future__ import annotations

import csv
import os
import subprocess
import sys
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import gridlake
from gridlake import cli
from gridlake.queries import models, quality, reports
from gridlake.reports import LAKEHOUSE_REPORTS, REPORT_NAMES, run_report
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import csv_text, write_file, record, make_workbook

HEADER = ["datetime", "generation_mw", "demand_mw", "load_shedding"]
SHEET = [
    HEADER,
    *([45320 + hour / 24, 100.5, 110 + hour, hour % 2] for hour in range(73)),
]


def make_cli_runner(spark, root: Path):
    """Return a function that runs CLI commands under ``root``, and the target lakehouse."""
    options = [
        "--root",
        str(root),
        "--prefix",
        f"cli_{os.urandom(6).hex()}_",
        "--grid",
        "7",
    ]

    def run(*command: str) -> None:
        cli.run(spark, cli.parse_args([*options, *command]))

    return run, cli.JobContext(spark, cli.parse_args([*options, "init"])).lake


def counts(lake) -> list[int]:
    return [n for _, n in collect_rows(lake.row_counts())]


def test_stepwise_strict_load_matches_rebuild(spark, tmp_path):
    run, lake = make_cli_runner(spark, tmp_path)
    write_file(tmp_path, "source.xlsx", make_workbook({"Sheet1": SHEET + SHEET[-1:]}))
    run("convert", "source.xlsx", "csv")
    for step in (["ingest", "csv"], ["silver"], ["gold"]):
        run(*step, "--strict")
    stepwise_rows = collect_rows(lake.comparison.read())
    assert counts(lake) == [74, 74, 4, 2, 4]

    run("truncate")
    assert counts(lake) == [0] * 5
    run("rebuild", "source.xlsx", "csv")
    assert_same_rows(lake.comparison.read(), stepwise_rows)


def test_split_files_reach_gold_through_producer_and_consumer(spark, tmp_path):
    run, lake = make_cli_runner(spark, tmp_path)
    write_file(tmp_path, "books/source.xlsx", make_workbook({"Sheet1": SHEET}))
    run("convert", "books", "csv")
    run("split", "csv", "parts", "--parts", "2")
    for file in tmp_path.glob("parts/*/*.csv"):
        write_file(tmp_path, f"data/incoming/{file.name}", file.read_bytes())
    run("produce")
    run("consume")
    assert counts(lake) == [73, 73, 4, 2, 4]
    assert not list(tmp_path.glob("data/incoming/*"))

    query = "SELECT grid_id, month, had_outages FROM gold_monthly_demand_summary"
    run("sql", query, "--output", "out")
    rows = [
        row
        for file in tmp_path.glob("out/*.csv")
        for row in csv.DictReader(file.open())
    ]
    expected = [("7", "2024-01-01", "true"), ("7", "2024-02-01", "false")]
    assert_same_rows((row.values() for row in rows), expected)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    run, lake = make_cli_runner(spark, root)
    timestamps = [
        str(datetime(2024, 1, 30) + timedelta(hours=hour)) for hour in range(60)
    ]
    for name, gas in [("a.csv", "1"), ("b.csv", "2.5")]:
        text = csv_text(
            *(record(ts, gas=gas) for ts in timestamps), record("17/03/2025 18:00")
        )
        write_file(root, f"data/incoming/{name}", text)
    for command in ("produce", "consume", "repair", "compact"):
        run(command)
    return lake


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_runs_on_layers_loaded_from_files(spark, loaded, data_root, name):
    report_df = run_report(loaded, name)
    report_df.collect()
    if name not in LAKEHOUSE_REPORTS:
        query = {**vars(models), **vars(quality), **vars(reports)}[name]
        assert report_df.dtypes == query(spark, str(data_root / "sf0.001")).dtypes


def test_rows_from_files_are_audited_in_arrival_order(loaded):
    audit_df = run_report(loaded, "batch_load_audit").orderBy("batch_id")
    row_counts_df = audit_df.select("no_time_rows", "kept_rows", "repeated_rows")
    assert collect_rows(row_counts_df) == [(1, 60, 0), (1, 0, 60)]
    assert counts(loaded)[:2] == [122, 61]


def test_new_process_resumes_from_persisted_layers(tmp_path):
    def run(*command: str, cwd: Path = tmp_path) -> None:
        env = os.environ | {"PYTHONPATH": str(Path(gridlake.__file__).parent.parent)}
        base_command = [
            sys.executable,
            "-m",
            "gridlake",
            "--conf=spark.sql.shuffle.partitions=2",
        ]
        result = subprocess.run(
            [*base_command, *command], cwd=cwd, env=env, capture_output=True, text=True
        )
        assert result.returncode == 0, result.stderr

    write_file(tmp_path, "data/incoming/a.csv", csv_text(record("2024-01", gas="1")))
    run("watch")
    write_file(
        tmp_path,
        "b.csv",
        csv_text(record("2024-01", gas="20"), record("2024-02", gas="300")),
    )
    run("--root", str(tmp_path), "append", "b.csv", cwd=tmp_path / "data")
    daily_table = pq.read_table(tmp_path / "lake/gold.db/daily_generation_mix")
    assert sorted(daily_table["total_gas_mwh"].to_pylist()) == [1, 300]
