"""Tests for table compaction and load rollback, including interrupted jobs."""

from __future__ import annotations

from datetime import datetime

import pytest

from gridlake.plans.bronze import append_rows
from gridlake.plans.silver import rebuild_silver
from gridlake.queries.layers import silver_compaction
from gridlake.sources.datasets import reading_history
from gridlake.sources.tables import Table
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import add_to_dataset, edge_case_history


def append_minutes(lake, month: int, start_minute: int, count: int) -> None:
    timestamp_expr = (
        f"TIMESTAMP_NTZ '2024-{month}-01' + make_dt_interval(0, 0, id) AS datetime"
    )
    minutes_df = lake.spark.range(start_minute, start_minute + count)
    lake.readings.append(
        minutes_df.selectExpr("1L AS grid_id", timestamp_expr, "sin(id) AS gas")
    )


def test_silver_compaction_preserves_data_and_writes_one_file_per_month(
    spark, tmp_path
):
    add_to_dataset(tmp_path, "reading_history", edge_case_history(seed=9))
    rows = collect_rows(silver_compaction(spark, str(tmp_path)))
    assert_same_rows([row[:-2] for row in rows], reading_history(spark, str(tmp_path)))
    assert max(row[-2] for row in rows) == 4 and {row[-1] for row in rows} == {1}
