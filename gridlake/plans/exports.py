"""Jobs that export readings to CSV or extract them by time range."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
)

from gridlake.functions.wallclock import timestamp_ntz_literal
from gridlake.operators.prefix import SliceBoundary, find_slice_boundaries
from gridlake.runtime import broadcast_if_small, cached, snapshot, temporary_snapshots
from gridlake.schema import GRID, READING_COLUMNS, TIME
from gridlake.sources.csv_tables import read_csv, write_csv
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.layouts import Days
from gridlake.sources.workbooks import WorkbookFolder

log = logging.getLogger(__name__)


class ConversionResult(NamedTuple):
    """The rows read back from the CSV files, their count, and the unreadable workbooks."""

    rows: DataFrame
    row_count: int
    unreadable: DataFrame


def convert_workbooks(
    lake: Lakehouse,
    workbooks: WorkbookFolder,
    output_dir: str,
    *,
    with_ids: bool = True,
) -> ConversionResult:
    """Write the readings of all workbooks as CSV and record which workbooks are unreadable.

    With ``with_ids=False``, the files contain only the reading columns, as a positional load
    expects, and reading them in filename order preserves the row order of the sheets.
    """
    with temporary_snapshots(lake.spark), cached(workbooks.read()) as decoded:
        status_by_workbook = decoded.filter("row_no IS NULL").groupBy(
            "workbook_id", GRID, "filepath"
        )
        lake.converted_workbooks.overwrite(
            status_by_workbook.agg(
                F.min("problem").alias("problem"),
                expr("IF(count(problem) = 0, sum(row_count), 0) AS row_count"),
            )
        )
        status_df = lake.converted_workbooks.read()
        unreadable = status_df.filter("problem IS NOT NULL").drop(GRID, "row_count")
        unreadable_ids = broadcast_if_small(unreadable.select("workbook_id"))
        rows = decoded.filter("row_no IS NOT NULL").join(
            unreadable_ids, "workbook_id", "left_anti"
        )
        if with_ids:
            readings = rows.select("workbook_id", "row_no", GRID, *READING_COLUMNS)
        else:
            readings = rows.orderBy("workbook_id", "row_no").select(*READING_COLUMNS)
        write_csv(readings, output_dir)
    row_count, unreadable_count = status_df.selectExpr(
        "ifnull(sum(row_count), 0)", "count(problem)"
    ).first()
    log.info(
        "Converted %d rows; %d workbooks were unreadable.", row_count, unreadable_count
    )
    return ConversionResult(
        read_csv(lake.spark, output_dir, readings.schema), row_count, unreadable
    )


def read_time_range(lake: Lakehouse, start: datetime, end: datetime) -> DataFrame:
    """Return the silver readings in ``[start, end)``, scanning only the days in that range."""
    days = Days.between(start.date(), (end - datetime.resolution).date())
    in_range = (col(TIME) >= timestamp_ntz_literal(start)) & (
        col(TIME) < timestamp_ntz_literal(end)
    )
    return lake.readings.read_days(days).filter(in_range)


def export_in_parts(
    bronze: DataFrame,
    output_dir: str,
    num_parts: int = 3,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Export ``bronze``, or the given ``columns``, as consecutive CSV parts in ``seq`` order.

    Each part is a partition directory such as ``part_name=part_01``, whose rows are sorted when
    read in filename order. Duplicate rows are distributed by source partition id to avoid skewed
    file sizes. Returns the rows read back from the export.
    """
    with temporary_snapshots(bronze.sparkSession):
        export_df = (
            assign_parts(bronze, num_parts)
            .withColumn("origin", spark_partition_id())
            .repartitionByRange("seq", "origin")
            .sortWithinPartitions("part_name", "seq")
            .select(*(columns or bronze.columns), "part_name")
        )
        write_csv(export_df, output_dir, null_text="", partition_by=["part_name"])
    return read_csv(bronze.sparkSession, output_dir, export_df.schema, null_text="")


def assign_parts(bronze: DataFrame, num_parts: int) -> DataFrame:
    """Add ``part_name``. Each part gets ``n // num_parts`` of n rows; the last gets the rest.

    Only the ``seq`` at each boundary is looked up; all other rows are assigned by comparing with
    it. Rows with equal ``seq`` must be exact duplicates, because those that span a boundary are
    regenerated from a single row.
    """
    if num_parts < 1:
        raise ValueError("There must be at least one part.")
    part_size, boundaries = find_slice_boundaries(bronze, "seq", num_parts)
    if not boundaries:
        return bronze.withColumn("part_name", _part_name(lit(num_parts)))

    def get_part(position: int) -> int:
        return min(position // part_size + 1, num_parts)

    tied_boundaries = [b for b in boundaries if get_part(b.below) < get_part(b.last)]
    when_clauses = (
        f"WHEN seq >= {b.value} THEN {get_part(b.last)}" for b in reversed(boundaries)
    )
    assigned = bronze.filter(
        ~col("seq").isin([b.value for b in tied_boundaries])
    ).withColumn("part", expr(f"CASE {' '.join(when_clauses)} ELSE 1 END"))
    for boundary in tied_boundaries:
        part = expr(f"int(least(position DIV {part_size} + 1, {num_parts}))")
        assigned = assigned.unionByName(
            _expand_boundary_duplicates(bronze, boundary)
            .withColumn("part", part)
            .drop("position")
        )
    return assigned.withColumn("part_name", _part_name(col("part"))).drop("part")


def _expand_boundary_duplicates(
    bronze: DataFrame, boundary: SliceBoundary
) -> DataFrame:
    """Regenerate the duplicates at ``boundary`` from one row, giving each a ``position``."""
    template_df = snapshot(bronze.filter(col("seq") == boundary.value).limit(1))
    row = template_df.select(struct("*")).scalar().alias("row")
    positions = bronze.sparkSession.range(boundary.below, boundary.last + 1).toDF(
        "position"
    )
    return positions.select(row, "position").select("row.*", "position")


def _part_name(part: Column) -> Column:
    return concat(when(part < 10, "part_0").otherwise("part_"), part.cast("string"))
