"""Build and update the silver table."""

from __future__ import annotations

import logging
from collections.abc import Collection
from enum import Enum
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnull,
    lit,
    localtimestamp,
    struct,
    when,
)

from gridlake.functions.parsing import parse_time, require_not_null
from gridlake.functions.wallclock import day_of
from gridlake.operators.cleaning import (
    INVALID_MEASURE,
    NO_TIME,
    clean_readings,
    get_measure_columns,
    unusable_rows,
)
from gridlake.operators.repair import repair_rows
from gridlake.operators.strict import rejected_batches, strict_readings
from gridlake.operators.unknown_columns import (
    resolve_silver_column_names,
    with_unknown_columns,
)
from gridlake.runtime import is_broadcastable, snapshot, temporary_snapshots
from gridlake.schema import (
    ARRIVAL_COLUMNS,
    EXTRA_FIELDS,
    GRID,
    READING_KEY,
    REQUIRED_COLUMNS,
    TIME,
)
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.layouts import LOAD_ID, Days, new_load_id

log = logging.getLogger(__name__)

REBUILD = "rebuild"


class RejectedRowCounts(NamedTuple):
    """The number of bronze rows that failed validation, by rejection reason."""

    no_time_rows: int
    junk_rows: int


class ConflictPolicy(Enum):
    """Which row to keep when the key of an incoming reading already exists in silver."""

    STORED = "stored"
    FIRST_ARRIVAL = "first"
    LATEST_ARRIVAL = "latest"


def build_silver_rows(
    bronze: DataFrame, existing_cols: Collection[str] = (), *, latest_wins: bool = False
) -> DataFrame:
    """Clean ``bronze`` and add each unknown CSV column as a string column under its silver name."""
    readings = clean_readings(bronze, latest_wins=latest_wins)
    if EXTRA_FIELDS not in bronze.columns:
        return readings
    return with_unknown_columns(
        readings, resolve_silver_column_names(bronze, existing_cols)
    )


def rebuild_silver(
    lake: Lakehouse, bronze: DataFrame, *, fail_on_faults: bool = False
) -> RejectedRowCounts:
    """Overwrite silver with one reading per grid and timestamp in ``bronze``.

    Every row is validated, and the quarantine table is overwritten with the invalid rows before
    silver is replaced. With ``fail_on_faults``, any invalid row raises ``ValueError`` and leaves
    silver unchanged.
    """
    source_df = bronze.drop(LOAD_ID)

    @cache
    def quarantine_invalid_rows() -> RejectedRowCounts:
        lake.quarantine.overwrite(
            unusable_rows(source_df).withColumn(LOAD_ID, lit(REBUILD))
        )
        if (
            any(rejected_counts := _count_rejected_rows(lake, REBUILD))
            and fail_on_faults
        ):
            raise ValueError(
                f"Bronze has unusable rows, {rejected_counts}: see {lake.quarantine.name}"
            )
        return rejected_counts

    lake.readings.overwrite(
        build_silver_rows(source_df), only_after=quarantine_invalid_rows
    )
    lake.forget_merges()
    return quarantine_invalid_rows()


def validate_batches(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Write and return the batches of ``bronze`` that fail strict validation."""
    lake.rejected_batches.overwrite(rejected_batches(bronze))
    rejected = lake.rejected_batches.read()
    log.info(
        "%d batches are rejected: see %s", rejected.count(), lake.rejected_batches.name
    )
    return rejected


def build_strict_silver_rows(bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the typed rows of all batches except ``rejected``, with a common ``loaded_at``."""
    not_null_checks = {
        name: require_not_null(col(name), name) for name in REQUIRED_COLUMNS
    }
    readings = strict_readings(bronze, rejected)
    return readings.withColumns({**not_null_checks, "loaded_at": localtimestamp()})


def recreate_strict_silver(
    lake: Lakehouse, bronze: DataFrame, rejected: DataFrame
) -> None:
    """Recreate the silver layer from all batches except ``rejected``."""
    readings = build_strict_silver_rows(bronze.drop(LOAD_ID), rejected)
    lake.forget_merges()
    lake.silver.recreate()
    lake.readings.append(readings)


def merge_bronze(
    lake: Lakehouse,
    bronze: DataFrame,
    winner: ConflictPolicy = ConflictPolicy.STORED,
    load_id: str | None = None,
) -> RejectedRowCounts:
    """Clean new bronze rows and merge them into silver. The merge is idempotent.

    Only the affected days are read. Each written row records its load id in ``merged_by`` and its
    ``last_action``: inserted, corrected or confirmed.
    """
    load_id = load_id or new_load_id()
    lake.quarantine.write_load(unusable_rows(bronze), load_id)
    rejected_counts = _count_rejected_rows(lake, load_id)
    _merge(lake, bronze.drop(LOAD_ID), winner, load_id)
    return rejected_counts


def merge_repairs(lake: Lakehouse) -> None:
    """Repair quarantined rows where possible and insert those whose key is not yet in silver.

    The original rows stay in quarantine. In silver, ``repaired_columns`` lists what was changed.
    """
    with temporary_snapshots(lake.spark):
        repaired = snapshot(repair_rows(lake.quarantine.read().drop(LOAD_ID, "fault")))
        _merge(lake, repaired, ConflictPolicy.STORED, new_load_id())


def find_stale_days(lake: Lakehouse) -> DataFrame:
    """Return each ``grid_id`` and ``day`` that a merge wrote to since gold was last built."""
    lake.readings.recover()
    merged_days = lake.merged_days.read()
    return (
        lake.readings.read_days(Days.around(merged_days))
        .select(GRID, day_of().alias("day"), col("merged_by").alias(LOAD_ID))
        .distinct()
        .join(merged_days, [GRID, "day", LOAD_ID], "left_semi")
        .select(GRID, "day")
    )


def _count_rejected_rows(lake: Lakehouse, load_id: str) -> RejectedRowCounts:
    count_exprs = (
        count_if(col("fault") == reason) for reason in (NO_TIME, INVALID_MEASURE)
    )
    counts = RejectedRowCounts(
        *lake.quarantine.read_load(load_id).agg(*count_exprs).first()
    )
    log.info(
        "Load %s: %d rows lack a readable time, %d have a junk measure.",
        load_id,
        *counts,
    )
    return counts


def _merge(
    lake: Lakehouse, bronze: DataFrame, winner: ConflictPolicy, load_id: str
) -> None:
    lake.readings.recover()
    is_first_load = not lake.readings.exists()
    existing_cols = [] if is_first_load else lake.readings.read().columns
    missing_arrival_cols = [
        name for name in ARRIVAL_COLUMNS if name not in bronze.columns
    ]
    readings = build_silver_rows(
        bronze, existing_cols, latest_wins=winner is ConflictPolicy.LATEST_ARRIVAL
    )
    readings = readings.withColumns(
        {
            **{name: lit(None).cast("long") for name in missing_arrival_cols},
            "merged_by": lit(load_id),
            "last_action": lit("inserted"),
        }
    )
    lake.readings.prepare_for(readings)

    # Record the affected days before writing to silver, so a crash can't leave gold silently stale.
    grid_days = bronze.select(GRID, day_of(parse_time(TIME)).alias("day")).distinct()
    lake.merged_days.write_load(grid_days, load_id)
    if is_first_load:
        lake.readings.append(readings)
        return

    existing = _read_existing_readings(lake, lake.merged_days.read_load(load_id))
    if winner is ConflictPolicy.STORED or existing.isEmpty():
        lake.readings.append(readings.join(existing, list(READING_KEY), "left_anti"))
        return
    with temporary_snapshots(lake.spark):
        changes = snapshot(_detect_changes(readings, existing, winner))
        lake.readings.upsert(
            changes, READING_KEY, changes.filter("last_action <> 'inserted'")
        )


def _read_existing_readings(lake: Lakehouse, grid_days: DataFrame) -> DataFrame:
    """Read the silver readings for ``grid_days``.

    If ``grid_days`` is too large to broadcast, returns the readings of all grids for those days.
    """
    existing = lake.readings.read_days(Days.around(grid_days))
    if not is_broadcastable(grid_days):
        return existing
    existing_with_day = existing.withColumn("day", day_of())
    return existing_with_day.join(broadcast(grid_days), [GRID, "day"], "left_semi")


def _detect_changes(
    incoming: DataFrame, existing: DataFrame, winner: ConflictPolicy
) -> DataFrame:
    """Return the readings that are new or supersede an existing row, with their ``last_action``."""
    measures = get_measure_columns(incoming)
    existing_by_key = existing.select(
        *READING_KEY, struct(*ARRIVAL_COLUMNS, *measures).alias("stored")
    )

    def existing_struct(*names: str) -> Column:
        return struct(*(f"stored.{name}" for name in names))

    is_new = isnull("stored")
    arrival = struct(*ARRIVAL_COLUMNS)
    existing_arrival = existing_struct(*ARRIVAL_COLUMNS)
    should_update = (
        arrival < existing_arrival
        if winner is ConflictPolicy.FIRST_ARRIVAL
        else arrival > existing_arrival
    )
    action = (
        when(is_new, "inserted")
        .when(struct(*measures) == existing_struct(*measures), "confirmed")
        .otherwise("corrected")
    )
    return (
        incoming.join(existing_by_key, list(READING_KEY), "left")
        .filter(is_new | should_update)
        .withColumn("last_action", action)
        .drop("stored")
    )
