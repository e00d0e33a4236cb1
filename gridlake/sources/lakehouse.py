"""The bronze, silver and gold layers under a single root directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gridlake.runtime import qualify_path, new_scratch_path, snapshot
from gridlake.schema import GRID, TIME
from gridlake.sources.layouts import BY_LOAD, TableLayout
from gridlake.sources.ledger import LoadLedger
from gridlake.sources.marks import HighWaterMarks
from gridlake.sources.tables import Layer, Table


class Lakehouse:
    """Handles to all layers and tables, which are created lazily on first write.

    In addition to the three data layers, ``audit`` holds rejected data and pending work, and
    ``live`` holds the streaming monitors' tables. ``prefix`` is prepended to each layer name so
    that multiple lakehouses can share a catalog.

    A duplicate notice rewrites one of the ``name_buckets`` hash partitions of ``file_names``.
    Use about one bucket per million names, and set this before the table's first write. Likewise,
    a new reading for a grid rewrites one of the ``grid_buckets`` partitions of ``latest_readings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        *,
        name_buckets: int = 16,
        grid_buckets: int = 16,
    ) -> None:
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A prefix may hold letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = qualify_path(spark, root).rstrip("/")
        layers = [
            Layer(spark, f"{prefix}{name}", f"{self.root}/{prefix}{name}.db")
            for name in ("bronze", "silver", "gold", "audit", "live")
        ]
        for layer in layers:
            layer.require_own()
        self.bronze, self.silver, self.gold, self.audit, self.live = layers
        self._checkpoints = f"{self.root}/{prefix}checkpoints"
        self.ledger = LoadLedger(HighWaterMarks(spark, f"{self.root}/{prefix}ledger"))

        daily_layout = TableLayout.by_month("day", GRID, "day")
        self.raw_readings = self.bronze.table("raw_readings", BY_LOAD)
        self.landed_records = self.bronze.table("landed_records", BY_LOAD)
        self.landed_files = self.bronze.table("landed_files", BY_LOAD)
        self.readings = self.silver.table(
            "readings", TableLayout.by_month_and_day(TIME, GRID, TIME)
        )
        self.daily = self.gold.table("daily_generation_mix", daily_layout)
        self.monthly = self.gold.table(
            "monthly_demand_summary", TableLayout.by_month("month", GRID)
        )
        self.comparison = self.gold.table("daily_vs_monthly", daily_layout)
        self.daily_shapes = self.gold.table("daily_shapes")

        self.quarantine = self.audit.table("quarantined_readings", BY_LOAD)
        self.file_status = self.audit.table("file_status", BY_LOAD)
        self.archived_files = self.audit.table("archived_files", BY_LOAD)
        self.left_files = self.audit.table("left_files", BY_LOAD)
        self.withdrawn_readings = self.audit.table("withdrawn_readings", BY_LOAD)
        self.notice_log = self.audit.table("notice_log", BY_LOAD)
        self.invalid_notices = self.audit.table("invalid_notices", BY_LOAD)
        self.converted_workbooks = self.audit.table("converted_workbooks")
        self.rejected_batches = self.audit.table("rejected_batches")
        self.violations = self.audit.table("strict_violations")
        self.merged_days = self.audit.table("merged_days", BY_LOAD)
        self.thinned_days = self.audit.table("thinned_days", BY_LOAD)
        self.day_totals = self.audit.table("day_totals", daily_layout)

        self.file_names = self.live.table(
            "file_names", TableLayout.by_hash("filename", name_buckets)
        )
        self.seen_notices = self.live.table(
            "seen_notices", TableLayout.by_month_and_day("published_at", by_load=True)
        )
        self.latest_readings = self.live.table(
            "latest_readings", TableLayout.by_hash(GRID, grid_buckets)
        )
        self.incidents = self.live.table(
            "shedding_incidents",
            TableLayout.by_month("incident_start", GRID, "incident_start"),
        )
        self.hourly_supply = self.live.table(
            "hourly_supply", TableLayout.by_month_and_day("hour_start", by_load=True)
        )
        self.alerts = self.live.table(
            "supply_gap_alerts", TableLayout.by_month("hour_start", GRID)
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Return a new, empty lakehouse in a scratch directory."""
        return cls(
            spark, new_scratch_path(spark, "lakehouse"), f"run_{uuid.uuid4().hex[:12]}_"
        )

    @property
    def data_tables(self) -> dict[str, Table]:
        """The five data tables, keyed by qualified name without the prefix."""
        return {
            "bronze.raw_readings": self.raw_readings,
            "silver.readings": self.readings,
            "gold.daily_generation_mix": self.daily,
            "gold.monthly_demand_summary": self.monthly,
            "gold.daily_vs_monthly": self.comparison,
        }

    @property
    def load_tables(self) -> list[Table]:
        """The bronze and audit tables that gain a permanent partition with each load."""
        return [
            *(
                self.raw_readings,
                self.landed_records,
                self.quarantine,
                self.withdrawn_readings,
            ),
            *(
                self.file_status,
                self.archived_files,
                self.left_files,
                self.landed_files,
            ),
            *(self.notice_log, self.invalid_notices),
        ]

    def last_file_id(self) -> int:
        """Return the highest file ID, scanning ``file_status`` only if the ledger is missing."""
        max_file_id = self.ledger.last_file_id
        if max_file_id is None and self.file_status.exists():
            max_file_id = self.file_status.read().agg(F.max("file_id")).first()[0]
        return max_file_id or 0

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its tables."""
        return f"{self._checkpoints}/{stream_name}"

    def create_layers(self) -> None:
        """Create the bronze, silver and gold layers if they don't exist."""
        for layer in (self.bronze, self.silver, self.gold):
            layer.create()

    def forget_merges(self) -> None:
        """Reset gold's incremental refresh state after a full overwrite of silver or gold."""
        self.day_totals.drop()
        self.merged_days.drop()

    def truncate(self) -> DataFrame:
        """Truncate the data tables, reporting row counts and whether each schema was preserved."""
        existing = self._stored_tables()
        before_df = snapshot(self.row_counts().withColumnRenamed("n", "rows_before"))
        schemas = {name: table.read().schema for name, table in existing.items()}
        for table in existing.values():
            table.truncate()
        self.forget_merges()
        preserved = [
            name
            for name, table in existing.items()
            if table.read().schema == schemas[name]
        ]
        after_df = self.row_counts().withColumnRenamed("n", "rows_after")
        return before_df.join(after_df, "tbl").withColumn(
            "schema_kept", col("tbl").isin(preserved)
        )

    def row_counts(self) -> DataFrame:
        """Return the row count ``n`` of each data table ``tbl``, or 0 if it doesn't exist yet."""
        return count_rows(
            {
                name: table.read() if table.exists() else self.spark.range(0)
                for name, table in self.data_tables.items()
            }
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query on the existing data tables. See :func:`run_sql` for view names."""
        table_dfs = {
            name: table.read() for name, table in self._stored_tables().items()
        }
        return run_sql(self.spark, query, table_dfs)

    def _stored_tables(self) -> dict[str, Table]:
        return {
            name: table for name, table in self.data_tables.items() if table.exists()
        }


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name ``tbl`` and row count ``n``."""
    counts = (
        df.agg(lit(name).alias("tbl"), count("*").alias("n"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register each table ``layer.name`` as the temp view ``layer_name``, then run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name.replace(".", "_"))
    return spark.sql(query)
