"""Resolve each file's source grid and arrival order, neither of which is in the file itself."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridlake.operators.prefix import assign_ordered_ids
from gridlake.runtime import snapshot
from gridlake.schema import GRID


@dataclass(frozen=True)
class Manifest:
    """A lookup table from ``filepath`` to ``file_id`` (in arrival order) and ``grid_id``."""

    entries: DataFrame

    def identify(self, files_df: DataFrame, last_file_id: int = 0) -> DataFrame:
        """Materialize ``files_df`` with ``file_id`` and ``grid_id``, null for unlisted files."""
        manifest_df = self.entries.select("filepath", "file_id", GRID)
        return snapshot(files_df.join(manifest_df, "filepath", "left"))


@dataclass(frozen=True)
class SingleGrid:
    """Assigns all files to one grid. Within a listing, path order is treated as arrival order."""

    grid_id: int = 0

    def identify(self, files_df: DataFrame, last_file_id: int = 0) -> DataFrame:
        """Materialize ``files_df`` with ``grid_id`` and a ``file_id`` above ``last_file_id``."""
        # Snapshot first: sorting scans its input twice, and the listing may change between scans.
        grid_files_df = snapshot(
            files_df.withColumn(GRID, lit(self.grid_id).cast("long"))
        )
        return assign_ordered_ids(grid_files_df, ["filepath"], "file_id", last_file_id)


SenderResolver = Manifest | SingleGrid
