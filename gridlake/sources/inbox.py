"""The landing folder for CSV files uploaded by senders."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from gridlake.functions.paths import is_csv_in
from gridlake.runtime import qualify_path, snapshot
from gridlake.sources.csv_records import BLOCK_BYTES, MAX_RECORD_BYTES, csv_records
from gridlake.sources.files import list_files, move_files, split_location
from gridlake.sources.senders import SenderResolver, SingleGrid

INCOMING = "data/incoming"
PROCESSED = "data/processed"


@dataclass(frozen=True)
class Inbox:
    """An inbox and its archive, both relative to ``root``.

    Files must appear atomically: upload with a different extension, then rename to ``.csv``.
    """

    spark: SparkSession
    root: str = "."
    senders: SenderResolver = SingleGrid()
    incoming: str = INCOMING
    processed: str = PROCESSED
    block_bytes: int = BLOCK_BYTES
    max_record_bytes: int = MAX_RECORD_BYTES

    def is_delivery(self) -> Column:
        """Return whether ``filepath`` is a CSV file at the top level of the inbox."""
        return is_csv_in(col("filepath"), self.incoming)

    def contents(self) -> DataFrame:
        """Recursively list the ``filepath`` and ``length`` of every file in the inbox."""
        return list_files(self.spark, self.root, self.incoming)

    def waiting(self, path: str | None = None) -> DataFrame:
        """List the inbox's top-level CSV files, or all CSV files at or under ``root/path``."""
        if not path:
            files = list_files(self.spark, self.root, self.incoming, deep=False)
            return files.filter(self.is_delivery())
        root = qualify_path(self.spark, self.root).rstrip("/") + "/"
        location = posixpath.join(
            *split_location(self.spark, posixpath.join(root, path))
        )
        if not location.startswith(root):
            raise FileNotFoundError(f"{path} does not lie under {root}")
        files = list_files(self.spark, root, location.removeprefix(root))
        return files.filter(col("filepath").endswith(".csv"))

    def read(self, path: str | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the :meth:`waiting` files with their senders resolved, and their parsed records."""
        files = self.senders.identify(self.waiting(path))
        return files, self.records(files)

    def records(self, files: DataFrame) -> DataFrame:
        """Read the records for a materialized file listing, each with its file's metadata columns."""
        return csv_records(files, self.root, self.block_bytes, self.max_record_bytes)

    def archive(
        self, files: DataFrame, load_id: str = "file", replace: bool = False
    ) -> DataFrame:
        """Lazily move files to the archive as ``filename`` and return each file's ``final_path``.

        Among files with the same name, the lowest ``file_id`` takes that path if it is unused or
        ``replace`` is set. Other files, and any replaced file, move to a ``<load_id>-<file_id>``
        subfolder.
        """
        folder = lit(self.processed)
        subfolder = concat_ws("-", lit(load_id), "file_id")
        fallback_path = concat_ws("/", folder, subfolder, "filename")
        has_min_id = col("file_id") == col("claimant")
        target = when(has_min_id, concat_ws("/", folder, "filename")).otherwise(
            fallback_path
        )
        min_file_ids = files.groupBy("filename").agg(F.min("file_id").alias("claimant"))
        moves = files.join(snapshot(min_file_ids), "filename").select(
            "filepath", target.alias("target"), fallback_path.alias("spare_target")
        )
        return move_files(moves, self.root, displace=replace).select(
            "filepath", "final_path"
        )
