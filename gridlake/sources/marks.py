"""High-water marks that avoid a full table scan to find a maximum value."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from gridlake.runtime import hadoop_path


@dataclass(frozen=True)
class HighWaterMarks:
    """Named, monotonically increasing integers. Needs no catalog and assumes one writer per name.

    Each mark is an empty file called ``name=value``, so an update is a single atomic rename.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict[str, int]:
        filesystem, folder = hadoop_path(self.spark, self.folder)
        files = filesystem.listStatus(folder) if filesystem.exists(folder) else []
        entries = (file.getPath().getName().rpartition("=") for file in files)
        return dict(sorted((name, int(value)) for name, _, value in entries))

    def raise_to(self, values: Mapping[str, int]) -> None:
        """Advance each mark to the given value, creating it if missing. Marks never decrease."""
        current = self.read()
        for name, value in values.items():
            filesystem, new_path = hadoop_path(
                self.spark, f"{self.folder}/{name}={value}"
            )
            if name not in current:
                filesystem.create(new_path).close()
            elif value > current[name]:
                _, old_path = hadoop_path(
                    self.spark, f"{self.folder}/{name}={current[name]}"
                )
                if not filesystem.rename(old_path, new_path):
                    raise OSError(f"Could not raise the mark {name} in {self.folder}.")
