"""Parallel JDBC reads and writes for relational database tables.

A task that fails after committing but before reporting success is retried and writes duplicates.
Tasks therefore write only to a staging table, which is validated, repaired and then published in a
single transaction. This requires a database that can roll back ``DROP TABLE``, such as PostgreSQL.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, percentile_approx, spark_partition_id

from gridlake.functions.numeric import finite
from gridlake.runtime import (
    run_concurrently,
    set_default_jvm_property,
    hadoop_path,
    new_scratch_path,
    clone_session,
    snapshot,
    temporary_snapshots,
)

SETTINGS_PREFIX = "spark.gridlake.jdbc."
WRITE_ATTEMPTS = 10

_DEFAULT_PROPERTIES = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}
_CATALOG = "layers_database"
_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_PART_COLUMN = "staged_part"


class _StagingTable(NamedTuple):
    """Name, SQL column list and row count of a validated staging table."""

    table: str
    columns: str
    rows: int


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are Spark's JDBC options, such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    quote: str = '"'

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """The database that ``spark.gridlake.jdbc.url`` names, with its sibling settings.

        A local session without that setting gets a new :meth:`embedded` database.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return cls.embedded(spark)
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create a Derby database in scratch storage for local runs. Only this JVM can access it."""
        if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors reach."
            )
        filesystem, path = hadoop_path(spark, new_scratch_path(spark, "database"))
        filesystem.mkdirs(path)
        folder = path.toUri().getPath()
        set_default_jvm_property(
            spark, "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{folder}/data;create=true")

    def create_schemas(self, names: Iterable[str]) -> None:
        """Create each schema if it doesn't exist."""
        session = self._catalog_session()
        for name in names:
            session.sql(f"CREATE NAMESPACE IF NOT EXISTS {_CATALOG}.`{name}`")

    def existing(self, tables: Iterable[str]) -> list[str]:
        """Return the subset of ``tables`` that exist in the database."""
        catalog = self._catalog_session().catalog
        return [table for table in tables if catalog.tableExists(f"{_CATALOG}.{table}")]

    def count(self, table: str) -> int:
        """Return the row count, pushing the query down to the database."""
        return self._query(f"SELECT COUNT(*) AS n FROM {self._quoted(table)}")[0][0]

    def truncate(self, table: str) -> None:
        """Delete all rows without dropping the table."""
        empty_df = self._read_ranges(table, None).limit(0)
        writer = empty_df.write.option("truncate", True)
        writer.jdbc(self.url, self._quoted(table), "overwrite", self._options())

    def append(
        self, table: str, df: DataFrame, replace_where: tuple[str, int] | None = None
    ) -> None:
        """Append ``df`` atomically, creating the table if it doesn't exist.

        ``replace_where`` is a ``(column, value)`` pair matching any rows from an earlier attempt.
        They are deleted first, which makes retries idempotent.
        """
        is_new = not self.existing([table])
        with self._staging({table: df}) as staged, self._transaction() as execute:
            if is_new:
                self._create(execute, table, staged[table])
            elif replace_where:
                column = self._quoted(replace_where[0])
                value = replace_where[1]
                execute(f"DELETE FROM {self._quoted(table)} WHERE {column} = {value:d}")
            self._publish(execute, table, staged[table])

    def overwrite(
        self, table: str, df: DataFrame, required: Sequence[str] = ()
    ) -> None:
        """Atomically replace a table's data and schema. ``required`` columns become NOT NULL."""
        self.overwrite_all({table: df}, required)

    def overwrite_all(
        self, tables: Mapping[str, DataFrame], required: Sequence[str] = ()
    ) -> None:
        """:meth:`overwrite` several tables in one transaction, so they change together."""
        existing_tables = self.existing(tables)
        with self._staging(tables) as staged, self._transaction() as execute:
            for table in tables:
                if table in existing_tables:
                    execute(f"DROP TABLE {self._quoted(table)}")
                self._create(execute, table, staged[table], required)
                self._publish(execute, table, staged[table])

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a full table, range-partitioned on an integer, date or timestamp column.

        ``partition_column`` is first scanned in equal-width ranges. Its quantiles then become the
        partition bounds, so each connection reads a similar number of rows even with skewed data.
        """
        column = self._quoted(partition_column)
        steps = range(1, self.connections)
        bounds_query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self._quoted(table)}"
        ((low, high),) = self._query(bounds_query)
        if low == high or not steps:
            return self._read_ranges(table, None)
        uniform_bounds = [
            low + (high - low) * step // self.connections for step in steps
        ]
        quantiles = percentile_approx(
            partition_column, [step / self.connections for step in steps], 1000
        )
        bounds = (
            self._read_ranges(table, _build_range_predicates(column, uniform_bounds))
            .agg(quantiles)
            .first()[0]
        )
        return self._read_ranges(table, _build_range_predicates(column, bounds))

    def _read_ranges(self, table: str, predicates: list[str] | None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            self._quoted(table),
            predicates=predicates,
            properties=self._options(),
        )

    def _catalog_session(self) -> SparkSession:
        """Clone the session with the database as a catalog, for DDL and metadata queries."""
        key = f"spark.sql.catalog.{_CATALOG}"
        options = {"url": self.url, **self.properties}
        settings = {f"{key}.{name}": value for name, value in options.items()}
        return clone_session(self.spark, {key: _CATALOG_CLASS, **settings})

    @contextmanager
    def _staging(
        self, tables: Mapping[str, DataFrame]
    ) -> Iterator[dict[str, _StagingTable]]:
        """Yield a validated staging table for each target table, and drop them on exit."""
        staging_names = [f"{table}_{uuid.uuid4().hex[:12]}" for table in tables]
        try:
            with temporary_snapshots(self.spark):
                jobs = (
                    partial(self._stage, *args)
                    for args in zip(staging_names, tables.values())
                )
                staged = run_concurrently(self.spark, *jobs)
            yield dict(zip(tables, staged))
        finally:
            for name in self.existing(staging_names):
                with self._transaction() as execute:
                    execute(f"DROP TABLE {self._quoted(name)}")

    def _stage(self, table: str, df: DataFrame) -> _StagingTable:
        """Snapshot ``df`` at full parallelism and stage it, retrying partitions on count mismatch."""
        # Not every database supports NaN and infinity.
        finite_columns = {
            name: finite(name) for name, dtype in df.dtypes if dtype == "double"
        }
        snapshot_df = pending_df = snapshot(
            df.withColumns({**finite_columns, _PART_COLUMN: spark_partition_id()})
        )
        expected_counts = dict(snapshot_df.groupBy(_PART_COLUMN).count().collect())
        name = self._quoted(table)
        part_column = self._quoted(_PART_COLUMN)
        for _ in range(WRITE_ATTEMPTS):
            self._write(table, pending_df)
            actual_counts = dict(
                self._query(
                    f"SELECT {part_column}, COUNT(*) AS n FROM {name} GROUP BY {part_column}"
                )
            )
            if not (
                mismatched_ids := [
                    pid
                    for pid in expected_counts
                    if actual_counts.get(pid) != expected_counts[pid]
                ]
            ):
                return _StagingTable(
                    table,
                    ", ".join(map(self._quoted, df.columns)),
                    sum(expected_counts.values()),
                )
            with self._transaction() as execute:
                execute(
                    f"DELETE FROM {name} WHERE {part_column} IN ({', '.join(map(str, mismatched_ids))})"
                )
            pending_df = snapshot_df.filter(col(_PART_COLUMN).isin(mismatched_ids))
        raise RuntimeError(
            f"{table} keeps getting other rows than those that were written to it."
        )

    def _write(self, table: str, df: DataFrame) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, self._quoted(table), "append", self._options())

    def _create(
        self,
        execute: Callable[[str], int],
        table: str,
        staged: _StagingTable,
        required: Sequence[str] = (),
    ) -> None:
        target = self._quoted(table)
        source = self._quoted(staged.table)
        execute(
            f"CREATE TABLE {target} AS SELECT {staged.columns} FROM {source} WITH NO DATA"
        )
        for column in required:
            execute(
                f"ALTER TABLE {target} ALTER COLUMN {self._quoted(column)} SET NOT NULL"
            )

    def _publish(
        self, execute: Callable[[str], int], table: str, staged: _StagingTable
    ) -> None:
        query = f"SELECT {staged.columns} FROM {self._quoted(staged.table)}"
        if (
            execute(f"INSERT INTO {self._quoted(table)} ({staged.columns}) {query}")
            != staged.rows
        ):
            raise RuntimeError(
                f"A lost task wrote to {staged.table} after it was checked."
            )

    @contextmanager
    def _transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that runs SQL and returns the affected row count. Roll back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeLargeUpdate
                connection.commit()
            finally:
                connection.rollback()

    def _query(self, query: str) -> list[Row]:
        df = self.spark.read.jdbc(
            self.url, f"({query}) AS summary", properties=self._options()
        )
        return df.collect()

    def _quoted(self, name: str) -> str:
        parts = (part.replace(self.quote, self.quote * 2) for part in name.split("."))
        return ".".join(f"{self.quote}{part}{self.quote}" for part in parts)

    def _options(self) -> dict[str, str]:
        return {**_DEFAULT_PROPERTIES, **self.properties}


def _build_range_predicates(
    column: str, split_points: Iterable[int | date]
) -> list[str]:
    """Build disjoint range predicates. The outer ranges are unbounded; the first includes nulls."""
    bounds = [
        str(point) if isinstance(point, int) else f"'{point}'"
        for point in sorted(set(split_points))
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(bounds)
        ),
        f"{column} >= {bounds[-1]}",
    ]
