"""Layers and their partitioned Parquet tables in the session catalog.

Plain Parquet has no transactions, so each table assumes one writer at a time. All writes except
:meth:`Table.append` are idempotent and safe to retry after a failure.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructField

from gridlake.runtime import run_concurrently, parallelism, qualify_path
from gridlake.sources.layouts import (
    DAY_INDEX,
    FIRST_LOAD,
    LOAD_ID,
    MERGED_FROM,
    MONTH_PARTITION,
    UNPARTITIONED,
    Days,
    TableLayout,
)

# Writes split each month partition by grid hash, with one slice per this many cluster cores.
CORES_PER_SLICE = 32


@dataclass(frozen=True)
class Layer:
    """A catalog database whose tables are stored under ``location``."""

    spark: SparkSession
    name: str
    location: str

    def create(self) -> None:
        """Create the layer's database if it doesn't exist."""
        location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION '{location}'"
        )

    def require_own(self) -> None:
        """Raise ValueError if a database with this name exists at a different location."""
        if not self.spark.catalog.databaseExists(self.name):
            return
        catalog_location = unquote(
            self.spark.catalog.getDatabase(self.name).locationUri
        )
        if qualify_path(self.spark, catalog_location) != qualify_path(
            self.spark, self.location
        ):
            raise ValueError(
                f"The database {self.name} lies in {catalog_location}, not in {self.location}. "
                "Give this lakehouse a prefix of its own."
            )

    def recreate(self) -> None:
        """Drop the layer and all its tables, then recreate it empty."""
        self.require_own()
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.name} CASCADE")
        self.create()

    def table(self, name: str, layout: TableLayout = UNPARTITIONED) -> Table:
        """Return a handle to a table in this layer. The table need not exist yet."""
        return Table(self, f"{self.name}.{name}", layout)


@dataclass(frozen=True)
class Table:
    """A managed table that is created on first write and supports additive schema evolution."""

    layer: Layer
    name: str
    layout: TableLayout

    @property
    def spark(self) -> SparkSession:
        return self.layer.spark

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table. ``predicate`` filters :meth:`stored`, so it can prune on hidden columns."""
        df = self.stored()
        if predicate is not None:
            df = df.filter(predicate)
        if self.layout.by_load and FIRST_LOAD in df.columns:
            df = df.withColumn(LOAD_ID, coalesce(FIRST_LOAD, LOAD_ID)).drop(
                FIRST_LOAD, MERGED_FROM
            )
        return df.drop(*self.layout.hidden_columns)

    def stored(self) -> DataFrame:
        """Read the table with hidden columns. For compacted loads, ``load_id`` is the partition."""
        df = self.spark.table(self.name)
        if (
            self.layout.by_load
            and MERGED_FROM in df.columns
            and (hidden_loads := self._unseen_loads())
        ):
            return df.filter(~col(LOAD_ID).isin(hidden_loads))
        return df

    def read_partitions(self, partitions: Sequence[int]) -> DataFrame:
        """Read the given month or bucket partitions."""
        return self.read(col(self.layout.partition).isin(*partitions))

    def read_days(self, days: Days) -> DataFrame:
        """Read the given date ranges. Requires a :meth:`~TableLayout.by_month_and_day` layout."""
        return self.read(
            col(MONTH_PARTITION).isin(*days.months) & days.include(DAY_INDEX)
        )

    def partitions(self) -> set:
        """Return the existing top-level partition values: months, buckets or load IDs."""
        specs = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if self.exists()
            else []
        )
        values = {spec.split("/")[0].partition("=")[2] for (spec,) in specs}
        return set(map(int, values)) if self.layout.partition else values

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct top-level partition values of ``rows``, sorted."""
        return sorted(
            rows.selectExpr(
                f"collect_set({self.layout.expression or LOAD_ID})"
            ).first()[0]
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read a single load. Only works until the load is compacted with others."""
        return self.read(col(LOAD_ID) == load_id).drop(LOAD_ID)

    def has_load(self, load_id: str) -> bool:
        """Return whether the load's partition contains any rows."""
        return self.exists() and not self.read_load(load_id).isEmpty()

    def prepare_for(self, rows: DataFrame) -> None:
        """Create the table from the schema of ``rows``, or add any missing columns."""
        columns = list(self._with_hidden_columns(rows).schema)
        if self.exists():
            existing_names = self.spark.table(self.name).columns
            if new_columns := [
                column for column in columns if column.name not in existing_names
            ]:
                self._alter(f"ADD COLUMNS ({_columns_to_ddl(new_columns)})")
            return
        self.layer.create()
        statement = (
            f"CREATE TABLE {self.name} ({_columns_to_ddl(columns)}) USING parquet"
        )
        if partition_columns := ", ".join(self.layout.partition_columns):
            statement += f" PARTITIONED BY ({partition_columns})"
            statement += " OPTIONS (partitionOverwriteMode 'dynamic')"
        self.spark.sql(statement)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name and filling missing columns with null."""
        self._insert(rows)

    def overwrite(
        self, rows: DataFrame, only_after: Callable[[], object] | None = None
    ) -> None:
        """Overwrite the data and schema. If writing ``rows`` fails, the old table is left intact.

        ``only_after`` runs while the rows are staged and must succeed before the table is replaced.
        """
        if not (self.exists() or only_after):
            _drop(self._draft, self._pending)
            self._insert(rows)
            return
        _drop(self._draft)
        run_concurrently(
            self.spark, lambda: self._draft._insert(rows), *filter(None, [only_after])
        )
        self._draft._set_property("approved", "true")
        _drop(self._pending, self)
        self._adopt_draft()

    def write_load(self, rows: DataFrame, load_id: str) -> None:
        """Write ``rows`` as one load, overwriting the output of any earlier attempt."""
        self._insert(rows.withColumn(LOAD_ID, lit(load_id)), overwrite=True)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Sequence = (),
        files: Mapping[int, int] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop the rest of ``partitions``.

        A failure mid-write may leave some partitions empty, so ``rows`` must come from other
        tables. ``files`` maps each partition to its target file count.
        """
        self._insert(rows, overwrite=True, files=files)
        if partitions:
            self.drop_partitions(
                sorted(set(partitions) - set(self.partitions_of(rows)))
            )

    def drop_partitions(self, partitions: Sequence[int | str]) -> None:
        """Drop the given month, bucket or load partitions if they exist."""
        column = self.layout.partition_columns[0]
        specs = ", ".join(f"PARTITION ({column} = {value!r})" for value in partitions)
        if specs and self.exists():
            self._alter(f"DROP IF EXISTS {specs}")

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitions: Sequence,
        files: Mapping[int, int] | None = None,
    ) -> None:
        """Replace the contents of ``partitions`` with ``rows``, which may come from this table.

        The rows are staged first, so :meth:`recover` can complete an interrupted rewrite. A
        compaction, which only changes the number of ``files``, also verifies the staged copy.
        """
        _drop(self._pending)
        self._pending.append(rows)
        if files:
            require_same_rows(self._pending.read(), rows)
        plan = [list(partitions), list((files or {}).items())]
        self._pending._set_property("replaces", json.dumps(plan))
        self._apply_pending()

    def delete(self, keys_df: DataFrame, key: str) -> None:
        """Delete rows whose ``key`` is in ``keys_df``, rewriting only the affected partitions."""
        self.recover()
        df = self.stored().drop(*self.layout.hidden_columns)
        if partitions := self.partitions_of(df.join(keys_df, key, "left_semi")):
            affected_df = df.filter(
                col(self.layout.partition_columns[0]).isin(partitions)
            )
            self.rewrite_partitions(
                affected_df.join(keys_df, key, "left_anti"), partitions
            )

    def begin_merge(self, merged_id: str) -> None:
        """Hide a new partition from readers while multiple loads are compacted into it."""
        self.prepare_for(
            self.stored().withColumns({FIRST_LOAD: lit(""), MERGED_FROM: lit("")})
        )
        self._set_property("merging", f"begun:{merged_id}")

    def commit_merge(self, merged_id: str) -> None:
        """Atomically switch readers to the compacted partition, then drop its source partitions."""
        self._set_property("merging", f"committed:{merged_id}")
        self.recover()

    def recover(self) -> None:
        """Complete an interrupted overwrite, rewrite or compaction whose data was fully staged."""
        if (
            self._draft.exists()
            and not self.exists()
            and self._draft._property("approved")
        ):
            self._adopt_draft()
        if self._pending.exists():
            self._apply_pending()
        if (
            self.layout.by_load
            and self.exists()
            and (hidden_loads := self._unseen_loads())
        ):
            self.drop_partitions(hidden_loads)
            self._set_property("merging", "")

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing existing rows that match on ``keys``.

        Only partitions with matching keys are rewritten; the others are appended to. If the subset
        of ``rows`` with existing keys is already known, pass it as ``replacing``. ``rows`` is
        evaluated multiple times and must not be derived from this table.
        """
        self.recover()
        if self.exists():
            keys = list(keys)
            if replacing is None:
                existing_df = self.read_partitions(self.partitions_of(rows))
                replacing = existing_df.join(rows, keys, "left_semi")
            if partitions := self.partitions_of(replacing):
                needs_rewrite = expr(self.layout.expression).isin(*partitions)
                unchanged_df = self.read_partitions(partitions).join(
                    replacing, keys, "left_anti"
                )
                merged_df = unchanged_df.unionByName(
                    rows.filter(needs_rewrite), allowMissingColumns=True
                )
                self.rewrite_partitions(merged_df, partitions)
                rows = rows.filter(~needs_rewrite)
        self.append(rows)

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        _drop(self._pending)
        self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def drop(self) -> None:
        """Drop the table and its staging tables if they exist."""
        _drop(self._draft, self._pending, self)

    @property
    def _draft(self) -> Table:
        """The staging table for a full overwrite."""
        return Table(self.layer, f"{self.name}_draft", self.layout)

    @property
    def _pending(self) -> Table:
        """The staging table for a partition rewrite."""
        return Table(self.layer, f"{self.name}_pending", UNPARTITIONED)

    def _adopt_draft(self) -> None:
        self._draft._alter(f"RENAME TO {self.name}")
        if self.layout.partition_columns:
            # Some catalogs don't update partition locations when a table is renamed.
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def _apply_pending(self) -> None:
        """Apply or discard a staged rewrite. ``replaces`` is set only once staging is complete."""
        if plan := self._pending._property("replaces"):
            partitions, files = json.loads(plan)
            self.replace_partitions(self._pending.read(), partitions, dict(files))
        _drop(self._pending)

    def _unseen_loads(self) -> list[str]:
        """Return the load partitions that hold duplicate rows during a compaction."""
        state, _, merged_id = self._property("merging").partition(":")
        if state != "committed":
            return [merged_id] if merged_id else []
        merged_df = self.spark.table(self.name).filter(col(LOAD_ID) == merged_id)
        return merged_df.select(collect_set(MERGED_FROM)).first()[0]

    def _property(self, name: str) -> str:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            name, ""
        )

    def _set_property(self, name: str, value: str) -> None:
        self._alter(f"SET TBLPROPERTIES ({name} = '{value}')")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _with_hidden_columns(self, rows: DataFrame) -> DataFrame:
        hidden = self.layout.hidden_columns
        return rows.withColumns(
            {name: expr(expression) for name, expression in hidden.items()}
        )

    def _insert(
        self,
        rows: DataFrame,
        *,
        overwrite: bool = False,
        files: Mapping[int, int] | None = None,
    ) -> None:
        self.prepare_for(rows)
        rows = self._dealt_out(self._with_hidden_columns(rows), files)
        input_columns = set(rows.columns)
        rows = rows.selectExpr(
            *(
                (
                    f"`{column.name}`"
                    if column.name in input_columns
                    else f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                )
                for column in self.spark.table(self.name).schema
            )
        )
        if self.layout.sort_by:
            rows = rows.sortWithinPartitions(
                *self.layout.partition_columns, *self.layout.sort_by
            )
        rows.write.insertInto(self.name, overwrite=overwrite)
        self.spark.catalog.refreshTable(self.name)

    def _dealt_out(self, rows: DataFrame, files: Mapping[int, int] | None) -> DataFrame:
        """Repartition ``rows`` by output file, using a single shuffle and no sampling."""
        layout = self.layout
        if files:
            offsets_and_counts = (
                list(accumulate(files.values())),
                list(files.values()),
            )
            end_offset, num_files = (
                map_from_arrays(lit(list(files)), lit(values))[col(layout.partition)]
                for values in offsets_and_counts
            )
            file_index = end_offset - 1 - pmod(F.hash(*layout.sort_by), num_files)
            return rows.repartitionById(sum(files.values()), file_index)
        # Unlike repartition, rebalance lets Spark split a large partition over many tasks.
        if (
            layout.spread_by
            and (num_slices := parallelism(self.spark) // CORES_PER_SLICE) > 1
        ):
            sliced_df = rows.withColumn(
                "_slice", pmod(F.hash(layout.spread_by), num_slices)
            )
            return sliced_df.hint("rebalance", layout.partition, "_slice")
        return rows.hint("rebalance", layout.partition) if layout.partition else rows


def require_same_rows(copy: DataFrame, original: DataFrame) -> None:
    """Raise RuntimeError if the row counts or checksums (sums of row hashes) differ."""
    row_hash = xxhash64(*(f"`{name}`" for name in original.columns)).cast("decimal(38)")
    actual, expected = (
        df.agg(count("*"), F.sum(row_hash)).first() for df in (copy, original)
    )
    if actual != expected:
        raise RuntimeError(
            f"A copy of {expected[0]} rows differs from them; it has {actual[0]} rows."
        )


def _drop(*tables: Table) -> None:
    for table in tables:
        if table.exists():
            table.spark.sql(f"DROP TABLE {table.name}")


def _columns_to_ddl(columns: Sequence[StructField]) -> str:
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in columns
    )
