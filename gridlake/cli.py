"""The ``gridlake`` command: one subcommand for each job on a lakehouse and its inbox."""

from __future__ import annotations

import logging
import posixpath
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridlake.operators.prefix import assign_ordered_ids
from gridlake.plans import bronze, exports, gold, medallion, silver, upkeep
from gridlake.plans.database import DatabaseLayers, DatabaseTables
from gridlake.reports import REPORT_NAMES, run_report
from gridlake.runtime import (
    RECOMMENDED_SETTINGS,
    set_default_jvm_property,
    qualify_path,
    temporary_snapshots,
)
from gridlake.schema import READING_COLUMNS
from gridlake.sources.csv_records import by_header
from gridlake.sources.csv_tables import write_csv
from gridlake.sources.database import SETTINGS_PREFIX, Database
from gridlake.sources.inbox import Inbox
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.senders import Manifest, SenderResolver, SingleGrid
from gridlake.sources.topics import FolderTopic, KafkaTopic, Topic
from gridlake.sources.workbooks import WorkbookFolder
from gridlake.streaming.inbox import Refresh, follow_inbox, sweep_inbox
from gridlake.streaming.notices import publish_inbox_notices, consume_notices

DEFAULT_SETTINGS = RECOMMENDED_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.log.level": "WARN",
}


@dataclass
class JobContext:
    """Parsed CLI arguments and the resources they configure. Paths are relative to ``--root``."""

    spark: SparkSession
    args: Namespace

    @cached_property
    def root(self) -> str:
        return qualify_path(self.spark, self.args.root)

    @cached_property
    def lake(self) -> Lakehouse:
        return Lakehouse(self.spark, self.path("lake"), self.args.prefix)

    @cached_property
    def database(self) -> DatabaseLayers | None:
        if not self.args.database:
            return None
        if not self.spark.conf.get(f"{SETTINGS_PREFIX}url", None):
            raise SystemExit(f"--database needs the setting {SETTINGS_PREFIX}url.")
        tables = DatabaseTables().with_prefix(self.args.prefix)
        return DatabaseLayers(Database.from_settings(self.spark), tables)

    @property
    def layers(self) -> Lakehouse | DatabaseLayers:
        return self.database or self.lake

    @property
    def refresh(self) -> Refresh:
        return (
            self.database.propagate_load if self.database else medallion.propagate_load
        )

    @cached_property
    def senders(self) -> SenderResolver:
        if self.args.manifest:
            return Manifest(self.spark.read.parquet(self.path(self.args.manifest)))
        return SingleGrid(self.args.grid)

    @property
    def inbox(self) -> Inbox:
        return Inbox(self.spark, self.root, self.senders)

    @property
    def workbooks(self) -> WorkbookFolder:
        return WorkbookFolder(self.spark, self.path(self.args.workbooks), self.senders)

    @property
    def topic(self) -> Topic:
        if self.args.kafka:
            return KafkaTopic(self.spark, self.args.kafka, self.args.topic)
        return FolderTopic(self.spark, self.path(f"topics/{self.args.topic}"))

    def path(self, relative_path: str) -> str:
        return posixpath.join(self.root, relative_path)


def init(job: JobContext) -> None:
    """Create the bronze, silver and gold layers if they don't exist."""
    job.layers.create_layers()


def convert(job: JobContext) -> DataFrame:
    """Convert workbooks to CSV files, and list those that can't be read."""
    output_dir = job.path(job.args.csv_folder)
    return exports.convert_workbooks(
        job.lake, job.workbooks, output_dir, with_ids=False
    ).unreadable


def split(job: JobContext) -> DataFrame:
    """Split the records of CSV files into consecutive parts."""
    _, records = job.inbox.read(job.args.path)
    rows = records.filter("record_no > 0").select("filepath", "record_no", *by_header())
    numbered_rows = assign_ordered_ids(rows, ["filepath", "record_no"], "seq", after=0)
    output_dir = job.path(job.args.csv_folder)
    parts = exports.export_in_parts(
        numbered_rows, output_dir, job.args.parts, READING_COLUMNS
    )
    return parts.groupBy("part_name").count().orderBy("part_name")


def ingest(job: JobContext) -> DataFrame:
    """Append CSV files to bronze. With --strict, overwrite bronze and map columns by position."""
    load = bronze.replace_with_files if job.args.strict else bronze.append_files
    return load(job.lake, job.inbox, job.args.path).groupBy("status").count()


def build_silver(job: JobContext) -> None:
    """Rebuild silver from all of bronze."""
    raw_readings = job.lake.raw_readings.read()
    if job.args.strict:
        silver.recreate_strict_silver(
            job.lake, raw_readings, silver.validate_batches(job.lake, raw_readings)
        )
    else:
        silver.rebuild_silver(job.lake, raw_readings)


def build_gold(job: JobContext) -> None:
    """Rebuild the three gold tables from silver."""
    build = gold.recreate_strict_gold if job.args.strict else gold.rebuild_gold
    build(job.lake, job.lake.readings.read())


def append(job: JobContext) -> DataFrame:
    """Append CSV files to bronze, rebuild silver and gold, and list the rejected files."""
    if job.database:
        return job.database.append_files(job.lake, job.inbox, job.args.path)
    return medallion.append_and_refresh(
        job.lake, job.inbox, job.args.path
    ).rejected_files


def rebuild(job: JobContext) -> DataFrame:
    """Rebuild all layers from workbooks in strict mode and report row counts."""
    medallion.rebuild_from_workbooks(
        job.lake, job.workbooks, job.path(job.args.csv_folder)
    )
    return job.lake.row_counts()


def replace(job: JobContext) -> DataFrame:
    """Rebuild all layers from CSV files in strict mode and report row counts."""
    if job.database:
        job.database.replace_with_files(job.lake, job.inbox, job.args.path)
    else:
        medallion.rebuild_from_files(job.lake, job.inbox, job.args.path)
    return job.layers.row_counts()


def watch(job: JobContext) -> StreamingQuery:
    """Load and archive the files that land in the inbox, keeping all layers current."""
    return follow_inbox(job.lake, job.inbox, job.args.every, refresh=job.refresh)


def sweep(job: JobContext) -> DataFrame:
    """Load and archive all files in the inbox, including failed or previously seen files."""
    files = sweep_inbox(job.lake, job.inbox, refresh=job.refresh)
    return files.select("filepath", "status", "rows_appended")


def produce(job: JobContext) -> StreamingQuery:
    """Publish a notification for each file that lands in the inbox."""
    return publish_inbox_notices(job.lake, job.inbox, job.topic, job.args.every)


def consume(job: JobContext) -> StreamingQuery:
    """Load and archive the files referenced by notifications, keeping all layers current."""
    messages = job.topic.subscribe()
    return consume_notices(
        job.lake, messages, job.inbox, job.args.every, refresh=job.refresh
    )


def repair(job: JobContext) -> None:
    """Repair quarantined rows that have an unambiguous fix, and merge them into silver and gold."""
    silver.merge_repairs(job.lake)
    gold.refresh_gold(job.lake)


def compact(job: JobContext) -> DataFrame:
    """Compact small files in silver, and completed loads in bronze and the audit tables."""
    target_bytes = job.args.file_mb * 1024**2
    if job.lake.readings.exists():
        upkeep.compact_silver(job.lake, target_bytes, job.args.months)
    return upkeep.compact_loads(job.lake, target_bytes)


def withdraw(job: JobContext) -> DataFrame:
    """Remove batches from bronze and roll back their changes to silver and gold."""
    batches = job.spark.createDataFrame(
        [(batch_id,) for batch_id in job.args.batch_ids], "batch_id long"
    )
    return upkeep.withdraw_batches(job.lake, batches).groupBy("is_replaced").count()


def counts(job: JobContext) -> DataFrame:
    """Count the rows of the five data tables."""
    return job.layers.row_counts()


def truncate(job: JobContext) -> DataFrame | None:
    """Truncate the five data tables, preserving their schemas."""
    return job.layers.truncate()


def sql(job: JobContext) -> DataFrame:
    """Run SQL over the layers, such as: SELECT * FROM gold_monthly_demand_summary"""
    return job.lake.sql(job.args.text)


def report(job: JobContext) -> DataFrame:
    """Run a report or a quality check on the stored tables."""
    return run_report(job.lake, job.args.name)


ARGUMENTS = {
    "workbooks": {"help": "an xlsx file or a folder of them"},
    "csv_folder": {
        "help": "the folder to write CSV files to, replacing an earlier export"
    },
    "path": {
        "nargs": "?",
        "help": "a CSV file or a folder of them (default: the inbox)",
    },
    "text": {"help": "a Spark SQL query"},
    "name": {"choices": REPORT_NAMES, "metavar": "name", "help": "one of: %(choices)s"},
    "batch_ids": {
        "type": int,
        "nargs": "+",
        "help": "the loads; a file's is its file_id",
    },
    "--file-mb": {
        "type": int,
        "default": 128,
        "help": "the size that files are to have",
    },
    "--months": {
        "type": int,
        "nargs": "+",
        "metavar": "YYYYMM",
        "help": "only these of silver",
    },
    "--parts": {"type": int, "default": 3},
    "--strict": {"action": "store_true", "help": "apply the strict rules"},
    "--database": {"action": "store_true", "help": "the layers are in a JDBC database"},
    "--every": {"help": "keep polling at this interval, such as '30 seconds'"},
    "--kafka": {
        "metavar": "SERVERS",
        "help": "use these brokers instead of a folder as topic",
    },
    "--topic": {"default": "file-notices"},
    "--output": {
        "help": "write the whole result to this folder as CSV instead of showing it"
    },
}
COMMANDS: dict[str, tuple[Callable[[JobContext], object], list[str]]] = {
    "init": (init, ["--database"]),
    "convert": (convert, ["workbooks", "csv_folder"]),
    "split": (split, ["path", "csv_folder", "--parts"]),
    "ingest": (ingest, ["path", "--strict"]),
    "silver": (build_silver, ["--strict"]),
    "gold": (build_gold, ["--strict"]),
    "append": (append, ["path", "--database"]),
    "rebuild": (rebuild, ["workbooks", "csv_folder"]),
    "replace": (replace, ["path", "--database"]),
    "watch": (watch, ["--every", "--database"]),
    "sweep": (sweep, ["--database"]),
    "produce": (produce, ["--every", "--kafka", "--topic"]),
    "consume": (consume, ["--every", "--kafka", "--topic", "--database"]),
    "repair": (repair, []),
    "compact": (compact, ["--file-mb", "--months"]),
    "withdraw": (withdraw, ["batch_ids"]),
    "counts": (counts, ["--database"]),
    "truncate": (truncate, ["--database"]),
    "sql": (sql, ["text", "--output"]),
    "report": (report, ["name", "--output"]),
}


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the global options and the subcommand."""
    parser = ArgumentParser(prog="gridlake", description=__doc__.replace("``", ""))
    parser.add_argument(
        "--root", default=".", help="the folder of the lakehouse and the inbox"
    )
    parser.add_argument(
        "--prefix", default="", help="a prefix for the names of the layers"
    )
    parser.add_argument(
        "--grid", type=int, default=0, help="the grid that all files come from"
    )
    parser.add_argument(
        "--manifest", help="Parquet rows of filepath, file_id and grid_id"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler, output=None, database=False)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command in the given Spark session, and show or write its result."""
    job = JobContext(spark, args)
    with temporary_snapshots(spark):
        result = args.function(job)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif args.output:
            write_csv(result, job.path(args.output))
        elif result is not None:
            result.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. The Hive catalog persists table metadata between runs."""
    args = parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridlake").setLevel(logging.INFO)
    settings = DEFAULT_SETTINGS | dict(setting.split("=", 1) for setting in args.conf)
    builder = SparkSession.builder.appName("gridlake").config(map=settings)
    # The producer uses no tables, and an embedded metastore allows only one process at a time.
    if args.function is not produce:
        builder = builder.enableHiveSupport()
    with builder.getOrCreate() as spark:
        if (root := qualify_path(spark, args.root)).startswith("file:"):
            # Store the embedded metastore with the tables, regardless of the working directory.
            set_default_jvm_property(
                spark, "derby.system.home", root.removeprefix("file:")
            )
        try:
            run(spark, args)
        except (AnalysisException, FileExistsError, FileNotFoundError) as error:
            raise SystemExit(
                f"gridlake: {str(error).strip().splitlines()[0]}"
            ) from error
