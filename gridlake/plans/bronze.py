"""Ingest CSV files into bronze and record the load status of each file."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    size,
    when,
)

from gridlake.functions.parsing import has_invalid_measure
from gridlake.operators.dedup import deduplicate_by_key
from gridlake.runtime import broadcast_if_small, snapshot, temporary_snapshots
from gridlake.schema import (
    DELIVERY,
    EXTRA_FIELDS,
    GRID,
    MEASURES,
    READING_COLUMNS,
    TIME,
)
from gridlake.sources.csv_records import by_header, by_position, extra_fields
from gridlake.sources.inbox import Inbox
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.layouts import new_load_id

RECORD_COLUMNS = ("file_id", "record_no", GRID, *READING_COLUMNS)

LOADED = "loaded"
IGNORED = "ignored"
MISSING = "missing"
UNKNOWN_SENDER = "unknown_sender"
NO_TIME_COLUMN = "no_time_column"
INVALID_MEASURE = "junk_measure"
WRONG_FIELD_COUNT = "wrong_field_count"
UNREADABLE = "unreadable"
INVALID_ROWS = "invalid_rows"

# Uniquely identifies a file in far fewer bytes per record than its path.
FILE_KEY = [DELIVERY, "file_id"]


class FileValidationResult(NamedTuple):
    """The ``status`` and ``rows_appended`` of each file, and the rows of the valid files."""

    status: DataFrame
    rows: DataFrame


def identify_files(
    lake: Lakehouse, inbox: Inbox, files: DataFrame, *, is_new_delivery: bool = False
) -> DataFrame:
    """Assign each file its sender, its file id, and the current or next ``delivery`` number."""
    delivery = lit(lake.ledger.last_delivery + is_new_delivery).cast("long")
    return inbox.senders.identify(files, lake.last_file_id()).withColumn(
        DELIVERY, delivery
    )


def validate_by_header(inbox: Inbox, files: DataFrame) -> FileValidationResult:
    """Validate identified ``files``, mapping fields to columns by each file's header.

    Each file is deduplicated by raw timestamp string, keeping the first record, and its unknown
    columns go to ``extra_fields``. The whole file is rejected if it has no time column or still
    has an invalid measure after deduplication.
    """
    is_invalid = (col("record_no") > 0) & has_invalid_measure(MEASURES)
    rejection_reason = when(~array_contains("header", TIME), NO_TIME_COLUMN).when(
        is_invalid, INVALID_MEASURE
    )
    return _validate_files(
        files,
        _read_records_by_header(inbox, files),
        rejection_reason,
        _deduplicate_records,
    )


def validate_by_position(inbox: Inbox, files: DataFrame) -> FileValidationResult:
    """Validate ``files``, mapping fields to columns by position, without deduplication.

    The whole file is rejected if any data record has the wrong number of fields.
    """
    is_malformed = (col("record_no") > 0) & (size("fields") != len(READING_COLUMNS))
    records = _read_records(inbox, files, by_position())
    return _validate_files(
        files, records, when(is_malformed, WRONG_FIELD_COUNT), lambda df: df
    )


def append_rows(lake: Lakehouse, df: DataFrame) -> None:
    """Append raw string rows to bronze unchanged."""
    lake.raw_readings.write_load(df, new_load_id())


def append_files(
    lake: Lakehouse, inbox: Inbox, path: str | None = None, *, reject_junk: bool = True
) -> DataFrame:
    """Append pending files, or those at ``path``, as one delivery and return their status."""
    with temporary_snapshots(lake.spark):
        files = identify_files(lake, inbox, inbox.waiting(path), is_new_delivery=True)
        if reject_junk:
            return _write_validated_files(lake, validate_by_header(inbox, files))
        return _append_in_one_pass(lake, inbox, files)


def replace_with_files(
    lake: Lakehouse, inbox: Inbox, path: str | None = None
) -> DataFrame:
    """Recreate bronze from fixed-schema files and return their status."""
    with temporary_snapshots(lake.spark):
        files = identify_files(lake, inbox, inbox.waiting(path), is_new_delivery=True)
        validation = validate_by_position(inbox, files)
        lake.bronze.recreate()
        return _write_validated_files(lake, validation)


def record_file_status(
    lake: Lakehouse, status_df: DataFrame, load_id: str
) -> DataFrame:
    """Write and return the status of a load's files, and advance the file id high-water mark."""
    max_file_id, max_delivery = status_df.agg(F.max("file_id"), F.max(DELIVERY)).first()
    lake.ledger.note_files(
        max(max_file_id or 0, lake.last_file_id()), max_delivery or 0
    )
    lake.file_status.write_load(status_df, load_id)
    return lake.file_status.read_load(load_id)


def _write_validated_files(
    lake: Lakehouse, validation: FileValidationResult
) -> DataFrame:
    load_id = new_load_id()
    lake.raw_readings.write_load(validation.rows, load_id)
    return record_file_status(lake, validation.status, load_id)


def _append_in_one_pass(lake: Lakehouse, inbox: Inbox, files: DataFrame) -> DataFrame:
    """Append files in one pass, validating only their headers.

    Only files that produced no rows are read again, to determine their status.
    """
    load_id = new_load_id()
    records = _read_records_by_header(inbox, files)
    valid_records = records.filter(array_contains("header", TIME))
    lake.raw_readings.write_load(
        _add_ingestion_metadata(_deduplicate_records(_select_data_rows(valid_records))),
        load_id,
    )

    appended_rows = lake.raw_readings.read_load(load_id)
    row_counts = appended_rows.groupBy("file_id").agg(count("*").alias("rows_appended"))
    file_stats = snapshot(files.join(row_counts, "file_id", "left"))
    loaded_files = file_stats.filter("rows_appended > 0").withColumn(
        "status", lit(LOADED)
    )
    revalidated = validate_by_header(
        inbox, file_stats.filter("rows_appended IS NULL").drop("rows_appended")
    )
    return record_file_status(
        lake, revalidated.status.unionByName(loaded_files), load_id
    )


def _read_records(inbox: Inbox, files: DataFrame, columns: list[Column]) -> DataFrame:
    records = inbox.records(files.filter("file_id IS NOT NULL"))
    return records.select(*FILE_KEY, "record_no", GRID, "header", "fields", *columns)


def _read_records_by_header(inbox: Inbox, files: DataFrame) -> DataFrame:
    return _read_records(
        inbox, files, [*by_header(), extra_fields().alias(EXTRA_FIELDS)]
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    flagged_records = records.withColumn("is_header", col("record_no") == 0)
    # Spark sorts fastest when the first sort key has few ties, so file_id goes first.
    keys = ["file_id", TIME, DELIVERY, "is_header"]
    return deduplicate_by_key(flagged_records, keys, ["record_no"]).drop("is_header")


def _select_data_rows(records: DataFrame) -> DataFrame:
    return records.filter("record_no > 0").drop("header", "fields")


def _add_ingestion_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "file_id AS batch_id", "localtimestamp() AS received_at")


def _validate_files(
    files: DataFrame,
    records: DataFrame,
    rejection_reason: Column,
    dedup_fn: Callable[[DataFrame], DataFrame],
) -> FileValidationResult:
    """Check the records kept by ``dedup_fn`` for a ``rejection_reason``, then read the valid files.

    Validation needs only a few columns and materializes one row per file, so records are written
    only once, to the target table. An existing file always yields at least a header record, so a
    file without a validation result is reported as missing.
    """
    rejection_reason = when(isnull("header"), UNREADABLE).otherwise(rejection_reason)
    file_results = (
        dedup_fn(records.withColumn("fault", rejection_reason))
        .groupBy(FILE_KEY)
        .agg(F.max("fault").alias("fault"), expr("count_if(record_no > 0) AS records"))
    )
    status = (
        when(isnull("file_id"), UNKNOWN_SENDER)
        .when(isnull("records"), MISSING)
        .otherwise(coalesce("fault", lit(LOADED)))
    )
    is_valid = col("status") == LOADED
    status_df = snapshot(
        files.join(file_results, FILE_KEY, "left")
        .withColumn("status", status)
        .withColumn("rows_appended", when(is_valid, col("records")).otherwise(0))
        .drop("fault", "records")
    )
    rejected_files = broadcast_if_small(status_df.filter(~is_valid).select(FILE_KEY))
    valid_rows = dedup_fn(
        _select_data_rows(records).join(rejected_files, FILE_KEY, "left_anti")
    )
    return FileValidationResult(status_df, _add_ingestion_metadata(valid_rows))
