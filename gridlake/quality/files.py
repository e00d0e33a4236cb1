"""Quality checks for inbox files: header drift, column types, duplicates, notices and leftovers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    when,
)

from gridlake.functions.notices import with_decoded_notice
from gridlake.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN
from gridlake.functions.paths import is_csv_in
from gridlake.runtime import snapshot
from gridlake.schema import GRID, READING_COLUMNS
from gridlake.sources.csv_records import header_of, positions_in
from gridlake.sources.inbox import INCOMING

# Strings treated as missing values during type inference.
NA_VALUES = ("", "nan", "NaN", "NULL", "null", "NA", "N/A", "n/a")

# Ordered from narrowest to widest. A column takes the widest type among its values.
INFERRED_TYPES = ("integer", "double", "text")

# File watcher event types indicating that a file exists at ``src_path``.
ARRIVAL_EVENT_TYPES = ("existing", "created", "modified")


def detect_header_drift(files: DataFrame, content: str = "content") -> DataFrame:
    """Report missing, unknown and reordered columns in each file's header."""
    expected = lit(list(READING_COLUMNS))
    unknown = F.filter("header", lambda name: ~array_contains(expected, name))
    positions = array_remove(positions_in("header"), 0)
    return files.withColumn("header", header_of(col(content).cast("string"))).select(
        "file_id",
        GRID,
        array_join(array_except(expected, "header"), ",").alias("absent_columns"),
        array_join(unknown, ",").alias("unknown_columns"),
        (positions != sort_array(positions)).alias("reordered"),
        (col("header") == expected).alias("safe_by_position"),
    )


def find_resent_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Return byte-identical duplicate files within each grid, with the original file's ID.

    Contents are hashed before aggregating to avoid shuffling them.
    """
    join_keys = [GRID, "digest"]
    digests = snapshot(
        files.select(
            "file_id",
            "filepath",
            GRID,
            sha2(content, 256).alias("digest"),
            octet_length(content).cast("long").alias("byte_count"),
        )
    )
    originals = digests.groupBy(*join_keys).agg(
        F.min("file_id").alias("original_file_id"), count("*").alias("copy_count")
    )
    return (
        digests.join(snapshot(originals.filter("copy_count > 1")), join_keys)
        .filter("file_id > original_file_id")
        .select(
            "file_id", "filepath", GRID, "original_file_id", "copy_count", "byte_count"
        )
    )


def find_leftover_files(events: DataFrame, incoming: str = INCOMING) -> DataFrame:
    """Replay file watcher events to find the files remaining in the inbox.

    ``is_delivery`` distinguishes unarchived CSV files from incomplete uploads and other
    unexpected files.
    """
    event_type = col("event_type")
    source = struct(
        col("src_path").alias("filepath"),
        event_type.isin(*ARRIVAL_EVENT_TYPES).alias("present"),
    )
    target = struct(col("dest_path").alias("filepath"), lit(True).alias("present"))
    path_states = when(event_type == "moved", array(source, target)).otherwise(
        array(source)
    )
    latest_event = F.max(struct("event_id", "present", "occurred_at"))
    return (
        events.filter(
            ~col("is_directory")
            & event_type.isin(*ARRIVAL_EVENT_TYPES, "moved", "deleted")
        )
        .select("event_id", "occurred_at", inline(path_states))
        .filter(col("filepath").startswith(f"{incoming}/"))
        .groupBy("filepath")
        .agg(latest_event.alias("last"), count("*").alias("event_count"))
        .filter("last.present")
        .select(
            "filepath",
            is_csv_in(col("filepath"), incoming).alias("is_delivery"),
            col("last.occurred_at").alias("last_seen_at"),
            "event_count",
        )
    )


def infer_columns(records: DataFrame) -> DataFrame:
    """Return the inferred type, missing count and sum of each column, per file ID and path.

    Missing values count as doubles, so a column containing one is never inferred as ``integer``.
    """
    integer_rank, double_rank, text_rank = range(len(INFERRED_TYPES))
    value = col("value")
    is_data_row = col("record_no") > 0
    is_missing = value.isNull() | value.isin(*NA_VALUES)
    type_rank = (
        when(is_missing, double_rank)
        .when(value.rlike(rf"\A *+{INTEGER_PATTERN} *+\z"), integer_rank)
        .when(value.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"), double_rank)
        .otherwise(text_rank)
    )
    is_numeric = (col("width") < text_rank) & ~is_missing
    max_type_rank = coalesce(F.max("width"), lit(text_rank))
    total = F.sum(when(is_numeric, value.try_cast("double")))
    header_fields = posexplode("header").alias("index", "column_name")
    return (
        records.select("file_id", "filepath", "record_no", "fields", header_fields)
        .withColumn("value", get("fields", "index"))
        .withColumn("width", when(is_data_row, type_rank))
        .groupBy(
            "file_id", "filepath", (col("index") + 1).alias("column_no"), "column_name"
        )
        .agg(
            get(lit(list(INFERRED_TYPES)), max_type_rank).alias("inferred_type"),
            count_if(is_data_row & is_missing).alias("missing_count"),
            when(max_type_rank < text_rank, total).alias("value_sum"),
        )
        .drop("filepath")
    )


def reconcile_notices(
    messages: DataFrame, files: DataFrame, incoming: str = INCOMING
) -> DataFrame:
    """Reconcile inbox files with notices, returning a status for each path found in either."""
    notices_by_path = (
        with_decoded_notice(messages)
        .filter("filepath IS NOT NULL")
        .groupBy("filepath")
        .agg(
            count_distinct("notice_id").alias("notice_count"),
            F.min("published_at").alias("first_published_at"),
        )
    )
    status = (
        when(isnull("file_id"), "gone")
        .when(isnotnull("notice_count"), "announced")
        .when(is_csv_in(col("filepath"), incoming), "unannounced")
        .otherwise("ignored")
    )
    return (
        files.select("filepath", "file_id")
        .join(notices_by_path, "filepath", "full")
        .select(
            "filepath",
            status.alias("status"),
            "file_id",
            "notice_count",
            "first_published_at",
        )
        .fillna(0, "notice_count")
    )
