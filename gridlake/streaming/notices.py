"""Publish file arrival notices to a topic and consume them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.notices import encode_notice, with_decoded_notice
from gridlake.functions.paths import (
    file_name,
    is_csv_in,
    is_within_folder,
    is_safe_file_name,
)
from gridlake.operators.dedup import deduplicate_by_key
from gridlake.plans.bronze import LOADED, MISSING, identify_files, record_file_status
from gridlake.plans.medallion import propagate_load
from gridlake.runtime import snapshot
from gridlake.sources.files import make_folder, add_file_lengths
from gridlake.sources.inbox import INCOMING, Inbox
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.layouts import LOAD_ID, Days
from gridlake.sources.senders import Manifest
from gridlake.sources.topics import Topic
from gridlake.streaming.batches import first_sightings, poll, run_stream
from gridlake.streaming.inbox import Refresh, archive_load, load_files

INVALID = "invalid"
FAILED = "failed"

_FILE_STATUS_COLUMNS = ("file_id", "status", "rows_appended")


def extract_arrival_paths(events: DataFrame) -> DataFrame:
    """Extract ``filepath`` from watcher events for files that existed at startup, were created or moved."""
    event_type = col("event_type")
    path = when(event_type.isin("existing", "created"), col("src_path"))
    path = path.when(event_type == "moved", col("dest_path"))
    return events.filter("NOT is_directory").select(path.alias("filepath"))


def publish_notices(
    lake: Lakehouse,
    paths: DataFrame,
    topic: Topic,
    every: str | None = None,
    *,
    incoming: str = INCOMING,
) -> StreamingQuery:
    """Publish one notice per CSV file name in a stream from :func:`extract_arrival_paths`.

    Names are deduplicated using streaming state, and each micro-batch is published in name order.
    """
    new_files = first_sightings(paths.filter(is_csv_in(col("filepath"), incoming)))
    return run_stream(
        new_files, lake, "producer", partial(_publish, topic), every, stateful=True
    )


def publish_inbox_notices(
    lake: Lakehouse, inbox: Inbox, topic: Topic, every: str | None = None
) -> StreamingQuery:
    """Poll the inbox directly and publish one notice per CSV file name, in name order.

    Published paths are logged next to the checkpoint, so the producer needs no catalog.
    """
    log_path = lake.checkpoint("announced_files")
    make_folder(lake.spark, log_path)

    def publish_batch(load_id: str) -> None:
        logged_files = lake.spark.read.schema(
            f"filepath string, {LOAD_ID} string"
        ).parquet(log_path)
        files = logged_files.filter(col(LOAD_ID) == load_id).select("filepath")
        # This batch may already be in the topic, so a retry must not pick up additional files.
        if files.isEmpty():
            pending_files = inbox.waiting().select("filepath")
            files = snapshot(pending_files.join(logged_files, "filepath", "left_anti"))
            if files.isEmpty():
                return
            files.withColumn(LOAD_ID, lit(load_id)).write.parquet(
                log_path, mode="append"
            )
        _publish(topic, files, load_id)

    return poll(lake, "announcer", publish_batch, every)


def consume_notices(
    lake: Lakehouse,
    messages: DataFrame,
    inbox: Inbox,
    every: str | None = None,
    *,
    refresh: Refresh | None = propagate_load,
) -> StreamingQuery:
    """Load each notice's file through all layers and archive it. See :func:`notice_outcomes`.

    Loaded files are moved out of the inbox, so a micro-batch doesn't need to check earlier ones.
    """

    def consume_batch(batch_df: DataFrame, load_id: str) -> None:
        notices = snapshot(batch_df)
        if not lake.file_status.has_load(load_id):
            files = _resolve_files_to_load(lake, inbox, notices)
            record_file_status(
                lake, load_files(lake, inbox, files, load_id, refresh), load_id
            )
        archive_load(lake, inbox, load_id)
        # Both join sides are materialized, so Spark can split a skewed path that many notices reference.
        found_files = lake.file_status.read_load(load_id).filter(
            col("status") != MISSING
        )
        file_statuses = found_files.select("filepath", *_FILE_STATUS_COLUMNS)
        lake.notice_log.write_load(
            notices.join(file_statuses, "filepath", "left"), load_id
        )

    notices = with_decoded_notice(messages).select("notice_id", "filepath", "filename")
    return run_stream(notices, lake, "consumer", consume_batch, every)


def notice_outcomes(lake: Lakehouse) -> DataFrame:
    """Return the outcome of each notice, as if all were processed sequentially by ``notice_id``.

    For a loaded file, the notice with the lowest ID is ``loaded`` and the others are ``missing``.
    This is resolved at read time, so the result is independent of batching and delivery order.
    """
    was_loaded = col("status") == LOADED
    notice_log = lake.notice_log.read()
    latest_load_expr = F.max(struct(LOAD_ID, *_FILE_STATUS_COLUMNS)).alias("loading")
    loads_by_path = (
        notice_log.filter(was_loaded).groupBy("filepath").agg(latest_load_expr)
    )
    latest_load = col("loading")
    arrived_after_load = isnull("status") & (latest_load[LOAD_ID] < col(LOAD_ID))
    resolved_df = notice_log.join(
        snapshot(loads_by_path), "filepath", "left"
    ).withColumns(
        {
            name: when(arrived_after_load, latest_load[name]).otherwise(col(name))
            for name in _FILE_STATUS_COLUMNS
        }
    )
    notices = deduplicate_by_key(
        resolved_df, ["notice_id"], [was_loaded.desc(), LOAD_ID]
    )
    first_notices = (
        notices.filter(was_loaded)
        .groupBy("file_id")
        .agg(F.min("notice_id").alias("notice_id"))
        .selectExpr("notice_id", "true AS credited")
    )
    is_first_notice = isnotnull("credited")
    status = (
        when(isnull("filepath"), INVALID)
        .when(is_first_notice, LOADED)
        .when(~was_loaded, FAILED)
        .otherwise(MISSING)
    )
    return notices.join(first_notices, "notice_id", "left").select(
        "notice_id",
        status.alias("status"),
        "filepath",
        "filename",
        when(is_first_notice, col("rows_appended")).otherwise(0).alias("rows_appended"),
    )


def track_file_names(
    lake: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``file_names``: the first notice and the notice count for each file name.

    Invalid notices are recorded in ``invalid_notices``. The stream is stateless: a redelivery keeps
    its original timestamp, so a micro-batch deduplicates against only its days in ``seen_notices``.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        deduplicated_df = deduplicate_by_key(batch_df, ["notice_id"], ["published_at"])
        notices = snapshot(with_decoded_notice(deduplicated_df))
        if lake.seen_notices.exists():
            seen_notices = lake.seen_notices.read_days(
                Days.around(notices, "published_at")
            )
            previous_notices = seen_notices.filter(col(LOAD_ID) != load_id)
            notices = snapshot(notices.join(previous_notices, "notice_id", "left_anti"))
        id_columns = ["notice_id", "published_at"]
        lake.seen_notices.write_load(notices.select(id_columns), load_id)
        lake.invalid_notices.write_load(
            notices.filter("filename IS NULL").select(id_columns), load_id
        )
        _update_file_name_counts(lake, notices.filter("filename IS NOT NULL"), load_id)

    return run_stream(messages, lake, "file_names", process_batch, every)


def _update_file_name_counts(lake: Lakehouse, notices: DataFrame, load_id: str) -> None:
    """Upsert new notices into ``file_names``, skipping names an interrupted attempt already updated."""
    new_df = notices.selectExpr(
        "filename",
        "filepath",
        "notice_id AS first_notice_id",
        "published_at",
        "1L AS notice_count",
        "'' AS merged_by",
    )
    table = lake.file_names
    is_counted = col("merged_by") == load_id
    table.recover()
    table.prepare_for(new_df)
    existing_df = table.read_partitions(table.partitions_of(new_df))
    existing_df = snapshot(
        existing_df.join(new_df.select("filename").distinct(), "filename", "left_semi")
    )
    totals = (
        new_df.unionByName(existing_df)
        .groupBy("filename")
        .agg(
            F.min(struct("first_notice_id", "filepath", "published_at")).alias("first"),
            F.sum("notice_count").alias("notice_count"),
            bool_or(is_counted).alias("is_counted"),
        )
        .filter("NOT is_counted")
        .select("filename", "first.*", "notice_count", lit(load_id).alias("merged_by"))
    )
    table.upsert(totals, ["filename"], replacing=existing_df.filter(~is_counted))


def _publish(topic: Topic, files: DataFrame, load_id: str) -> None:
    messages = files.withColumn("payload", encode_notice(col("filepath")))
    topic.publish(messages, "filepath", load_id)


def _resolve_files_to_load(
    lake: Lakehouse, inbox: Inbox, notices: DataFrame
) -> DataFrame:
    """Identify the files referenced by a batch of notices and assign their archive names.

    Notices are untrusted input. A path is accepted only if the manifest lists it or it is inside
    the inbox, and a file name only if it can't cause path traversal out of the archive.
    """
    path = col("filepath")
    first_notices = deduplicate_by_key(
        notices.filter(path.isNotNull()), ["filepath"], ["notice_id"]
    )
    candidates = first_notices.select("filepath", _archive_name().alias("filename"))
    if isinstance(inbox.senders, Manifest):
        candidates = candidates.join(inbox.senders.entries, "filepath", "left_semi")
    else:
        candidates = candidates.filter(is_within_folder(path, inbox.incoming))
    files = identify_files(lake, inbox, add_file_lengths(candidates, inbox.root))
    if (
        lake.archived_files.exists()
        and not files.filter(is_within_folder(path, inbox.processed)).isEmpty()
    ):
        archived_paths = lake.archived_files.read().selectExpr("final_path AS filepath")
        return files.join(archived_paths, "filepath", "left_anti")
    return files


def _archive_name() -> Column:
    name = col("filename")
    return when(is_safe_file_name(name), name).otherwise(file_name("filepath"))
