"""Data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridlake.functions.paths import is_csv_in
from gridlake.quality import files, loads, series, values
from gridlake.sources.datasets import raw_readings, read_dataset, reading_history
from gridlake.sources.inbox import INCOMING
from gridlake.sources.lakehouse import Lakehouse


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the header of each inbox CSV file."""
    inbox = read_dataset(spark, data_dir, "inbox_files")
    return files.detect_header_drift(
        inbox.filter(is_csv_in(col("filepath"), INCOMING)), "csv_text"
    )


def resent_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inbox files that are byte-identical to an earlier file from the same grid."""
    return files.find_resent_files(
        read_dataset(spark, data_dir, "inbox_files"), "csv_text"
    )


def inbox_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files still in the inbox according to watcher events, such as abandoned uploads."""
    return files.find_leftover_files(read_dataset(spark, data_dir, "file_events"))


def notice_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile inbox files with notices, flagging missing notices and missing files."""
    notices = read_dataset(spark, data_dir, "file_notices")
    return files.reconcile_notices(
        notices, read_dataset(spark, data_dir, "inbox_files")
    )


def strict_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every bronze value that fails strict validation, so producers can correct it."""
    lake = Lakehouse.scratch(spark)
    lake.violations.overwrite(loads.strict_violations(raw_readings(spark, data_dir)))
    return lake.violations.read()


def batch_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained, invalid and duplicate rows in each batch."""
    return loads.batch_accounts(raw_readings(spark, data_dir))


def duplicate_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate readings with conflicting values."""
    return loads.conflicting_readings(raw_readings(spark, data_dir))


def profile_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily totals from the lenient and strict loads, flagging mismatches."""
    return loads.lenient_against_strict(raw_readings(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late and out-of-order arrivals in bronze."""
    return loads.arrival_delays(raw_readings(spark, data_dir))


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving readings changed the metrics of closed months."""
    return loads.restatements(raw_readings(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and approximate distinct reading counts to measure duplication in bronze."""
    return loads.estimate_distinct_readings(raw_readings(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each bronze column, by representation."""
    return values.missing_values(raw_readings(spark, data_dir))


def remarks_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate remarks against the two allowed labels."""
    return values.labelled_remarks(raw_readings(spark, data_dir))


def frequent_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent non-canonical remarks as candidates for new labels."""
    return values.common_remarks(raw_readings(spark, data_dir))


def cadence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly distribution of intervals between readings."""
    return series.cadence(reading_history(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranges of hours in which a grid has no readings."""
    return series.uncovered_hours(reading_history(spark, data_dir))


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect frozen telemetry that repeats the same generation and demand values."""
    return series.frozen_runs(reading_history(spark, data_dir))


def source_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings whose total generation does not match the sum of their sources."""
    return series.unbalanced_readings(reading_history(spark, data_dir))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand and generation outliers, such as values off by a factor of ten."""
    return series.outliers(reading_history(spark, data_dir))
