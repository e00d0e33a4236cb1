"""Export tables to folders of CSV files and read them back losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StructType

from gridlake.functions.paths import file_name
from gridlake.runtime import hadoop_path
from gridlake.sources.files import list_files

# Multiline CSV files aren't splittable and are read by a single task, so limit their size.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_EXPORT_FILE_PATTERN = r"\A\.?(part-\d+-.*\.csv|_SUCCESS)(\.crc)?\z"


def write_csv(
    df: DataFrame,
    folder: str,
    *,
    null_text: str = "NULL",
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV files with a header and minimal quoting, preserving surrounding whitespace.

    Overwrites a previous export in ``folder``, but raises if it contains any other files.
    """
    _require_export_folder(df.sparkSession, folder)
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    export_df = df.withColumns(
        {name: col(name).cast("string") for name in timestamp_columns}
    )
    export_df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        nullValue=null_text,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(folder, mode="overwrite")
    if partition_by:
        _make_file_names_unique(df.sparkSession, folder)


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    *,
    null_text: str = "NULL",
) -> DataFrame:
    """Read :func:`write_csv` output, matching columns by position and failing on malformed values."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=null_text)
    return reader.csv(folder, multiLine=True, mode="FAILFAST")


def _require_export_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = hadoop_path(spark, folder)
    if filesystem.exists(path):
        files = list_files(spark, path.getParent().toString(), path.getName())
        if unexpected := files.filter(
            ~file_name("filepath").rlike(_EXPORT_FILE_PATTERN)
        ).first():
            raise FileExistsError(
                f"{unexpected.filepath} is in the way and not part of a CSV export."
            )


def _make_file_names_unique(spark: SparkSession, folder: str) -> None:
    """Append the partition value to duplicate file names, since an inbox requires unique names.

    A task reuses file names across output partitions. With sorted rows, few tasks write to more
    than one partition, and only their files are renamed.
    """
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    rank = row_number().over(Window.partitionBy(file_name("path")).orderBy("path"))
    for row in files.select("path", rank.alias("rank")).filter("rank > 1").collect():
        filesystem, source_path = hadoop_path(spark, row.path)
        partition_value = source_path.getParent().getName().partition("=")[2]
        target_path = f"{row.path.removesuffix('.csv')}.{partition_value}.csv"
        filesystem.rename(source_path, hadoop_path(spark, target_path)[1])
