"""Read a directory of xlsx workbooks as bronze string rows, splitting large files across tasks."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr
from pyspark.sql.pandas.types import from_arrow_schema

from gridlake.functions.parsing import null_if_missing
from gridlake.runtime import parallelism, register_pickle_by_value
from gridlake.schema import GRID, READING_COLUMNS, TIME
from gridlake.sources.files import list_files, open_filesystem, split_location
from gridlake.sources.senders import SenderResolver, SingleGrid
from gridlake.sources.xlsx import READ_ERRORS, iter_sheet_rows

register_pickle_by_value(__name__)

# Cell values treated as null, and the epoch for Excel serial dates.
NULL_CELL_VALUES = ("nan", "NaN", "NULL", "null")
EXCEL_EPOCH = datetime(1899, 12, 30)

# Zipped XML is slow to decode, so each task reads far fewer bytes than in a table scan.
BYTES_PER_TASK = 16 * 1024**2

# A large workbook is split across multiple tasks, each of which opens the file. A sheet has at
# most 2^20 rows, so splits stay small even with their number capped.
BYTES_PER_SPLIT = 256 * 1024
MAX_SPLITS = 16

_ROWS_PER_ARROW_BATCH = 10_000
_DECODED_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("workbook_id", "row_no", GRID)]
    + [(name, pa.string()) for name in (*READING_COLUMNS, "filepath", "problem")]
    + [("row_count", pa.int64())]
)


@dataclass(frozen=True)
class WorkbookFolder:
    """Loads readings from ``sheet`` in every workbook under ``root``, recursively."""

    spark: SparkSession
    root: str
    senders: SenderResolver = SingleGrid()
    sheet: str = "Sheet1"
    suffix: str = ".xlsx"
    bytes_per_share: int = BYTES_PER_SPLIT

    def read(self) -> DataFrame:
        """Return ``workbook_id``, ``row_no``, ``grid_id`` and the reading columns per data row.

        Each split ends with a status row containing a null ``row_no``, the ``filepath``, a
        ``row_count`` and any error in ``problem``. An error in any split invalidates the workbook.
        """
        (folder, name), sheet = split_location(self.spark, self.root), self.sheet
        listing_df = list_files(self.spark, folder, name).where(
            col("filepath").endswith(self.suffix)
        )
        files_df = self.senders.identify(listing_df)
        total_bytes = files_df.groupBy().sum("length").first()[0] or 0
        num_tasks = max(parallelism(self.spark), total_bytes // BYTES_PER_TASK)
        num_splits = expr(f"least(length DIV {self.bytes_per_share} + 1, {MAX_SPLITS})")
        decoded_df = (
            files_df.withColumn("shares", num_splits)
            .withColumn("share", explode(expr("sequence(0, shares - 1)")))
            .repartitionById(
                num_tasks, expr(f"int(pmod(hash(filepath) + share, {num_tasks}))")
            )
            .mapInArrow(
                lambda batches: _decode_workbooks(batches, folder, sheet),
                from_arrow_schema(_DECODED_SCHEMA),
            )
        )
        return decoded_df.withColumns(
            {name: null_if_missing(name, NULL_CELL_VALUES) for name in READING_COLUMNS}
        )


def _decode_workbooks(
    batches: Iterator[pa.RecordBatch], folder: str, sheet: str
) -> Iterator[pa.RecordBatch]:
    filesystem = open_filesystem(folder)
    splits = (split for batch in batches for split in batch.to_pylist())
    rows = (
        row
        for split in splits
        for row in _iter_rows_and_status(filesystem, split, sheet)
    )
    for chunk in batched(rows, _ROWS_PER_ARROW_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_DECODED_SCHEMA)


def _iter_rows_and_status(
    filesystem: fs.FileSystem, split: dict, sheet: str
) -> Iterator[tuple]:
    workbook_id = split["file_id"]
    grid_id = split[GRID]
    row_count, error_message = 0, None
    try:
        if workbook_id is None:
            raise LookupError("unknown sender")
        with io.BufferedReader(
            filesystem.open_input_file(split["filepath"])
        ) as workbook:
            for row_no, values in _iter_raw_readings(
                workbook, sheet, split["share"], split["shares"]
            ):
                row_count += 1
                yield workbook_id, row_no, grid_id, *values, None, None, None
    except READ_ERRORS as error:
        error_message = repr(error)
    null_values = [None] * len(READING_COLUMNS)
    yield workbook_id, None, grid_id, *null_values, split[
        "filepath"
    ], error_message, row_count


def _iter_raw_readings(
    workbook: BinaryIO, sheet: str, split_index: int, num_splits: int
) -> Iterator[tuple[int, list[str | None]]]:
    columns = {}
    for row_no, cells in iter_sheet_rows(workbook, sheet, split_index, num_splits):
        if row_no == 1:
            columns = {name: column for column, name in reversed(cells.items())}
        else:
            yield row_no, [
                _format_cell(name, cells.get(columns.get(name)))
                for name in READING_COLUMNS
            ]


def _format_cell(column_name: str, value: str | float | None) -> str | None:
    if not isinstance(value, float):
        return value
    if column_name == TIME:
        with suppress(OverflowError, ValueError):
            return str(
                EXCEL_EPOCH + timedelta(seconds=math.floor(value * 86_400 + 0.5))
            )
    # Adding 0.0 normalizes -0.0 to 0.0.
    text = repr(value + 0.0)
    is_fixed_point = "." in text and "e" not in text
    return (text if is_fixed_point else format(Decimal(text), "f")).removesuffix(".0")
