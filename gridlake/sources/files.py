"""List, read and move files using DataFrames. Every ``filepath`` is relative to a root folder.

These operations run on executors through Arrow file systems. Spark's built-in file sources don't
suit an inbox: they list it on the driver, skip empty files and names like ``_a.csv``, ``.a.csv``
or ``a._COPYING_``, and fail on names containing a colon.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gridlake.runtime import (
    hadoop_path,
    parallelism,
    qualify_path,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

_BYTES_PER_ARROW_BATCH = 16 * 1024**2
_ENTRIES_PER_ARROW_BATCH = 10_000
_ENTRY = pa.schema({"filepath": pa.string(), "length": pa.int64()})


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it doesn't exist."""
    filesystem, path = hadoop_path(spark, location)
    filesystem.mkdirs(path)


def list_files(
    spark: SparkSession, root: str, location: str, *, deep: bool = True
) -> DataFrame:
    """List the ``filepath`` and ``length`` of each file at or under ``root/location``.

    One task lists the top level. With ``deep``, subfolders are listed recursively in parallel.
    Every evaluation repeats the listing, so materialize the result if it is read more than once.
    """
    root = qualify_path(spark, root)

    def list_entries(
        filesystem: fs.FileSystem, path: str, recursive: bool
    ) -> Iterator[tuple]:
        file_infos = [filesystem.get_file_info(path)]
        if not file_infos[0].is_file:
            selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
            file_infos = filesystem.get_file_info(selector)
        return (
            (info.path, info.size)
            for info in file_infos
            if info.is_file or not recursive
        )

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        """Replace each folder entry, identified by a null length, with the folder's contents."""

        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem = open_filesystem(root)
            for batch in batches:
                yield batch.drop_null().cast(_ENTRY)
                folders = (
                    batch["filepath"].filter(batch["length"].is_null()).to_pylist()
                )
                children = (
                    e
                    for path in folders
                    for e in list_entries(filesystem, path, recursive)
                )
                for chunk in batched(children, _ENTRIES_PER_ARROW_BATCH):
                    yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY)

        return entries.mapInArrow(expand_partition, from_arrow_schema(_ENTRY))

    seed_df = spark.range(1, numPartitions=1).select(
        lit(location.strip("/")).alias("filepath"),
        lit(None).cast("long").alias("length"),
    )
    entries = expand_folders(seed_df, recursive=False)
    if deep:
        entries = expand_folders(
            entries.repartition(parallelism(spark), "filepath"), recursive=True
        )
    return entries.where("length IS NOT NULL")


def add_file_lengths(files: DataFrame, root: str) -> DataFrame:
    """Add a ``length`` column with the size of each ``filepath``, or null if the file is missing."""

    def get_file_size(filesystem: fs.FileSystem, filepath: str) -> tuple[int | None]:
        return (filesystem.get_file_info(filepath).size,)

    partitioned_df = files.repartition(parallelism(files.sparkSession), "filepath")
    return _map_with_filesystem(
        partitioned_df,
        root,
        get_file_size,
        ["filepath"],
        pa.schema({"length": pa.int64()}),
    )


def fetch_files(files: DataFrame, root: str, num_partitions: int) -> DataFrame:
    """Read each ``filepath`` in full into a ``content`` column, dropping rows for missing files."""

    def read_file(filesystem: fs.FileSystem, filepath: str) -> tuple[bytes | None]:
        try:
            with filesystem.open_input_file(filepath) as file:
                return (file.read(),)
        except FileNotFoundError:
            return (None,)

    partitioned_df = files.repartition(num_partitions, "filepath")
    result_schema = pa.schema({"content": pa.binary()})
    return _map_with_filesystem(
        partitioned_df, root, read_file, ["filepath"], result_schema
    ).where("content IS NOT NULL")


def fetch_lines(
    blocks: DataFrame,
    root: str,
    block_bytes: int,
    max_line_bytes: int,
    num_partitions: int,
) -> DataFrame:
    """Add a ``content`` column with the complete lines starting in ``[offset, offset + block_bytes)``.

    The value is null if the last line extends more than ``max_line_bytes`` past the block.
    """

    def read_block(
        filesystem: fs.FileSystem, filepath: str, offset: int
    ) -> tuple[bytes | None]:
        with io.BufferedReader(filesystem.open_input_file(filepath)) as file:
            if offset:
                file.seek(offset - 1)
                file.readline(block_bytes + 1)
            if (remaining := offset + block_bytes - file.tell()) <= 0:
                return (b"",)
            head = file.read(remaining - 1)
            tail = file.readline(max_line_bytes + 1)
            return (head + tail if len(tail) <= max_line_bytes else None,)

    block_key = ["filepath", "offset"]
    result_schema = pa.schema({"content": pa.binary()})
    return _map_with_filesystem(
        blocks.repartition(num_partitions, *block_key),
        root,
        read_block,
        block_key,
        result_schema,
    )


def move_files(moves: DataFrame, root: str, *, displace: bool = False) -> DataFrame:
    """Lazily move each ``filepath`` to ``target`` and add a ``final_path`` column.

    Files are never overwritten. If ``target`` exists, the new file moves to ``spare_target``; with
    ``displace``, the existing file moves there instead. Targets must be unique across rows. Moves
    are idempotent: a retried task skips files that were already moved and returns the same paths.
    """

    def move_file(
        filesystem: fs.FileSystem, filepath: str, target: str, spare_target: str
    ) -> tuple:
        def mkdir_and_move(source: str, destination: str) -> None:
            filesystem.create_dir(posixpath.dirname(destination))
            filesystem.move(source, destination)

        source_exists, target_exists, spare_exists = (
            info.type != fs.FileType.NotFound
            for info in filesystem.get_file_info([filepath, target, spare_target])
        )
        if not source_exists or (target_exists and spare_exists) or filepath == target:
            return (spare_target if spare_exists and not displace else target,)
        if target_exists and displace:
            mkdir_and_move(target, spare_target)
        final_path = spare_target if target_exists and not displace else target
        mkdir_and_move(filepath, final_path)
        return (final_path,)

    partitioned_df = moves.repartition(parallelism(moves.sparkSession), "filepath")
    input_columns = ["filepath", "target", "spare_target"]
    return _map_with_filesystem(
        partitioned_df,
        root,
        move_file,
        input_columns,
        pa.schema({"final_path": pa.string()}),
    )


def open_filesystem(location: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at, and confined to, a :func:`qualify_path` location."""
    if location.startswith("file:"):
        return fs.SubTreeFileSystem(
            location.removeprefix("file:"), fs.LocalFileSystem()
        )
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", location))
    return fs.SubTreeFileSystem(path, filesystem)


def split_location(spark: SparkSession, location: str) -> tuple[str, str]:
    """Split an existing path into ``(folder, filename)``. The file name is empty for a folder."""
    filesystem, path = hadoop_path(spark, location)
    if not filesystem.exists(path):
        raise FileNotFoundError(f"{location} does not exist.")
    if filesystem.getFileStatus(path).isDirectory():
        return path.toString(), ""
    return path.getParent().toString(), path.getName()


def _map_with_filesystem(
    df: DataFrame,
    root: str,
    func: Callable[..., tuple],
    input_columns: list[str],
    result_schema: pa.Schema,
) -> DataFrame:
    """Call ``func(filesystem, **row)`` for each row on executors and append the results as columns.

    ``input_columns`` are passed by keyword, so they must match the parameter names of ``func``.
    """
    root = qualify_path(df.sparkSession, root)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(root)
        for batch in batches:
            start, buffered_bytes, results = 0, 0, []
            for end, row in enumerate(batch.select(input_columns).to_pylist(), start=1):
                results.append(func(filesystem, **row))
                buffered_bytes += sum(map(sys.getsizeof, results[-1]))
                if buffered_bytes >= _BYTES_PER_ARROW_BATCH or end == len(batch):
                    columns = pa.record_batch(
                        list(zip(*results)), schema=result_schema
                    ).columns
                    names = batch.schema.names + result_schema.names
                    yield pa.record_batch(batch[start:end].columns + columns, names)
                    start, buffered_bytes, results = end, 0, []

    return df.mapInArrow(
        process_partition, StructType([*df.schema, *from_arrow_schema(result_schema)])
    )
