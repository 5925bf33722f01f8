"""Distributed listing and reading of directory trees.

Spark's built-in file sources list a tree in a single process and skip empty files and names that start with ``_``
or ``.``. This module includes every file. Tasks use PyArrow to access local and mounted folders, S3, GCS and HDFS.
"""

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from quarterlight.functions.expressions import literal_table
from quarterlight.sources import files
from quarterlight.sources.workspace import materialize_checkpoint

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Folders at this depth (the ticker level of a drop folder) are distributed across tasks.
_PARALLEL_LISTING_DEPTH = 3

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, modified_at timestamp, file_size_bytes bigint"
)
_ARROW_TYPES = [pa.string(), pa.bool_(), pa.timestamp("us", "UTC"), pa.int64()]


def get_file_system(root: str) -> fs.FileSystem:
    """Return a file system rooted at ``root``, a path returned by ``qualify_path``."""
    if root.startswith("file:"):
        return fs.SubTreeFileSystem(root.removeprefix("file:"), fs.LocalFileSystem())
    file_system, path = fs.FileSystem.from_uri(root)
    return fs.SubTreeFileSystem(path, file_system)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files with their relative ``file_path``, ``modified_at`` and ``file_size_bytes``."""
    files.require(spark, folder, "input folder")
    root = files.qualify_path(spark, folder)
    root_df = literal_table(spark, [("", True, None, None)], _ENTRY_SCHEMA)
    upper_levels_df = root_df.mapInArrow(
        partial(_descend, root, _PARALLEL_LISTING_DEPTH), _ENTRY_SCHEMA
    )
    repartitioned_df = upper_levels_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return materialize_checkpoint(
        repartitioned_df.mapInArrow(
            partial(_descend, root, sys.maxsize), _ENTRY_SCHEMA
        ).drop("is_folder")
    )


def _descend(
    root: str, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder up to ``depth`` levels, yielding its files and the unexpanded folders at the depth limit."""
    file_system = get_file_system(root)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        for start_folder in batch["file_path"].filter(is_folder).to_pylist():
            entries, stack = [], [(start_folder, 1)]
            while stack:
                folder, level = stack.pop()
                for entry in file_system.get_file_info(fs.FileSelector(folder)):
                    if entry.is_file:
                        entries.append(
                            (entry.path, False, entry.mtime_ns // 1000, entry.size)
                        )
                    elif entry.type == fs.FileType.Directory and level < depth:
                        stack.append((entry.path, level + 1))
                    else:
                        entries.append(
                            (entry.path, entry.type == fs.FileType.Directory, None, 0)
                        )
            if entries:
                yield pa.record_batch(
                    [*map(pa.array, zip(*entries), _ARROW_TYPES)], batch.schema.names
                )
