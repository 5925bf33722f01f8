"""Intermediate results. They live in the shared folder ``spark.checkpoint.dir`` and outlast any executor."""

import io
import os
import re
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from quarterlight.errors import InvalidInputError
from quarterlight.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
FALLBACK_ENV_VAR = "QUARTERLIGHT_SCRATCH"

_setup_lock = threading.Lock()
_ship_package_lock = threading.Lock()
_shipped_to: weakref.WeakSet = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder and set it as the checkpoint directory if none is set. Only local mode has a fallback."""
    with _setup_lock:
        context = spark.sparkContext
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None)
            or context.getCheckpointDir()
            or _get_fallback_folder(spark)
        )
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
        return folder.rstrip("/")


def _get_fallback_folder(spark: SparkSession) -> str:
    """Return the local-mode scratch folder from the environment, defaulting to one in the Spark warehouse."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise InvalidInputError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return (
        os.environ.get(FALLBACK_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a path in the shared folder that is unique across runs."""
    return f"{get_shared_folder(spark)}/quarterlight/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors through the shared folder, once per application."""
    with _ship_package_lock:
        if spark.sparkContext in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            stack = [("quarterlight", resources.files("quarterlight"))]
            while stack:
                name, entry = stack.pop()
                if entry.is_dir():
                    stack += [
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        path = f"{make_unique_path(spark, 'code')}.zip"
        files.write_new_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_to.add(spark.sparkContext)


def materialize_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, truncating its lineage so later reads see the same rows."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a Parquet table that persists after the job ends, and read it back."""
    path = make_unique_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Stage a DataFrame in a temporary Parquet table that is deleted when the context exits.

    Unlike a checkpoint, this allows column and partition pruning for each downstream reader.
    """
    spark = rows.sparkSession
    with files.temporary_subfolder(
        spark, f"{get_shared_folder(spark)}/quarterlight"
    ) as folder:
        rows.write.partitionBy(*partition_by).parquet(folder, mode="append")
        yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged_in_buckets(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Like ``staged``, but with one bucket per shuffle partition so joins and aggregations on ``key`` avoid a shuffle.

    Spark keeps bucketing metadata only in the catalog, so the table is registered there until the context exits.
    """
    spark = rows.sparkSession
    table_name = f"quarterlight_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max_buckets)
    with files.temporary_subfolder(
        spark, f"{get_shared_folder(spark)}/quarterlight"
    ) as folder:
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=files.qualify_path(spark, folder)
        )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
