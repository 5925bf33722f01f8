"""Input tables stored at ``<folder>/<name>.parquet``, each a single file or a folder of files."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quarterlight.errors import MissingInputError
from quarterlight.sources import files
from quarterlight.sources.delimited import read_large_csv
from quarterlight.sources.schemas import SCHEMAS
from quarterlight.sources.tables import TableProvider

# Spark's minimum input split size. Row groups are never split across tasks.
_MIN_SPLIT_BYTES = 4 << 20

# Tables with more scan tasks than this are never repartitioned, regardless of cluster size.
_SUFFICIENT_PARALLELISM = 32


class TableFolder(TableProvider):
    """Reads tables from a folder using their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        self.require([name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the expected path of a table."""
        return f"{self.root}/{name}.parquet"

    def require(self, names: Iterable[str]) -> None:
        """Raise ``MissingInputError`` listing all missing tables, if there are any."""
        if missing := [name for name in names if name not in self]:
            raise MissingInputError(
                f"tables missing from {self.root}: {', '.join(missing)}"
            )

    def spread(self, name: str) -> DataFrame:
        """Read a table and apply ``repartition_if_needed``, for jobs with expensive per-row parsing."""
        return repartition_if_needed(self[name], self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        self.require([name])
        reader = build_file_stream_reader(self.spark, SCHEMAS[name], files_per_batch)
        if files.is_folder(self.spark, self.path(name)):
            return reader.parquet(self.path(name))
        # The streaming file source only accepts a single file as a glob pattern.
        return reader.parquet(f"{self.root}/{{{name}.parquet}}")


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition a Parquet table by its ID (the first column) if too few row groups would leave most cores idle.

    Tables that already have enough input splits are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = 0
    for size_bytes, num_row_groups in files.iter_parquet_file_stats(
        df.sparkSession, path
    ):
        num_tasks += min(num_row_groups, math.ceil(size_bytes / _MIN_SPLIT_BYTES))
        if num_tasks > min(num_cores // 2, _SUFFICIENT_PARALLELISM):
            return df
    return df.repartition(num_cores, df.columns[0]) if num_tasks else df


def read_parquet_or_csv(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read the path as Parquet if it ends in ``.parquet``, otherwise as CSV with a header."""
    files.require(spark, path, description)
    path = str(path).rstrip("/")
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else read_large_csv(spark, path)
    )


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
