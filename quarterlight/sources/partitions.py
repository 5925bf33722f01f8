"""Partitioned Parquet tables. Lookups and updates only read or rewrite the partitions that match their keys."""

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterlight.functions.expressions import quoted
from quarterlight.market import INSTRUMENT_KEY
from quarterlight.operators.joins import broadcast_if_small, with_join_hint, union_all
from quarterlight.sources import files

BUCKETS_SETTING = "spark.quarterlight.buckets"
YEARS_PER_PARTITION = 3

# Partition value for rows written without a partition spec. It may contain any key.
UNPARTITIONED = "all"

# Compaction thresholds: a rewrite only rebalances retained rows if their files would be too small or too numerous.
MIN_ROWS_PER_FILE = 10_000
_FILES_PER_PARTITION = 4
_ROWS_PER_EXTRA_FILE = 500_000


class PartitionSpec(NamedTuple):
    """Partitioning by bucket and, optionally, by year ranges of ``date_column``.

    The bucket is ``number``, a SQL expression over ``columns``, modulo the table's bucket count.
    """

    columns: Sequence[str]
    number: str
    date_column: str | None = None


BY_INSTRUMENT = PartitionSpec(INSTRUMENT_KEY, f"hash({', '.join(INSTRUMENT_KEY)})")
BY_INSTRUMENT_AND_DATE = BY_INSTRUMENT._replace(date_column="trade_date")
# File IDs follow path order, so this co-locates adjacent files in the drop folder, which are reloaded together.
BY_SOURCE_FILE = PartitionSpec(["source_file_id"], "source_file_id div 16384")


class DataFolder(NamedTuple):
    """A single Parquet write under the table path and its active partitions, or an external (adopted) table."""

    path: str
    schema: str
    partitions: Sequence[str] = ()
    is_adopted: bool = False


def bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count for new tables. Defaults to one per 16 shuffle partitions, at least 4."""
    default = max(4, int(spark.conf.get("spark.sql.shuffle.partitions")) // 16)
    return int(spark.conf.get(BUCKETS_SETTING, str(default)))


@dataclass(frozen=True)
class PartitionedTable:
    """An immutable table snapshot. Writes return a new snapshot without modifying existing files."""

    spark: SparkSession
    path: str
    buckets: int
    layout: PartitionSpec | None = None
    folders: Sequence[DataFolder] = ()

    def read(
        self, partition_filter: Callable[[str], bool] = lambda partition: True
    ) -> DataFrame:
        """Read the partitions that match the filter. Columns missing from a write are filled with nulls."""
        paths_by_schema = defaultdict(list)
        for folder in self.folders:
            paths_by_schema[folder.schema, folder.is_adopted] += [
                (
                    folder.path
                    if folder.is_adopted
                    else f"{self.path}/{folder.path}/part={partition}"
                )
                for partition in filter(partition_filter, folder.partitions)
            ]
        return union_all(
            self._scan(*scan_args, paths)
            for scan_args, paths in paths_by_schema.items()
        )

    def holding(self, keys: DataFrame) -> DataFrame:
        """Read the table, pruning partitions that cannot contain the keys."""
        can_prune = self.layout and set(self.layout.columns) <= set(keys.columns)
        return (
            self.read(_make_partition_filter(self._keys_per_partition(keys)))
            if can_prune
            else self.read()
        )

    def added(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
        copied: DataFrame | None = None,
    ) -> "PartitionedTable":
        """Append rows and return the new snapshot.

        ``gather`` rebalances the rows by partition, which is needed unless each task already covers few partitions.
        ``copied`` rows are included in the same write without a shuffle.
        """
        write_dir = f"write={uuid.uuid4()}"
        output_df = rows.withColumn("part", self._partition(rows.columns))
        if gather and self.layout:
            output_df = output_df.hint("rebalance", "part", *partition_by)
        if copied is not None:
            output_df = union_all(
                [output_df, copied.withColumn("part", self._partition(copied.columns))]
            )
        output_df.write.partitionBy("part", *partition_by).parquet(
            f"{self.path}/{write_dir}"
        )
        partitions = [
            name.removeprefix("part=")
            for name in files.names(self.spark, f"{self.path}/{write_dir}", "part=")
        ]
        return replace(
            self,
            folders=[
                *self._in_use(),
                DataFolder(write_dir, rows.schema.toNullable().toDDL(), partitions),
            ],
        )

    def rewritten(
        self, keys: DataFrame, new_rows: list[DataFrame], partition_by: Sequence[str]
    ) -> "PartitionedTable":
        """Return a snapshot with rows matching ``keys`` replaced by ``new_rows``, whose keys must be in ``keys``."""
        if not (key_counts := self._keys_per_partition(keys)):
            return self
        is_affected = _make_partition_filter(key_counts)
        existing_df = self.read(is_affected)
        candidate_df, copied = existing_df, None
        if self.layout and self._lies_well(existing_df, is_affected):
            bucket_cols = list(self.layout.columns)
            bucket_keys = broadcast_if_small(keys.select(bucket_cols).distinct())
            candidate_df, copied = (
                existing_df.join(bucket_keys, bucket_cols, how)
                for how in ("left_semi", "left_anti")
            )
            # If the key is just the bucket columns, every candidate row is deleted, so skip the second scan.
            if set(keys.columns) == set(bucket_cols):
                candidate_df = existing_df.limit(0)
        retained_df = candidate_df.join(
            with_join_hint(keys, key_counts.total()), keys.columns, "left_anti"
        )
        pruned_folders = [
            f._replace(partitions=[p for p in f.partitions if not is_affected(p)])
            for f in self.folders
        ]
        rows = union_all(
            [retained_df.select(*map(quoted, existing_df.columns)), *new_rows]
        )
        return replace(self, folders=pruned_folders).added(
            rows, partition_by, copied=copied
        )

    def _lies_well(
        self, existing_df: DataFrame, is_affected: Callable[[str], bool]
    ) -> bool:
        """Return whether copying the rows without a shuffle would produce a small number of large files.

        With unpartitioned data, each task may write to every bucket.
        """
        partitions = {
            partition
            for folder in self.folders
            for partition in filter(is_affected, folder.partitions)
        }
        row_count = existing_df.count()
        file_count = len(existing_df.inputFiles())
        if row_count < MIN_ROWS_PER_FILE:
            return False
        if UNPARTITIONED in partitions:
            return (
                row_count
                >= MIN_ROWS_PER_FILE * existing_df.rdd.getNumPartitions() * self.buckets
            )
        max_files = (
            _FILES_PER_PARTITION * len(partitions) + row_count // _ROWS_PER_EXTRA_FILE
        )
        return file_count <= min(max_files, row_count // MIN_ROWS_PER_FILE)

    def _in_use(self) -> list[DataFolder]:
        return [folder for folder in self.folders if folder.partitions]

    def _partition(self, columns: Sequence[str]) -> Column:
        """Build the partition value: bucket and start year (``7_2022``), or just the bucket without a date column."""
        if not self.layout:
            return F.lit(UNPARTITIONED)
        parts = [F.expr(f"pmod({self.layout.number}, {self.buckets})")]
        if self.layout.date_column in columns:
            parts.append(
                F.expr(
                    f"year({self.layout.date_column}) div {YEARS_PER_PARTITION} * {YEARS_PER_PARTITION}"
                )
            )
        return F.concat_ws("_", *parts)

    def _keys_per_partition(self, keys: DataFrame) -> Counter[str]:
        return Counter(
            dict(keys.groupBy(self._partition(keys.columns)).count().collect())
        )

    def _scan(self, schema_ddl: str, is_adopted: bool, paths: list[str]) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        if not paths:
            return self.spark.range(0).drop("id").limit(0).to(schema)
        reader = self.spark.read.schema(schema)
        return (
            (reader if is_adopted else reader.option("basePath", self.path))
            .parquet(*paths)
            .to(schema)
        )


def _make_partition_filter(selected: Counter[str]) -> Callable[[str], bool]:
    return (
        lambda partition: partition == UNPARTITIONED
        or partition in selected
        or partition.split("_")[0] in selected
    )
