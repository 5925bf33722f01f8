"""Run Python functions on documents in size-bounded batches, within existing partitions or hashed into shards."""

import gc
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterlight.llm.arrays import slice_by_size
from quarterlight.llm.texts import byte_lengths
from quarterlight.sources.workspace import ship_package

# A task's arrays use roughly 30 times as much memory as the text it is processing.
BATCH_BYTES = 1 << 20
SHARD_BYTES = 4 << 20

# Per-row overhead, so that empty texts also count toward the shard size.
_ROW_BYTES = 64

Columns = Mapping[str, Any]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


@cache
def freeze_imports() -> None:
    """Exclude the objects loaded so far from garbage collection, once per worker. Call before processing any rows.

    Workers collect garbage after every task and would otherwise rescan all pandas, Arrow and PySpark objects.
    """
    gc.collect()
    gc.freeze()


def quoted(name: str) -> Column:
    """Return a column by its literal name, which may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns of the same name."""
    name = unique_column_name(df, "_fields")
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {
            field: struct_df[name][field]
            for field in struct_df.schema[name].dataType.names
        }
    ).drop(name)


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *args: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns returned by ``func(texts, *args)`` for each batch, without a shuffle.

    Only the texts and ``args`` are sent to Python. A batch holds at most ``batch_bytes`` of text, or a single text.
    """
    ship_package(docs.sparkSession)
    output_schema = arrow_schema(schema)

    def text_columns(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(
                func(*[column[row_slice] for column in columns]), output_schema
            ).to_struct_array()
            for row_slice in slice_by_size(byte_lengths(columns[0]), batch_bytes)
        ]
        return pa.concat_arrays(batches or [pa.array([], pa.struct(output_schema))])

    # Mark the UDF nondeterministic, or Spark would inline it into filters on its result and evaluate it twice.
    text_udf = F.arrow_udf(
        text_columns, StructType.fromDDL(schema)
    ).asNondeterministic()
    return with_struct_fields(docs, text_udf(F.col("text").cast("string"), *args))


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards of about ``shard_bytes`` needed for the documents, at least one."""
    (total_bytes,) = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES)
    ).first()
    return max(1, math.ceil((total_bytes or 0) / shard_bytes))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def assign_shard(num_shards: int) -> Column:
    """Assign a shard by hashing both ID and text, to avoid skew from duplicate texts or null IDs."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards)).cast("int")


@dataclass(frozen=True)
class Shards:
    """Documents hash-partitioned into ``count`` shards, each small enough for one task.

    A job makes several passes over the shards, and Spark reuses the shuffle files for all passes within a query.
    Shard assignment depends only on row contents, so a retried task sees the same rows as the failed attempt.
    """

    rows: DataFrame
    count: int
    shard_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int, *extra_columns: Column) -> "Shards":
        """Create shards with ``shard``, ``doc_id``, ``text`` and any extra columns, at least one shard per core."""
        ship_package(docs.sparkSession)
        num_shards = max(
            shard_count(docs, shard_bytes),
            2 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        df = docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
        )
        return cls(
            df.withColumn("shard", assign_shard(num_shards)), num_shards, shard_bytes
        )

    def visit(self, func: Callable[[int, pa.Table], Columns], schema: str) -> DataFrame:
        """Apply ``func(shard, docs)`` to each shard. Documents are in the same order on every pass."""
        output_schema = arrow_schema(schema)

        def process_shard(key: tuple, docs: pa.Table) -> pa.Table:
            return pa.table(func(key[0].as_py(), sort_documents(docs)), output_schema)

        return self._grouped().applyInArrow(process_shard, schema)

    def visit_with(
        self,
        other_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on ``shard`` and apply ``func(shard, docs, other_rows)`` to each shard."""
        output_schema = arrow_schema(schema)

        def process_cogroup(
            key: tuple, docs: pa.Table, other_rows: pa.Table
        ) -> pa.Table:
            return pa.table(
                func(key[0].as_py(), sort_documents(docs), other_rows), output_schema
            )

        return (
            self._grouped()
            .cogroup(other_df.groupBy("shard"))
            .applyInArrow(process_cogroup, schema)
        )

    def _grouped(self) -> GroupedData:
        # Re-alias the columns to avoid an ambiguous self-join when cogrouping with the output of an earlier pass.
        return self.rows.toDF(*self.rows.columns).groupBy("shard")


def sort_documents(docs: pa.Table) -> pa.Table:
    """Sort documents by ID and text, so that their order does not depend on the shuffle."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each group. Groups must be bounded in size."""
    output_schema = arrow_schema(schema)

    def process_group(rows: pa.Table) -> pa.Table:
        return pa.table(func(rows), output_schema)

    return groups.applyInArrow(process_group, schema)
