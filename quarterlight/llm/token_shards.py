"""Tokenize documents once and store them as shards for repeated passes.

Each shard is one table row of dictionary-encoded tokens: the distinct token hashes, plus an index into them for
every token. This is smaller than the raw text and much faster to read. The table is bucketed by shard, so a
cogroup shuffles only the other side and never the shards themselves.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.llm.arrays import argsort_hashes, slice_by_size
from quarterlight.llm.parcels import serialize_records, deserialize_records
from quarterlight.llm.suffix_tree import Tokens
from quarterlight.llm.tasks import SHARD_BYTES, Columns, arrow_schema, freeze_imports
from quarterlight.llm.texts import byte_lengths
from quarterlight.session import with_setting
from quarterlight.sources.workspace import ship_package, staged_in_buckets

# Limit rows per file because Spark's Parquet reader loads thousands of rows per batch, regardless of their size.
_SHARDS_PER_FILE = 8

_FIELD_DTYPES = {
    "vocabulary": np.dtype("<i8"),
    "numbers": np.dtype("<u4"),
    "offsets": np.dtype("<i8"),
}
_SHARD_SCHEMA = "text_bytes long, doc_ids array<long>, vocabulary binary, numbers binary, offsets binary"


class Shard(NamedTuple):
    """A decoded shard. ``vocabulary`` holds its distinct token hashes, and ``numbers`` each token's index into it."""

    number: int
    doc_ids: pa.Array
    tokens: Tokens
    vocabulary: np.ndarray
    numbers: np.ndarray


@dataclass(frozen=True)
class TokenShards:
    """Stored shards, each covering at most ``shard_bytes`` of text or a single text.

    ``count`` is the number of full-size shards the data would fill, not the number of stored rows.
    """

    rows: DataFrame
    count: int
    shard_bytes: int

    @classmethod
    @contextmanager
    def of(cls, docs: DataFrame, shard_bytes: int) -> Iterator["TokenShards"]:
        """Build shards in one scan of ``doc_id`` and ``text``, without shuffling the documents.

        The shards are available until the context manager exits.
        """
        spark = docs.sparkSession
        ship_package(spark)
        texts_df = docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        encoded_df = texts_df.mapInArrow(
            partial(_encode_shards, shard_bytes, arrow_schema(_SHARD_SCHEMA)),
            _SHARD_SCHEMA,
        )
        shards_df = encoded_df.withColumn("shard", F.monotonically_increasing_id())
        with ExitStack() as stack:
            with with_setting(
                spark, "spark.sql.files.maxRecordsPerFile", str(_SHARDS_PER_FILE)
            ):
                staged_df = stack.enter_context(staged_in_buckets(shards_df, "shard"))
            (total_bytes,) = staged_df.agg(F.sum("text_bytes")).first()
            with with_setting(
                spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(SHARD_BYTES)
            ):
                yield cls(
                    staged_df, math.ceil((total_bytes or 1) / shard_bytes), shard_bytes
                )

    def in_parts(self, num_parts: int) -> list["TokenShards"]:
        """Split into at most ``num_parts`` similarly sized subsets by shard range, so each reads only its own files."""
        num_parts, shard = min(num_parts, self.count), F.col("shard")
        if num_parts == 1:
            return [self]
        (boundaries,) = self.rows.agg(
            F.percentile_approx(
                shard, [part / num_parts for part in range(1, num_parts)]
            )
        ).first()
        predicates = [
            shard.between(lower + 1, upper)
            for lower, upper in pairwise([-1, *boundaries, 2**63 - 1])
        ]
        return [
            replace(
                self,
                rows=self.rows.where(predicate),
                count=math.ceil(self.count / num_parts),
            )
            for predicate in predicates
        ]

    def visit(self, func: Callable[[Shard], Columns], schema: str) -> DataFrame:
        """Apply ``func(shard)`` to each shard, without a shuffle."""
        output_schema = arrow_schema(schema)

        def process_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_imports()
            for batch in batches:
                for row_index in range(len(batch)):
                    yield pa.RecordBatch.from_pydict(
                        func(_decode_shard(batch, row_index)), output_schema
                    )

        return self.rows.mapInArrow(process_shards, schema)

    def visit_with(
        self,
        other_df: DataFrame,
        func: Callable[[Shard, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on ``shard`` and apply ``func(shard, other_rows)`` to each shard."""
        output_schema = arrow_schema(schema)

        def process_cogroup(shard_rows: pa.Table, other_rows: pa.Table) -> pa.Table:
            return pa.table(
                func(_decode_shard(shard_rows, 0), other_rows), output_schema
            )

        # Re-alias the columns to avoid an ambiguous self-join when cogrouping with the output of an earlier pass.
        shards = self.rows.toDF(*self.rows.columns).groupBy("shard")
        return shards.cogroup(other_df.groupBy("shard")).applyInArrow(
            process_cogroup, schema
        )


def _encode_shards(
    shard_bytes: int, fields: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    freeze_imports()
    for batch in batches:
        sizes = byte_lengths(batch["text"]) + 1
        for row_slice in slice_by_size(sizes, shard_bytes):
            tokens = Tokens.of(batch["text"][row_slice])
            vocabulary, indices = _dictionary_encode(tokens.hashes)
            row = {
                "text_bytes": [sizes[row_slice].sum()],
                "doc_ids": [batch["doc_id"][row_slice].to_pylist()],
            }
            for (name, dtype), values in zip(
                _FIELD_DTYPES.items(), (vocabulary, indices, tokens.offsets)
            ):
                _, row[name] = serialize_records(
                    values.astype(dtype), np.zeros(len(values), bool)
                )
            yield pa.RecordBatch.from_pydict(row, fields)


def _dictionary_encode(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and each input's index into them.

    The dictionary is sorted by frequency and value, which gives the best compression for both arrays.
    """
    indices, distinct = pd.factorize(hashes)
    order = argsort_hashes(distinct.view(np.uint64))
    order = order[
        np.bincount(indices)[order]
        .clip(max=2**16 - 1)
        .astype(np.uint16)
        .argsort(kind="stable")[::-1]
    ]
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks.take(indices)


def _decode_shard(batch: pa.RecordBatch | pa.Table, row_index: int) -> Shard:
    vocabulary, indices, offsets = (
        deserialize_records(batch[name][row_index : row_index + 1], dtype)[0]
        for name, dtype in _FIELD_DTYPES.items()
    )
    tokens = Tokens(vocabulary.take(indices), offsets)
    return Shard(
        batch["shard"][row_index].as_py(),
        batch["doc_ids"][row_index].values,
        tokens,
        vocabulary.view(np.uint64),
        indices,
    )
