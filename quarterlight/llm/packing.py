"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

Each document fills as many complete bins (sequences) as it can. Its remainder goes to the fill level that minimises
the sum of squared open-bin counts per level. This keeps an open bin available at almost every level, so most
remainders fill one exactly. See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).

The algorithm is online and sequential, so documents are hash-partitioned into streams of bounded size, each packed
by one task. Token ids are shuffled once, as 16-bit integers if the vocabulary allows.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.errors import InvalidInputError
from quarterlight.llm.tasks import Columns, arrow_schema, shard_count, with_text_columns
from quarterlight.llm.texts import decode_strings
from quarterlight.llm.tokenizing import Chunking, TokenizerFile

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PackingSettings:
    """Packing options. ``end_id`` is appended to each document, and a stream holds about ``stream_bytes`` of text.

    Some bins are still open at the end of a stream. While the padding fraction exceeds ``max_padding``, the emptiest
    bin is split across the free space of the others. With ``max_padding=1``, remainders are never split.
    """

    capacity: int = 1024
    end_id: int = 0
    max_padding: float = 0.005
    stream_bytes: int = 32 << 20

    def __post_init__(self):
        if self.capacity < 1 or self.end_id < 0 or not 0 <= self.max_padding <= 1:
            raise InvalidInputError(f"can't pack with {self}")


class Piece(NamedTuple):
    """A contiguous token range of one document, where ``document`` is its index in the stream."""

    document: int
    start: int
    length: int


class FillLevels:
    """Histogram of open bins by fill level, excluding empty and full bins."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)

    def place(self, size: int) -> int:
        """Place an item so as to minimise the sum of squared counts, and return its bin's previous fill level.

        Ties go to the fuller bin. Level 0 means a new bin is opened.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        deltas = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts) + 2,
            np.iinfo(np.int64).max,
        )
        deltas[0] = 2 * target_counts[0] + 1
        deltas[-1] -= 1
        level = len(deltas) - 1 - int(deltas[::-1].argmin())
        self.counts[level] -= level > 0
        self.counts[level + size] += level + size < self.capacity
        return level


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece. Other input columns are dropped.

    Every token appears in exactly one piece. ``start`` and ``length`` locate the piece within the ``doc_tokens``
    tokens of ``doc_id``; ``sequence_id`` and ``offset`` locate it in its sequence, which has no gaps. ``ids`` holds
    little-endian uint32 values. The result is independent of input row order and partitioning.

    A null or empty text yields only the end id. Duplicate rows and rows with a null id are each packed.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(TokenizerFile.read(spark, tokenizer_path))

    def encode(texts: pa.Array) -> Columns:
        encoder = tokenizer.value.encoder
        chunking = Chunking()
        eos = np.array(
            [settings.end_id],
            np.min_scalar_type(max(encoder.vocabulary_size - 1, settings.end_id)),
        )
        ids = [
            np.concatenate([*chunking.parts(encoder, text), eos], dtype=eos.dtype)
            for text in decode_strings(texts)
        ]
        return {
            "ids": [tokens.tobytes() for tokens in ids],
            "id_bytes": [eos.itemsize] * len(ids),
        }

    def pack_stream(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stream_docs = pa.Table.from_batches(batches).sort_by(
            [("arrival", "ascending"), ("doc_id", "ascending")]
        )
        for rows in _stream_pieces(stream_docs, key[0].as_py(), n_streams, settings):
            yield pa.RecordBatch.from_pydict(
                dict(zip(schema.names, zip(*rows))), schema
            )

    n_streams = shard_count(docs, settings.stream_bytes)
    schema = arrow_schema(_PIECE_SCHEMA)
    hashed_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("doc_id", "text").alias("arrival"),
    )
    encoded_df = with_text_columns(hashed_df, encode, "ids binary, id_bytes byte").drop(
        "text"
    )
    keyed_df = encoded_df.withColumn(
        "stream", F.pmod("arrival", F.lit(n_streams)).cast("int")
    )
    return (
        keyed_df.repartitionById(n_streams, "stream")
        .groupBy("stream")
        .applyInArrow(pack_stream, _PIECE_SCHEMA)
    )


def build_sequences(
    pieces: DataFrame, capacity: int = PackingSettings.capacity, pad_id: int = 0
) -> DataFrame:
    """Assemble one row per sequence, with padded ``ids``, unpadded ``length``, ``doc_ids`` and ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("length"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("length") == 1, F.col("length"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = F.call_function(
        "rpad", token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    doc_columns = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return grouped_df.select(
        "sequence_id", padded_ids.alias("ids"), "length", *doc_columns
    )


def pack(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack documents of the given lengths in input order, and return the pieces in each bin."""
    levels = FillLevels(capacity)
    bins_by_level = defaultdict(list)
    full_bins = []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        full_bins += [
            [Piece(doc_index, start, capacity)]
            for start in range(0, length - remainder, capacity)
        ]
        if remainder:
            level = levels.place(remainder)
            pieces = bins_by_level[level].pop() if level else []
            pieces.append(Piece(doc_index, length - remainder, remainder))
            (
                full_bins
                if level + remainder == capacity
                else bins_by_level[level + remainder]
            ).append(pieces)
    open_bins = [
        pieces
        for level in sorted(bins_by_level, reverse=True)
        for pieces in bins_by_level[level]
    ]
    return _consolidate_windows(full_bins, open_bins, capacity, max_padding)


def _consolidate_windows(
    full_bins: list, open_bins: list, capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Split the emptiest bins, which must come last, across the next emptiest until padding is low enough."""

    def free_space(pieces: list[Piece]) -> int:
        return capacity - sum(piece.length for piece in pieces)

    padding = sum(map(free_space, open_bins))
    while padding >= capacity and padding > max_padding * capacity * (
        len(full_bins) + len(open_bins)
    ):
        for doc_index, start, length in open_bins.pop():
            while length:
                piece_length = min(length, free_space(open_bins[-1]))
                open_bins[-1].append(Piece(doc_index, start, piece_length))
                start = start + piece_length
                length = length - piece_length
                if not free_space(open_bins[-1]):
                    full_bins.append(open_bins.pop())
        padding -= capacity
    return full_bins + open_bins


def _stream_pieces(
    docs: pa.Table, stream_id: int, n_streams: int, settings: PackingSettings
) -> Iterator[list[tuple]]:
    """Pack one stream and yield its output rows in batches of a few megabytes."""
    token_dtype = f"<u{docs['id_bytes'][0].as_py()}"
    doc_ids = docs["doc_id"].to_pylist()
    ids = [np.frombuffer(value.as_buffer(), token_dtype) for value in docs["ids"]]
    bins = pack(
        [len(tokens) for tokens in ids], settings.capacity, settings.max_padding
    )
    batch_size = max(1, _TOKENS_PER_BATCH // settings.capacity)
    for batch_start in range(0, len(bins), batch_size):
        rows = []
        for bin_index, pieces in enumerate(
            bins[batch_start : batch_start + batch_size], start=batch_start
        ):
            sequence_id = bin_index * n_streams + stream_id
            offset = 0
            for doc_index, start, length in pieces:
                token_bytes = (
                    ids[doc_index][start : start + length].astype("<u4").tobytes()
                )
                rows.append(
                    (
                        doc_ids[doc_index],
                        start,
                        length,
                        len(ids[doc_index]),
                        sequence_id,
                        offset,
                        token_bytes,
                    )
                )
                offset += length
        yield rows
