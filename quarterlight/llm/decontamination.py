"""Detect and remove test-set contamination in training documents, using an FM-index per training shard.

Each task indexes the documents in its partition, a few megabytes at a time, as a sequence of word ids. It runs a
backward search for every window (word n-gram) of the test items, locates the occurrences, and merges the hits into
spans. Documents are never shuffled. Words are compared as bytes, not as hashes.

Test items are broadcast in blocks of bounded size; each additional block costs one more pass over the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.errors import InvalidInputError
from quarterlight.llm.arrays import flag_run_starts, lengths_to_offsets, ranges
from quarterlight.llm.fm_index import FMIndex
from quarterlight.llm.tasks import SHARD_BYTES, Columns, shard_count, with_text_columns
from quarterlight.llm.texts import SPANS_TYPE, WORD_BYTES, Spans, Texts, merge_ranges
from quarterlight.sources.workspace import materialize_checkpoint

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

# One id covers both the end of a document and any run of out-of-vocabulary words; 0 is the index's sentinel.
_UNKNOWN_WORD_ID = 1
_FIRST_WORD_ID = 2


@dataclass(frozen=True)
class _Windows:
    """The distinct windows of a block of items as rows of word ids, with an inverted index from window to items."""

    vocabulary: pa.Array
    phrases: np.ndarray
    item_ids: pa.Array
    holder_offsets: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "_Windows":
        words = Texts.of(items["text"]).lowered().words(WORD_BYTES)
        encoded = pc.dictionary_encode(words.contents())
        word_ids = encoded.indices.to_numpy() + _FIRST_WORD_ID
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        item_indices = np.arange(len(counts)).repeat(counts)
        last_positions = ranges(words.offsets[1:] - counts, counts)

        windows = np.zeros((len(last_positions), width), np.int32)
        for lag in range(width):
            in_bounds = lag < words.counts[item_indices]
            windows[in_bounds, -1 - lag] = word_ids[last_positions[in_bounds] - lag]
        phrases, inverse, item_counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        item_ids = items["item_id"].combine_chunks()
        return cls(
            encoded.dictionary,
            phrases,
            item_ids,
            lengths_to_offsets(item_counts),
            item_indices[inverse.argsort()],
        )


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the byte ranges ``hit_spans``, and the sorted ``item_ids`` of the matched items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item's ``text``, or the whole item if it is shorter. A document's word
    is a hit if it falls within any occurrence of a window, and consecutive hits form one span.

    Null texts have no words, and an item without words matches nothing. An item with a null ``item_id`` produces
    hits but is not listed, and duplicate item ids are listed once. Document ids are ignored; duplicate rows are
    each checked independently.
    """
    if window_words < 1:
        raise InvalidInputError("a window needs at least one word")
    item_ids_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    schema = (
        f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids {item_ids_type}"
    )
    previous_cols = []
    for block in _partition_items(items, block_bytes):
        search = partial(
            _search_shard,
            docs.sparkSession.sparkContext.broadcast(_Windows.of(block, window_words)),
        )
        input_docs = materialize_checkpoint(docs) if previous_cols else docs
        docs = with_text_columns(
            input_docs, search, schema, *previous_cols, batch_bytes=SHARD_BYTES
        )
        docs = docs.withColumn(
            "item_ids", F.array_sort(F.array_distinct(F.array_compact("item_ids")))
        )
        previous_cols = [F.col("hit_spans"), F.col("item_ids")]
    return docs


def with_clean_text(docs: DataFrame) -> DataFrame:
    """Add ``clean_text`` to the output of ``with_contamination``: the text with hit spans removed. Null stays null."""
    data = F.col("text").cast("binary")
    spans = F.col("hit_spans")
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.octet_length("text").cast("long"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return docs.withColumn(
        "clean_text",
        F.when(F.size(spans) > 0, F.array_join(gaps, "")).otherwise(F.col("text")),
    )


def _partition_items(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the items into deduplicated blocks, deriving the block count from their measured size."""
    items = items.select("item_id", "text")
    num_blocks = shard_count(items, block_bytes)
    for block in range(num_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).distinct().toArrow()


def _search_shard(
    block: Broadcast,
    column: pa.Array,
    earlier_spans: pa.Array | None = None,
    earlier_ids: pa.Array | None = None,
) -> Columns:
    windows: _Windows = block.value
    texts = Texts.of(column).lowered()
    words = texts.words(WORD_BYTES)
    phrase_indices, match_starts = _find_occurrences(windows, words)
    match_ends = match_starts + np.count_nonzero(
        windows.phrases[phrase_indices], axis=1
    )
    rows, item_ids = _find_matched_items(
        windows, words.rows[match_starts], phrase_indices
    )

    if earlier_spans is not None:
        spans = earlier_spans.flatten()
        doc_offsets = texts.offsets[_parent_indices(earlier_spans)]
        match_starts = np.append(
            match_starts,
            words.starts.searchsorted(doc_offsets + spans.field("start").to_numpy()),
        )
        match_ends = np.append(
            match_ends,
            words.starts.searchsorted(doc_offsets + spans.field("end").to_numpy()),
        )
        rows = np.append(rows, _parent_indices(earlier_ids))
        item_ids = pa.concat_arrays([item_ids, earlier_ids.flatten()])

    # Adding the row number to each word index leaves a gap between documents, so spans never merge across them.
    positions = np.arange(len(words)) + words.rows
    starts, ends = merge_ranges(positions[match_starts], positions[match_ends - 1] + 1)
    hits = Spans(
        texts,
        words.starts[positions.searchsorted(starts)],
        words.ends[positions.searchsorted(ends) - 1],
    )
    id_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
        np.int32
    )
    return {
        "n_words": words.counts,
        "n_hit": hits.total(ends - starts),
        "hit_spans": hits.listed(),
        "item_ids": pa.ListArray.from_arrays(id_offsets, item_ids.take(rows.argsort())),
    }


def _find_occurrences(windows: _Windows, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the window index and starting word index of every window occurrence in a shard."""
    vocab_indices = pc.index_in(words.contents(), value_set=windows.vocabulary)
    positions = np.arange(len(words)) + words.rows
    word_ids = np.full(len(words) + len(words.texts), _UNKNOWN_WORD_ID, np.int32)
    word_ids[positions] = (
        vocab_indices.fill_null(_UNKNOWN_WORD_ID - _FIRST_WORD_ID).to_numpy()
        + _FIRST_WORD_ID
    )
    indexed = ((word_ids != _UNKNOWN_WORD_ID) | flag_run_starts(word_ids)).nonzero()[0]

    index = FMIndex(word_ids[indexed], _FIRST_WORD_ID + len(windows.vocabulary))
    phrase_indices, first_rows, counts = index.search(windows.phrases)
    return phrase_indices.repeat(counts), positions.searchsorted(
        indexed[index.locate(ranges(first_rows, counts))]
    )


def _find_matched_items(
    windows: _Windows, rows: np.ndarray, phrase_indices: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Map (document, window) matches to distinct (document, item) pairs."""
    rows, phrase_indices = np.divmod(np.unique(rows << 32 | phrase_indices), 1 << 32)
    counts = np.diff(windows.holder_offsets)[phrase_indices]
    item_indices = windows.holders[
        ranges(windows.holder_offsets[phrase_indices], counts)
    ]
    rows, item_indices = np.divmod(
        np.unique(rows.repeat(counts) << 32 | item_indices), 1 << 32
    )
    return rows, windows.item_ids.take(item_indices)


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.arange(len(lists)).repeat(lists.value_lengths().to_numpy())
