"""Exact substring deduplication with suffix arrays: remove passages that also occur in an earlier document.

A single suffix array would be many times the size of the corpus, so the corpus is partitioned into buckets (the
``lane`` column) such that identical windows are co-located, and each bucket gets its own suffix array.

1. A window's *anchor* is its minimizer: the smallest hash among its substrings of about two thirds of its length.
   Identical windows have the same anchor, and adjacent windows usually do too.
2. A global count finds the anchors that occur in several documents. Windows with any other anchor can't be
   duplicates. The rest are merged into passages and shuffled to buckets by their anchor's partition key (``homes``).
3. Identical windows are adjacent in a bucket's suffix array. They are compared byte by byte, and all but those from
   the document with the smallest id (``owner``) are marked as duplicates.
4. To avoid skew, a frequent anchor is salted across as many buckets as it fills. The first occurrences from those
   buckets are shuffled again by window content, so a passage in a third of all documents never lands in one task.
5. The marked spans are shuffled back to their source shards, where they are merged and removed.

Hashes are only used for partitioning; equality is always checked on the window bytes.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterlight.errors import InvalidInputError
from quarterlight.llm.arrays import (
    GOLDEN_GAMMA,
    flag_run_starts,
    hash_columns,
    mix64,
    lengths_to_offsets,
    ranges,
    find_runs,
    slice_by_size,
)
from quarterlight.llm.census import (
    KeyOccurrences,
    match_shared_occurrences,
    count_shared_keys,
)
from quarterlight.llm.suffix_array import suffix_arrays
from quarterlight.llm.tasks import SHARD_BYTES, Columns, Shards, apply_per_group, quoted
from quarterlight.llm.texts import (
    SPANS_TYPE,
    Spans,
    Texts,
    binary_array,
    byte_lengths,
    sliding_uint64,
)

WINDOW_BYTES = 50
OCCURRENCES_PER_LANE = 128

_HOME_BYTES = 1024
_SORT_BATCH_SIZE = 1 << 20
_HASH_BATCH_SIZE = 1 << 15
_NULL_ID_SENTINEL = np.iinfo(np.int64).max

_PASSAGE_SCHEMA = "task int, lane long, salted boolean, owner long, shard int, row long, start long, bytes binary"
_MATCH_SCHEMA = "window binary, owner long, shard int, row long, start long, end long"
_RESULT_SCHEMA = f"removed {SPANS_TYPE}, kept_bytes binary, kept_text string"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def without_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    mentions_per_lane: int = OCCURRENCES_PER_LANE,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed`` (the maximal removed byte ranges), ``kept_bytes`` (the exact remaining bytes) and ``kept_text``
    (the remaining text, minus partially removed characters). Windows are matched against the original input and
    never cross documents. ``shard_bytes`` and ``mentions_per_lane`` control task size and don't affect the result.

    Null text is treated as empty, and texts shorter than a window are unchanged. Duplicates within one document or
    among rows with the same id are kept. Null ids sort last.
    """
    if window_bytes < 8:
        raise InvalidInputError(f"a window needs at least 8 bytes, not {window_bytes}")
    added_columns = StructType.fromDDL(_RESULT_SCHEMA).names
    input_columns = [name for name in docs.columns if name.lower() not in added_columns]
    aliases = {
        name: f"carried_{i}"
        for i, name in enumerate(input_columns)
        if name.lower() not in ("doc_id", "text")
    }
    shards = Shards.of(
        docs,
        shard_bytes,
        *[quoted(name).alias(alias) for name, alias in aliases.items()],
    )

    shared_anchors = count_shared_keys(
        shards, partial(_anchor_occurrences, width=window_bytes)
    )
    n_tasks = math.ceil(shards.count / 2)
    build_passages = partial(
        _build_passages,
        width=window_bytes,
        mentions_per_lane=mentions_per_lane,
        tasks=n_tasks,
    )
    passages = shards.visit_with(shared_anchors, build_passages, _PASSAGE_SCHEMA)
    matches = apply_per_group(
        passages.groupBy("task"),
        partial(_find_matches, width=window_bytes),
        _MATCH_SCHEMA,
    )

    result_df = shards.visit_with(
        _resolve_matches(matches),
        _remove_matched_spans,
        f"{shards.rows.drop('shard').schema.toDDL()}, {_RESULT_SCHEMA}",
    )
    return result_df.select(
        *[F.col(aliases.get(name, name)).alias(name) for name in input_columns],
        *added_columns,
    )


def _compute_anchors(data: bytes, width: int) -> np.ndarray:
    """Compute the anchor of the window at every byte offset, in batches that fit in the CPU cache."""
    ngram_bytes = max(8, width * 2 // 3 // 8 * 8)
    ngrams_per_window = width - ngram_bytes + 1
    blocks = sliding_uint64(data + bytes(width))
    anchors = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _HASH_BATCH_SIZE):
        batch_size = min(_HASH_BATCH_SIZE, len(data) - start)
        block_hashes = blocks[start : start + batch_size + width - 8] * GOLDEN_GAMMA
        block_hashes ^= block_hashes >> 29
        hashes = np.zeros(batch_size + ngrams_per_window - 1, np.uint64)
        for offset in range(0, ngram_bytes, 8):
            hashes += block_hashes[offset : offset + len(hashes)]
            hashes *= GOLDEN_GAMMA
        n_covered = 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered += step
        anchors[start : start + batch_size] = hashes
    return anchors


def _find_anchor_runs(texts: Texts, width: int) -> _AnchorRuns:
    anchors = _compute_anchors(texts.data, width)
    window_stops = np.maximum(texts.offsets[1:] - width, texts.offsets[:-1])
    is_run_start = flag_run_starts(anchors)
    is_run_start[texts.offsets[:-1]] = is_run_start[window_stops] = True
    # Periodic text has a single anchor throughout. Split long runs so that occurrence counts reflect its size.
    starts, run_lengths = find_runs(is_run_start)
    for start, length in zip(
        starts[run_lengths > width], run_lengths[run_lengths > width]
    ):
        is_run_start[start : start + length : width] = True
    starts, run_lengths = find_runs(is_run_start)
    rows = np.arange(len(texts)).repeat(np.diff(starts.searchsorted(texts.offsets)))
    in_bounds = starts < window_stops[rows]
    return _AnchorRuns(
        mix64(anchors[starts[in_bounds]]),
        rows[in_bounds],
        starts[in_bounds],
        run_lengths[in_bounds],
    )


def _anchor_occurrences(texts: Texts, width: int) -> KeyOccurrences:
    runs = _find_anchor_runs(texts, width)
    return KeyOccurrences(runs.anchors, runs.rows, runs.starts // _HOME_BYTES)


def _build_passages(
    shard: int,
    docs: pa.Table,
    answers: pa.Table,
    width: int,
    mentions_per_lane: int,
    tasks: int,
) -> Columns:
    """Select the runs with a shared anchor, and merge consecutive runs in the same bucket into passages."""
    texts = Texts.of(docs["text"])
    runs = _find_anchor_runs(texts, width)
    shared = match_shared_occurrences(runs.anchors, answers)
    _, rows, starts, run_lengths = (column[shared.indices] for column in runs)
    doc_offsets = starts - texts.offsets[rows]

    n_salts = np.exp2(
        np.ceil(np.log2(shared.mentions / mentions_per_lane)).clip(min=0)
    ).astype(np.uint64)
    salt = (
        hash_columns(np.full(len(rows), shard), rows, doc_offsets // _HOME_BYTES)
        % n_salts
    )
    buckets = hash_columns(shared.homes, n_salts, salt)

    first_runs, run_counts = find_runs(
        flag_run_starts(buckets, rows, shared.indices - np.arange(len(rows)))
    )
    lengths = (
        (starts + run_lengths)[first_runs + run_counts - 1]
        - starts[first_runs]
        + width
        - 1
    )
    return {
        "task": (buckets[first_runs] % np.uint64(tasks)).astype(np.int32),
        "lane": buckets[first_runs].view(np.int64),
        "salted": n_salts[first_runs] > 1,
        "owner": docs["doc_id"]
        .fill_null(_NULL_ID_SENTINEL)
        .to_numpy()[rows[first_runs]],
        "shard": np.full(len(first_runs), shard, np.int32),
        "row": rows[first_runs],
        "start": doc_offsets[first_runs],
        "bytes": binary_array(
            texts.codes[ranges(starts[first_runs], lengths)], lengths
        ),
    }


def _find_matches(passages: pa.Table, width: int) -> Columns:
    """Return the duplicate spans in one task's buckets, plus the unresolved windows from salted buckets."""
    content_ids = pc.dictionary_encode(passages["bytes"].combine_chunks()).indices
    sort_keys = ["lane", "content", "owner"]
    passages = passages.append_column("content", content_ids).sort_by(
        [(name, "ascending") for name in sort_keys]
    )
    buckets, content_ids, doc_ids = (passages[name].to_numpy() for name in sort_keys)
    lengths = byte_lengths(passages["bytes"])

    # Identical passages have identical suffixes, so only those from the earliest document need suffix sorting.
    group_starts, group_sizes = find_runs(flag_run_starts(buckets, content_ids))
    is_duplicate = doc_ids > doc_ids[group_starts].repeat(group_sizes)
    match_tables = [
        _to_document_matches(
            passages, is_duplicate.nonzero()[0], 0, lengths[is_duplicate]
        )
    ]

    passages, lengths = passages.filter(~is_duplicate), lengths[~is_duplicate]
    group_starts, _ = find_runs(flag_run_starts(buckets[~is_duplicate]))
    bucket_sizes = np.add.reduceat(lengths, group_starts)
    bounds = np.append(group_starts, len(lengths))
    for batch in slice_by_size(bucket_sizes, _SORT_BATCH_SIZE):
        match_tables += _find_matches_in_lanes(
            passages[bounds[batch.start] : bounds[batch.stop]],
            bucket_sizes[batch],
            width,
        )
    matches = pa.concat_tables(match_tables)
    return dict(zip(matches.column_names, matches.columns))


def _find_matches_in_lanes(
    passages: pa.Table, bucket_sizes: np.ndarray, width: int
) -> list[pa.Table]:
    data = b"".join(passages["bytes"].to_pylist())
    lengths = byte_lengths(passages["bytes"])
    offsets = lengths_to_offsets(lengths)
    passage_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    suffix_order = suffix_arrays(np.frombuffer(data, np.uint8), bucket_sizes)

    windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))
    doc_ids = passages["owner"].to_numpy()[passage_ids]
    in_bounds = np.arange(len(data)) + width <= offsets[1:][passage_ids]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[
        _find_duplicate_positions(
            suffix_order[in_bounds[suffix_order]], windows, doc_ids
        )
    ] = True

    # As in a partial aggregation, deduplicate across salted buckets and emit each window for one document only.
    unresolved = (
        in_bounds & ~is_duplicate & passages["salted"].to_numpy()[passage_ids]
    ).nonzero()[0]
    is_duplicate[
        _find_duplicate_positions(
            unresolved[windows[unresolved].argsort()], windows, doc_ids
        )
    ] = True
    unresolved = unresolved[~is_duplicate[unresolved]]
    contents = binary_array(
        windows[unresolved].view(np.uint8), np.full(len(unresolved), width)
    )

    boundaries = np.diff(is_duplicate, prepend=False).nonzero()[0]
    starts, stops = boundaries[0::2], boundaries[1::2]
    return [
        _to_document_matches(
            passages,
            passage_ids[starts],
            starts - offsets[passage_ids[starts]],
            stops - starts + width - 1,
        ),
        _to_document_matches(
            passages,
            passage_ids[unresolved],
            unresolved - offsets[passage_ids[unresolved]],
            width,
            contents,
        ),
    ]


def _find_duplicate_positions(
    positions: np.ndarray, windows: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Given positions sorted by window, return those whose run of identical windows has a smaller document id."""
    is_run_start = np.ones(len(positions), bool)
    for start in range(1, len(positions), _HASH_BATCH_SIZE):
        batch = windows[positions[start - 1 : start + _HASH_BATCH_SIZE]]
        is_run_start[start : start + _HASH_BATCH_SIZE] = batch[1:] != batch[:-1]
    run_starts, run_lengths = find_runs(is_run_start)
    window_doc_ids = doc_ids[positions]
    return positions[
        window_doc_ids
        > np.minimum.reduceat(window_doc_ids, run_starts).repeat(run_lengths)
    ]


def _to_document_matches(
    passages: pa.Table,
    indices: np.ndarray,
    offsets: np.ndarray | int,
    lengths: np.ndarray | int,
    windows: pa.Array | None = None,
) -> pa.Table:
    """Convert spans in the selected passages to document offsets. A null ``window`` marks a confirmed duplicate."""
    starts = passages["start"].to_numpy()[indices] + offsets
    doc_columns = {
        name: passages[name].to_numpy()[indices] for name in ("owner", "shard", "row")
    }
    windows = pa.nulls(len(indices), pa.binary()) if windows is None else windows
    return pa.table(
        {"window": windows, **doc_columns, "start": starts, "end": starts + lengths}
    )


def _resolve_matches(marks: DataFrame) -> DataFrame:
    """Return confirmed duplicates, plus unresolved windows that occur in another bucket with a smaller document id."""
    is_confirmed = F.col("window").isNull()
    window_spec = Window.partitionBy(
        "window", F.when(is_confirmed, F.xxhash64("shard", "row"))
    )
    ranked_df = marks.withColumn("first_owner", F.min("owner").over(window_spec))
    return ranked_df.filter(
        is_confirmed | (F.col("owner") > F.col("first_owner"))
    ).select("shard", "row", "start", "end")


def _remove_matched_spans(_shard: int, docs: pa.Table, marks: pa.Table) -> Columns:
    texts = Texts.of(docs["text"])
    doc_starts = texts.offsets[marks["row"].to_numpy()]
    removed_spans = Spans.merged(
        texts,
        doc_starts + marks["start"].to_numpy(),
        doc_starts + marks["end"].to_numpy(),
    )
    return {
        **dict(zip(docs.column_names, docs.columns)),
        "removed": removed_spans.listed(),
        "kept_bytes": removed_spans.remaining_bytes(),
        "kept_text": removed_spans.remaining_text(),
    }
