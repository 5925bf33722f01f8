"""Train a probabilistic suffix tree on a corpus and score documents with it.

Counts are exact and cover all training documents, which are tokenized once. For each n-gram length, shards
pre-aggregate their counts and shuffle them under hashed keys only. Most n-grams turn out to be rare. For each
frequent one, a single shard that contains it then supplies its context and suffix.

The model grows with the corpus, so it stays in DataFrames and is never collected to the driver. During scoring, each
shard looks up each of its distinct n-grams once per length. Counts and lookup requests are partitioned by the hash
of the full n-gram, so common contexts cause no skew.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quarterlight.llm.arrays import (
    flag_run_starts,
    distinct_hashes,
    argsort_hashes,
    lengths_to_offsets,
    find_runs,
    sort_hashes,
)
from quarterlight.llm.parcels import (
    assign_buckets,
    serialize_records,
    to_records,
    deserialize_records,
)
from quarterlight.llm.suffix_tree import (
    Level,
    RootCounts,
    Tokens,
    TreeSettings,
    select_states,
    with_parent_probability,
    with_probabilities,
)
from quarterlight.llm.tasks import (
    SHARD_BYTES,
    Columns,
    arrow_schema,
    apply_per_group,
    shuffle_partitions,
)
from quarterlight.llm.token_shards import Shard, TokenShards
from quarterlight.session import eager_shuffle_cleanup, with_setting
from quarterlight.sources.workspace import staged, materialize_parquet

_SHARDS_PER_BUCKET = 4

# Score documents in this many passes to limit the lookup requests and responses on disk at any one time.
_TURNS = 2

# Hashes are nearly incompressible. At this level zstd compresses only the runs in their leading bytes.
_HASH_COMPRESSION_LEVEL = -1

# Let Spark use a shuffled hash join, which avoids a sort, when no partition on one side exceeds this size.
_HASH_JOIN_CONF = ("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")

_HASH_DTYPE = np.dtype("<u8")
_PARTIAL_COUNT_DTYPE = np.dtype([("key", _HASH_DTYPE), ("count", "<u4")])
_TOTAL_COUNT_DTYPE = np.dtype([("key", _HASH_DTYPE), ("count", "<i8")])
_NGRAM_RESPONSE_DTYPE = np.dtype([("index", "<u4"), ("weight", "<f8")])
_TOKEN_RESPONSE_DTYPE = np.dtype(
    [("index", "<u4"), ("weight", "<f8"), ("count", "<i8")]
)

_PARTIAL_COUNT_SCHEMA = "bucket int, sender long, parcel binary"
_NGRAM_SCHEMA = "key long, context long, suffix long, count long"
_REQUEST_SCHEMA = "bucket int, sender long, first_index long, parcel binary"
_ENTRY_SCHEMA = "bucket int, parcel binary"
_RESPONSE_SCHEMA = "shard long, parcel binary"
_GAIN_SCHEMA = "shard long, gains binary, answered binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree model: root counts, each training token's ``count`` by hash ``key``, and one level per context length."""

    root: RootCounts
    token_counts: DataFrame
    levels: tuple[Level, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: TreeSettings = TreeSettings(),
        shard_bytes: int = SHARD_BYTES,
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row. With empty input, every token is unknown and has probability 1."""
        texts = docs.select(F.lit(None).alias("doc_id"), "text")
        with (
            eager_shuffle_cleanup(docs.sparkSession),
            with_setting(docs.sparkSession, *_HASH_JOIN_CONF),
            TokenShards.of(texts, shard_bytes) as shards,
            ExitStack() as lower_order_stack,
        ):
            token_counts = materialize_parquet(
                apply_per_group(
                    _partial_counts_by_bucket(shards, 1),
                    _sum_token_counts,
                    "key long, count long",
                )
            )
            root = RootCounts(
                *token_counts.agg(
                    F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
                ).first()
            )
            frequent = token_counts.where(F.col("count") >= settings.min_count)
            lower_order = frequent.withColumn(
                "probability", root.probabilities(F.col("count"))
            )
            backoffs, successors = [], []
            for length in range(2, settings.depth + 2):
                totals = apply_per_group(
                    _partial_counts_by_bucket(shards, length),
                    partial(_sum_frequent_counts, settings.min_count),
                    _RESPONSE_SCHEMA,
                )
                with ExitStack() as level_stack:
                    with staged(totals) as staged_totals:
                        frequent = shards.visit_with(
                            staged_totals,
                            partial(_describe_ngrams, length),
                            _NGRAM_SCHEMA,
                        )
                        ngrams = level_stack.enter_context(
                            staged(with_parent_probability(frequent, lower_order))
                        )
                    states = level_stack.enter_context(
                        staged(select_states(ngrams, lower_order, settings))
                    )
                    # Materialize the previous level only now, to avoid two copies on disk during the joins.
                    if backoffs:
                        successors.append(
                            materialize_parquet(
                                lower_order.select("key", "weight").dropna()
                            )
                        )
                    lower_order_stack.close()
                    backoffs.append(
                        materialize_parquet(
                            states.selectExpr(
                                "context AS key", "log10(backoff) AS weight"
                            )
                        )
                    )
                    lower_order = with_probabilities(ngrams, states, settings)
                    if length <= settings.depth:
                        lower_order = lower_order_stack.enter_context(
                            staged(lower_order)
                        )
                    else:
                        successors.append(
                            materialize_parquet(
                                lower_order.select("key", "weight").dropna()
                            )
                        )
        return cls(root, token_counts, tuple(map(Level, backoffs, successors)))

    def scores(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
        """Score each row, returning only ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. ``score`` is the log10
        probability of the full text, and ``base_score`` is the same under the root (unigram) model. Null or empty
        text contains only the end token. Duplicate rows and rows with a null id are each scored.

        N-gram lengths are looked up sequentially, so only one length's requests are on disk. ``docs`` is read once.
        """
        with (
            eager_shuffle_cleanup(docs.sparkSession),
            TokenShards.of(docs, shard_bytes) as shards,
        ):
            partial_results = []
            for batch in shards.in_parts(_TURNS):
                for length in range(2, len(self.levels) + 2):
                    # The longest n-grams have only successor weights, so look up only those with a known context.
                    contexts = (
                        partial_results[-1:]
                        if length > max(2, len(self.levels))
                        else []
                    )
                    responses = _lookup_ngrams(
                        batch,
                        length,
                        _union_by_name(self._weights(length)),
                        _NGRAM_RESPONSE_DTYPE,
                        *contexts,
                    )
                    gains = batch.visit_with(
                        _union_by_name([responses, *contexts]),
                        partial(_compute_gains, length),
                        _GAIN_SCHEMA,
                    )
                    partial_results.append(materialize_parquet(gains))
            tokens = _union_by_name(
                [self.token_counts.withColumn("weight", F.lit(0.0)), *self._weights(1)]
            ).fillna(0)
            partial_results.append(
                _lookup_ngrams(shards, 1, tokens, _TOKEN_RESPONSE_DTYPE)
            )
            return materialize_parquet(
                shards.visit_with(
                    _union_by_name(partial_results).drop("answered"),
                    partial(_score_shard, self.root),
                    _SCORE_SCHEMA,
                )
            )

    def _weights(self, length: int) -> list[DataFrame]:
        """Return the successor and state weights for one n-gram length. The end token doubles as the start token."""
        successors = [
            level.successors
            for depth, level in enumerate(self.levels, 1)
            if depth + 1 == length
        ]
        return successors + [
            level.states
            for depth, level in enumerate(self.levels, 1)
            if depth == length
        ]


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _bucket_count(df: DataFrame, n_shards: float) -> int:
    """Return a bucket count large enough that each bucket fits in a task and every task has work."""
    return max(
        math.ceil(n_shards / _SHARDS_PER_BUCKET), shuffle_partitions(df.sparkSession)
    )


def _select_ngrams(
    tokens: Tokens, length: int, mail: pa.Table | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of complete n-grams and a mask of their final tokens.

    If ``mail`` has an ``answered`` bitmap, keep only the n-grams whose context was found in the model.
    """
    keys, _, _, is_selected = tokens.grams(length)
    if mail is not None and "answered" in mail.column_names:
        bitmap = np.frombuffer(mail["answered"].drop_null()[0].as_py(), np.uint8)
        is_selected[1:] &= np.unpackbits(bitmap, count=len(keys) - 1).view(bool)
    return keys[is_selected], is_selected


def _count_ngrams(
    shard: Shard, length: int, mail: pa.Table | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the counts of the selected n-grams of the given length."""
    if length == 1:
        order = argsort_hashes(shard.vocabulary)
        return shard.vocabulary[order], np.bincount(shard.numbers)[order]
    keys, _ = _select_ngrams(shard.tokens, length, mail)
    keys.sort()
    run_starts, counts = find_runs(flag_run_starts(keys))
    return keys.take(run_starts), counts


def _route_to_buckets(
    records: np.ndarray, keys: np.ndarray, buckets: int, sender: int | None = None
) -> Columns:
    """Serialize records, already sorted by key, into one payload per bucket."""
    bucket_ids = assign_buckets(keys, buckets)
    starts, payloads = serialize_records(records, bucket_ids, _HASH_COMPRESSION_LEVEL)
    return {
        "bucket": bucket_ids[starts],
        "sender": [sender] * len(starts),
        "first_index": starts,
        "parcel": payloads,
    }


def _route_to_senders(
    records: np.ndarray, source_rows: np.ndarray, received: pa.Table
) -> Columns:
    """Serialize records into responses to their senders. ``source_rows`` maps each record to a row of ``received``."""
    starts, payloads = serialize_records(records, source_rows)
    return {
        "shard": received["sender"].take(source_rows[starts]),
        "parcel": pa.array(payloads, pa.binary()),
    }


def _partial_counts_by_bucket(shards: TokenShards, length: int) -> GroupedData:
    """Count the n-grams of the given length in each shard and group the partial counts by bucket."""
    buckets = _bucket_count(shards.rows, shards.count)
    return shards.visit(
        partial(_emit_partial_counts, length, buckets), _PARTIAL_COUNT_SCHEMA
    ).groupBy("bucket")


def _emit_partial_counts(length: int, buckets: int, shard: Shard) -> Columns:
    keys, counts = _count_ngrams(shard, length)
    return _route_to_buckets(
        to_records(_PARTIAL_COUNT_DTYPE, keys, counts), keys, buckets, shard.number
    )


def _sum_counts(
    at_least: int, bucket: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys whose total count reaches ``at_least``, their totals, and the first row that contains each."""
    records, lengths = deserialize_records(bucket["parcel"], _PARTIAL_COUNT_DTYPE)
    keys, order = sort_hashes(records["key"].copy())
    partial_counts = records["count"].copy().take(order)
    is_run_start = flag_run_starts(keys)
    # Most keys occur in a single shard and fall below the threshold, so drop those before summing.
    candidates = (
        (partial_counts >= at_least) | ~(is_run_start & np.roll(is_run_start, -1))
    ).nonzero()[0]
    run_starts = is_run_start.take(candidates).nonzero()[0]
    prefix_sums = lengths_to_offsets(partial_counts.take(candidates).astype(np.int64))
    counts = np.diff(prefix_sums[run_starts], append=prefix_sums[-1])
    frequent = candidates[run_starts[counts >= at_least]]
    counts = counts[counts >= at_least]
    payload_order = order[frequent].argsort()
    frequent = frequent[payload_order]
    return (
        keys[frequent],
        counts[payload_order],
        lengths.cumsum().searchsorted(order[frequent], "right"),
    )


def _sum_token_counts(bucket: pa.Table) -> Columns:
    keys, counts, _ = _sum_counts(1, bucket)
    return {"key": keys.view(np.int64), "count": counts}


def _sum_frequent_counts(at_least: int, bucket: pa.Table) -> Columns:
    keys, counts, source_rows = _sum_counts(at_least, bucket)
    return _route_to_senders(
        to_records(_TOTAL_COUNT_DTYPE, keys, counts), source_rows, bucket
    )


def _describe_ngrams(length: int, shard: Shard, mail: pa.Table) -> Columns:
    """Add context and suffix hashes to the n-gram totals routed back to this shard."""
    ngrams, (totals, _) = shard.tokens.grams(length), deserialize_records(
        mail["parcel"], _TOTAL_COUNT_DTYPE
    )
    matches, indices = _match_hashes(totals["key"].copy(), ngrams.keys)
    positions = np.empty(len(totals), np.int64)
    is_complete = ngrams.is_whole[matches]
    positions[indices[is_complete]] = matches[is_complete]
    hashes = {"key": ngrams.keys, "context": ngrams.contexts, "suffix": ngrams.suffixes}
    return {
        name: values[positions].view(np.int64) for name, values in hashes.items()
    } | {"count": totals["count"]}


def _lookup_ngrams(
    shards: TokenShards,
    length: int,
    table: DataFrame,
    layout: np.dtype,
    contexts: DataFrame | None = None,
) -> DataFrame:
    """Look up each shard's distinct n-grams in ``table``, identifying matches by their ``index`` among those n-grams."""
    n_table_shards = (
        table.count() * (_HASH_DTYPE.itemsize + layout.itemsize) / shards.shard_bytes
    )
    buckets = _bucket_count(table, shards.count + n_table_shards)
    build_requests = partial(_build_lookup_requests, length, buckets)
    requests = (
        shards.visit(build_requests, _REQUEST_SCHEMA)
        if contexts is None
        else shards.visit_with(contexts, build_requests, _REQUEST_SCHEMA)
    )
    entry_dtype = np.dtype([("key", _HASH_DTYPE), *layout.descr[1:]])
    entries = table.mapInArrow(
        partial(
            _serialize_entries,
            entry_dtype,
            buckets,
            shards.shard_bytes,
            arrow_schema(_ENTRY_SCHEMA),
        ),
        _ENTRY_SCHEMA,
    )

    def lookup_bucket(bucket_requests: pa.Table, bucket_entries: pa.Table) -> pa.Table:
        (hashes, lengths), (records, _) = deserialize_records(
            bucket_requests["parcel"], _HASH_DTYPE
        ), deserialize_records(bucket_entries["parcel"], entry_dtype)
        keys, indices = distinct_hashes(records["key"].copy())
        matches, positions = _match_hashes(keys, hashes)
        offsets = lengths_to_offsets(lengths)
        source_rows = np.arange(len(lengths)).repeat(
            np.diff(matches.searchsorted(offsets))
        )
        indices_in_shard = (
            matches
            + (bucket_requests["first_index"].to_numpy() - offsets[:-1])[source_rows]
        )
        sums = [
            np.bincount(indices, records[name])[positions] for name in layout.names[1:]
        ]
        return pa.table(
            _route_to_senders(
                to_records(layout, indices_in_shard, *sums),
                source_rows,
                bucket_requests,
            )
        )

    return (
        requests.groupBy("bucket")
        .cogroup(entries.groupBy("bucket"))
        .applyInArrow(lookup_bucket, _RESPONSE_SCHEMA)
    )


def _serialize_entries(
    layout: np.dtype,
    buckets: int,
    batch_bytes: int,
    fields: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize lookup table rows into payloads, bucketed by ``key``."""
    for first_batch in batches:
        table = pa.Table.from_batches(
            [first_batch, *islice(batches, batch_bytes // max(first_batch.nbytes, 1))]
        )
        keys, order = sort_hashes(table["key"].to_numpy().view(np.uint64))
        records = to_records(
            layout,
            keys,
            *[table[name].to_numpy().take(order) for name in layout.names[1:]],
        )
        yield pa.RecordBatch.from_pydict(
            _route_to_buckets(records, keys, buckets), fields
        )


def _match_hashes(
    keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the hashes found in the distinct ``keys``, and their positions in ``keys``.

    A prefilter on the low bits rejects most non-matches before the exact lookup.
    """
    prefilter = np.zeros(8 << len(keys).bit_length(), bool)
    prefilter[keys.view(np.int64) & len(prefilter) - 1] = True
    candidates = prefilter.take(hashes.view(np.int64) & len(prefilter) - 1).nonzero()[0]
    positions = pd.Index(keys).get_indexer(hashes[candidates])
    return candidates[positions >= 0], positions[positions >= 0]


def _build_lookup_requests(
    length: int, buckets: int, shard: Shard, mail: pa.Table | None = None
) -> Columns:
    keys, _ = _count_ngrams(shard, length, mail)
    return _route_to_buckets(keys, keys, buckets, shard.number)


def _align_responses(keys: np.ndarray, mail: pa.Table, layout: np.dtype) -> Columns:
    """Align lookup responses with the requested ``keys``, which may be unsorted and contain duplicates.

    ``is_answered`` flags the keys that were found. Values for all other keys default to 0.
    """
    distinct, indices = distinct_hashes(keys)
    responses, _ = deserialize_records(mail["parcel"].drop_null(), layout)

    def align_to_keys(values: np.ndarray) -> np.ndarray:
        dense = np.zeros(len(distinct), values.dtype)
        dense[responses["index"]] = values
        return dense.take(indices)

    return {name: align_to_keys(responses[name]) for name in layout.names[1:]} | {
        "is_answered": align_to_keys(np.True_)
    }


def _compute_gains(length: int, shard: Shard, mail: pa.Table) -> Columns:
    """Sum each document's n-gram weights for one length, and flag lookup hits in a per-token ``answered`` bitmap."""
    keys, is_selected = _select_ngrams(shard.tokens, length, mail)
    responses = _align_responses(keys, mail, _NGRAM_RESPONSE_DTYPE)
    weights = np.zeros(len(is_selected))
    is_found = np.zeros(len(is_selected), bool)
    weights[is_selected], is_found[is_selected] = (
        responses["weight"],
        responses["is_answered"],
    )
    gains = shard.tokens.total(weights)
    found_bitmap = np.packbits(is_found)
    return {
        "shard": [shard.number],
        "gains": [gains.tobytes()],
        "answered": [found_bitmap.tobytes()],
    }


def _score_shard(root: RootCounts, shard: Shard, mail: pa.Table) -> Columns:
    tokens = shard.tokens
    token_stats = _align_responses(shard.vocabulary, mail, _TOKEN_RESPONSE_DTYPE)

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return tokens.total(values.take(shard.numbers))

    base_score = sum_per_doc(np.log10(root.probabilities(token_stats["count"])))
    gains = sum(
        map(np.frombuffer, sorted(mail["gains"].drop_null().to_pylist())),
        sum_per_doc(token_stats["weight"]),
    )
    return {
        "doc_id": shard.doc_ids,
        "n_tokens": np.diff(tokens.offsets),
        "n_known": sum_per_doc((token_stats["count"] > 0).astype(np.int64)),
        "base_score": base_score,
        "score": base_score + gains,
    }
