"""Distributed key counting: find each shard's shared keys, their corpus-wide counts, and where to route them.

Each shard pre-aggregates its keys and reports each distinct key once, so even a hot key found in a third of all
documents costs one record per shard. A bucket aggregates the reports and responds only for keys that occur in
multiple documents.

With very many buckets, a shard would send only a record or two to each. Reports then go through intermediate
aggregators called *relays*: each aggregates one key range from one group of shards, reports the partial sums, and
forwards the responses to its shards. This limits every task's fan-in and fan-out to a few times the square root of
the number of shards.

Each key has three statistics: ``holders`` (document frequency), ``mentions`` (occurrence count) and ``home`` (the
location of its first occurrence). Consecutive keys of a duplicated passage have the same ``home``, which lets
operators route whole passages or documents instead of individual keys.

Within its bucket, a key is identified by a 32-bit fingerprint. Colliding keys are counted as one: their counts are
inflated and they share a ``home``, which costs a little extra work but never separates equal keys.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.llm.arrays import (
    flag_run_starts,
    distinct_hashes,
    argsort_hashes,
    ranges,
    find_runs,
)
from quarterlight.llm.parcels import (
    assign_buckets,
    serialize_records,
    to_records,
    deserialize_records,
)
from quarterlight.llm.tasks import Columns, Shards, arrow_schema, apply_per_group
from quarterlight.llm.texts import Texts

# Maximum number of buckets that shards report to directly, without relays.
DIRECT_BUCKETS = 16_384

_SHARDS_PER_BUCKET = 2

_COUNT_FIELDS = [("place", "<u2"), ("holders", "<u4"), ("mentions", "<u4")]
_STATS_FIELDS = [("home", "<i8"), ("holders", "<i8"), ("mentions", "<i8")]
_SHARD_TO_BUCKET_DTYPE = np.dtype([("fingerprint", "<u4"), *_COUNT_FIELDS])
_SHARD_TO_RELAY_DTYPE = np.dtype([("fingerprint", "<u8"), *_COUNT_FIELDS])
_RELAY_TO_BUCKET_DTYPE = np.dtype([("fingerprint", "<u4"), *_STATS_FIELDS])
_RESPONSE_DTYPE = np.dtype([("index", "<u4"), *_STATS_FIELDS])

_REPORT_SCHEMA = "bucket int, sender int, first_index long, parcel binary"
_RESPONSE_SCHEMA = "shard int, parcel binary"


class KeyOccurrences(NamedTuple):
    """Key occurrences in a shard, ordered by row. Only the lowest 16 bits of each value in ``places`` are used."""

    keys: np.ndarray
    rows: np.ndarray
    places: np.ndarray


class SharedOccurrences(NamedTuple):
    """Indices of the occurrences whose key appears in multiple documents, with that key's corpus-wide statistics."""

    indices: np.ndarray
    homes: np.ndarray
    holders: np.ndarray
    mentions: np.ndarray


class _Tally(NamedTuple):
    """Aggregated reports: each record's sender, sender-local index and index into ``distinct``, plus per-key stats."""

    senders: np.ndarray
    indices: np.ndarray
    keys: np.ndarray
    distinct: np.ndarray
    homes: np.ndarray
    holders: np.ndarray
    mentions: np.ndarray

    @classmethod
    def of(cls, reports: pa.Table, layout: np.dtype) -> "_Tally":
        reports = reports.sort_by("sender")
        records, lengths = deserialize_records(reports["parcel"], layout)
        senders = reports["sender"].to_numpy().repeat(lengths)
        distinct, keys = distinct_hashes(
            records["fingerprint"].astype(np.uint64) << _dropped_bits(layout)
        )
        locations = (
            records["home"]
            if "home" in layout.names
            else senders.astype(np.int64) << 16 | records["place"]
        )
        homes = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(homes, keys, locations)
        doc_freqs = np.bincount(keys, records["holders"])
        occurrence_counts = np.bincount(keys, records["mentions"])
        indices = ranges(reports["first_index"].to_numpy(), lengths)
        return cls(
            senders, indices, keys, distinct, homes, doc_freqs, occurrence_counts
        )

    def answers(self) -> Columns:
        """Build each sender's response: the statistics of its keys that occur in multiple documents."""
        shared = (self.holders[self.keys] > 1).nonzero()[0]
        keys = self.keys[shared]
        senders = self.senders[shared]
        records = to_records(
            _RESPONSE_DTYPE,
            self.indices[shared],
            self.homes[keys],
            self.holders[keys],
            self.mentions[keys],
        )
        starts, payloads = serialize_records(records, senders)
        return {"shard": senders[starts], "parcel": payloads}


def count_shared_keys(
    shards: Shards, extract_keys: Callable[[Texts], KeyOccurrences]
) -> DataFrame:
    """Count shared keys and return the responses per ``shard``, to be read later by ``match_shared_occurrences``."""

    def build_reports(ways: int, layout: np.dtype) -> DataFrame:
        def report_shard(shard: int, docs: pa.Table) -> Columns:
            return _build_shard_report(
                shard, extract_keys(Texts.of(docs["text"])), ways, layout
            )

        return shards.visit(report_shard, _REPORT_SCHEMA)

    num_buckets = math.ceil(shards.count / _SHARDS_PER_BUCKET)
    if num_buckets <= DIRECT_BUCKETS:
        return _aggregate_reports(
            build_reports(num_buckets, _SHARD_TO_BUCKET_DTYPE), _SHARD_TO_BUCKET_DTYPE
        )
    ways = math.ceil(math.sqrt(num_buckets))
    return _aggregate_reports_via_relays(
        build_reports(ways, _SHARD_TO_RELAY_DTYPE), ways
    )


def match_shared_occurrences(
    keys: np.ndarray, responses: pa.Table
) -> SharedOccurrences:
    """Match a shard's responses to the key occurrences that it reported."""
    records, _ = deserialize_records(responses["parcel"], _RESPONSE_DTYPE)
    distinct, key_indices = distinct_hashes(keys)
    response_by_key = np.full(len(distinct), -1)
    response_by_key[records["index"]] = np.arange(len(records))
    response_by_occurrence = response_by_key[key_indices]
    indices = (response_by_occurrence >= 0).nonzero()[0]
    matched = response_by_occurrence[indices]
    return SharedOccurrences(
        indices,
        records["home"][matched],
        records["holders"][matched],
        records["mentions"][matched],
    )


def _aggregate_reports(reports: DataFrame, layout: np.dtype) -> DataFrame:
    return apply_per_group(
        reports.groupBy("bucket"),
        lambda received: _Tally.of(received, layout).answers(),
        _RESPONSE_SCHEMA,
    )


def _aggregate_reports_via_relays(reports: DataFrame, ways: int) -> DataFrame:
    """Aggregate in two levels: relays split each of the ``ways`` input key ranges into ``ways`` sub-buckets."""
    relay = F.expr(f"int(sender div {ways * _SHARDS_PER_BUCKET} * {ways} + bucket)")
    reports = reports.withColumn("relay", relay)
    schema = arrow_schema(_RESPONSE_SCHEMA)

    def forward_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            _merge_global_stats(
                _Tally.of(received, _SHARD_TO_RELAY_DTYPE), responses
            ).answers(),
            schema,
        )

    partial_sums = apply_per_group(
        reports.groupBy("relay"),
        partial(_build_relay_report, ways=ways),
        _REPORT_SCHEMA,
    )
    relay_responses = _aggregate_reports(partial_sums, _RELAY_TO_BUCKET_DTYPE).groupBy(
        "shard"
    )
    return (
        reports.toDF(*reports.columns)
        .groupBy("relay")
        .cogroup(relay_responses)
        .applyInArrow(forward_responses, _RESPONSE_SCHEMA)
    )


def _build_shard_report(
    shard: int, mentions: KeyOccurrences, ways: int, layout: np.dtype
) -> Columns:
    order = argsort_hashes(mentions.keys)
    keys = mentions.keys[order]
    starts, counts = find_runs(flag_run_starts(keys))
    doc_freqs = np.add.reduceat(
        flag_run_starts(keys, mentions.rows[order]), starts, dtype=np.int64
    )
    return _serialize_reports(
        shard,
        keys[starts],
        (mentions.places[order[starts]], doc_freqs, counts),
        range(ways),
        layout,
    )


def _build_relay_report(received: pa.Table, ways: int) -> Columns:
    tally = _Tally.of(received, _SHARD_TO_RELAY_DTYPE)
    first_bucket = received["bucket"][0].as_py() * ways
    stats = (tally.homes, tally.holders, tally.mentions)
    buckets = range(first_bucket, first_bucket + ways)
    return _serialize_reports(
        received["relay"][0].as_py(),
        tally.distinct,
        stats,
        buckets,
        _RELAY_TO_BUCKET_DTYPE,
    )


def _merge_global_stats(tally: _Tally, responses: pa.Table) -> _Tally:
    """Update a relay's tally in place with the global statistics from the buckets.

    A key without a response occurs in only one document, so the relay's local statistics are already correct.
    """
    records, _ = deserialize_records(responses["parcel"], _RESPONSE_DTYPE)
    for stats, field in (
        (tally.homes, "home"),
        (tally.holders, "holders"),
        (tally.mentions, "mentions"),
    ):
        stats[records["index"]] = records[field]
    return tally


def _serialize_reports(
    sender: int, keys: np.ndarray, stats: tuple, buckets: range, layout: np.dtype
) -> Columns:
    """Serialize sorted, distinct keys by bucket. A key's fingerprint is the bits below those that select its bucket."""
    destinations = buckets.start + assign_buckets(keys, len(buckets))
    fingerprints = keys * np.uint64(len(buckets)) >> _dropped_bits(layout)
    starts, payloads = serialize_records(
        to_records(layout, fingerprints, *stats), destinations
    )
    return {
        "bucket": destinations[starts],
        "sender": [sender] * len(starts),
        "first_index": starts,
        "parcel": payloads,
    }


def _dropped_bits(layout: np.dtype) -> int:
    return 64 - 8 * layout["fingerprint"].itemsize
