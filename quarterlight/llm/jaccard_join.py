"""Near-duplicate detection: an exact Jaccard self-join on word shingles, using R-trees of count vectors.

The corpus is too large for a single tree, so documents are first partitioned into overlapping *buckets* such that
every similar pair shares at least one bucket.

1. Compute the document frequency of every shingle. A document with too many unique shingles can't match any other.
2. Apply prefix filtering: two similar documents must share one of their rarest shingles. Each document is assigned
   to the buckets (``homes``) of its rarest shingles. These are few, since copied text maps to a single bucket.
3. Group equivalent documents by ``twin_key``. They have the same size and differ only in shingles found in no other
   document, so they have the same matches. Only one representative per group is joined, so any number of exact
   copies or filled-in templates costs no more than one document.
4. Within each bucket, generate candidate pairs with an R-tree of count vectors and verify them on their shingles.
   Large buckets are split into blocks, and each pair of blocks (a *tile*) is joined in a separate task.
5. Emit only a spanning forest and link counts from each task, not the pairs. Merge the forests with connected
   components.

Shingles are compared as 64-bit hashes.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.errors import InvalidInputError
from quarterlight.llm.arrays import flag_run_starts, hash_columns, ranges
from quarterlight.llm.census import (
    KeyOccurrences,
    match_shared_occurrences,
    count_shared_keys,
)
from quarterlight.llm.count_rtree import CountRTree, count_vectors, is_similar
from quarterlight.llm.tasks import (
    SHARD_BYTES,
    Columns,
    Shards,
    apply_per_group,
    quoted,
    shuffle_partitions,
    unique_column_name,
)
from quarterlight.llm.texts import Texts, byte_lengths
from quarterlight.operators.components import connected_components
from quarterlight.operators.joins import broadcast_if_small, semi_join
from quarterlight.sources.workspace import materialize_checkpoint, staged

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
SETS_PER_BLOCK = 512

_MIN_SETS_PER_BLOCK = 96
_SHINGLES_PER_BLOCK = 500_000
_WORDS_PER_BATCH = 1 << 16

_PROFILE_SCHEMA = "doc_id long, n_shingles long, n_shared long, twin_key binary, shared binary, homes array<long>"
_FOREST_SCHEMA = "twin_key binary, doc_id long, root long, links long"


def similarity_classes(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    shard_bytes: int = SHARD_BYTES,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct sequences of
    ``shingle_words`` words; a shorter text forms a single shingle. Two rows are linked if their Jaccard similarity
    is at least ``similarity``. ``component_id`` is the minimum id in the connected component, and ``n_links`` is the
    number of directly linked rows. ``shard_bytes`` and ``sets_per_block`` affect task size only, not the result.

    Rows with no words or a null id are never linked, and a null id gives a null component. Duplicate rows are
    linked to each other, while rows that share only an id are each compared on their own text.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise InvalidInputError(
            "the similarity must lie in (0, 1] and a shingle needs at least one word"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    shards = Shards.of(docs, shard_bytes)
    answers = count_shared_keys(shards, partial(_hash_shingles, width=shingle_words))
    build_profiles = partial(_build_profiles, width=shingle_words, threshold=threshold)

    with staged(
        shards.visit_with(answers, build_profiles, _PROFILE_SCHEMA)
    ) as profiles:
        candidates = profiles.where(F.col("twin_key").isNotNull())
        representatives = materialize_checkpoint(
            candidates.groupBy("twin_key", "n_shared", "homes").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("twins")
            )
        )
        shingle_sets = candidates.where(F.col("shared").isNotNull()).select(
            "twin_key", "doc_id", "n_shingles", "shared"
        )
        tiles = _assign_tiles(representatives, shingle_sets, sets_per_block).groupBy(
            "home", "low_block", "high_block"
        )
        forest = materialize_checkpoint(
            apply_per_group(
                tiles, partial(_join_tile, threshold=threshold), _FOREST_SCHEMA
            )
        )

        singletons = profiles.where(F.col("twin_key").isNull())
        singletons = singletons.selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id", "0L AS n_links"
        )
        return materialize_checkpoint(
            _assign_clusters(
                candidates, representatives, forest, threshold
            ).unionByName(singletons)
        )


def one_of_each_class(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop near duplicates, keeping the rows with the minimum id in each cluster and all of their columns.

    Rows with the same id and text are deduplicated to one. Rows with no words or a null id are all kept.
    """
    linked = similarity_classes(docs, similarity, shingle_words).where("n_links > 0")
    keep_col = unique_column_name(docs, "_stays")
    is_canonical = F.bool_and(F.col("doc_id") == F.col("component_id"))
    keep_flags = linked.groupBy("doc_id").agg(
        is_canonical.alias(keep_col), F.count("*").alias("rows")
    )
    keep_flags = materialize_checkpoint(
        keep_flags.where(~F.col(keep_col) | (F.col("rows") > 1)).drop("rows")
    )
    unaffected = docs.join(broadcast_if_small(keep_flags), "doc_id", "left_anti")
    deduplicated = semi_join(
        docs, keep_flags.where(keep_col).select("doc_id")
    ).dropDuplicates(["doc_id", "text"])
    return unaffected.union(deduplicated).select(*map(quoted, docs.columns))


def _hash_shingles(texts: Texts, width: int) -> KeyOccurrences:
    words = texts.lowered().words()
    hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = ranges(words.offsets[:-1], shingle_counts)
    rows = np.arange(len(texts)).repeat(shingle_counts)
    word_counts = words.counts.repeat(shingle_counts)
    return KeyOccurrences(
        hash_columns(*[hashes[starts + i] * (i < word_counts) for i in range(width)]),
        rows,
        rows,
    )


def _build_profiles(
    _shard: int, docs: pa.Table, answers: pa.Table, width: int, threshold: Fraction
) -> Columns:
    """Compute each document's shingle count and, for join candidates, its shared shingles and prefix buckets."""
    keys, rows, _ = _hash_shingles(Texts.of(docs["text"]), width)
    shared = match_shared_occurrences(keys, answers)
    offsets = rows.searchsorted(np.arange(len(docs) + 1))
    shared_offsets = shared.indices.searchsorted(offsets)

    profiles, seen_groups = [], set()
    for row, doc_id in enumerate(docs["doc_id"].to_pylist()):
        size = int(
            np.count_nonzero(
                flag_run_starts(np.sort(keys[offsets[row] : offsets[row + 1]]))
            )
        )
        doc_slice = slice(shared_offsets[row], shared_offsets[row + 1])
        tokens, first_indices = np.unique(
            keys[shared.indices[doc_slice]], return_index=True
        )
        prefix_length = len(tokens) - math.ceil(threshold * size) + 1
        if prefix_length <= 0 or size == 0 or doc_id is None:
            profiles.append((doc_id, size, len(tokens), None, None, None))
            continue
        rarest = first_indices[
            shared.holders[doc_slice][first_indices].argsort(kind="stable")[
                :prefix_length
            ]
        ]
        group_key = xxhash.xxh3_128_digest(tokens, seed=size)
        # Shards are sorted by id, so a group's representative (minimum id) is the first member seen in its shard.
        payload = None if group_key in seen_groups else tokens.tobytes()
        seen_groups.add(group_key)
        profiles.append(
            (
                doc_id,
                size,
                len(tokens),
                group_key,
                payload,
                np.unique(shared.homes[doc_slice][rarest]),
            )
        )
    return dict(
        zip(
            ("doc_id", "n_shingles", "n_shared", "twin_key", "shared", "homes"),
            zip(*profiles),
        )
    )


def _assign_tiles(
    representatives: DataFrame, shingle_sets: DataFrame, sets_per_block: int
) -> DataFrame:
    """Replicate each shingle set to every tile that includes its block, skipping buckets with only one member."""
    members = representatives.withColumn("home", F.explode("homes"))
    # Cost is quadratic in bucket size, so split large buckets further until every task gets some tiles.
    blocks_for_parallelism = F.least(
        F.count("*") / _MIN_SETS_PER_BLOCK,
        F.lit(2 * shuffle_partitions(shingle_sets.sparkSession) ** 0.5),
    )
    n_blocks = F.ceil(
        F.greatest(
            F.count("*") / sets_per_block,
            F.sum("n_shared") / _SHINGLES_PER_BLOCK,
            blocks_for_parallelism,
        )
    )
    bucket_sizes = members.groupBy("home").agg(
        F.count("*").alias("members"), F.least(n_blocks, F.count("*")).alias("blocks")
    )
    routes = (
        members.join(materialize_checkpoint(bucket_sizes.where("members > 1")), "home")
        .groupBy("twin_key", "doc_id")
        .agg(
            F.max("twins").alias("twins"),
            F.collect_list(F.struct("home", "blocks")).alias("routes"),
        )
    )
    return (
        shingle_sets.join(routes, ["twin_key", "doc_id"])
        .select("*", F.inline("routes"))
        .withColumn(
            "earlier_homes",
            F.filter("routes.home", lambda bucket: bucket < F.col("home")),
        )
        .withColumn("block", F.pmod(F.xxhash64("twin_key"), "blocks"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "other_block"),
                "high_block": F.greatest("block", "other_block"),
            }
        )
        .drop("routes", "blocks", "other_block")
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> Columns:
    """Return the tile-local component root (minimum id) and link count of each set that has a match in the tile."""
    ids, sizes, group_sizes = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "twins")
    )
    tokens = np.frombuffer(b"".join(tile["shared"].to_pylist()), np.uint64)
    lengths = byte_lengths(tile["shared"]) // 8
    left, right = _find_candidate_pairs(
        tile, count_vectors(tokens, lengths), sizes, threshold
    )

    # A pair can share several buckets; process it only in the first to avoid double counting.
    earlier_buckets = tile["earlier_homes"].combine_chunks()
    is_first_bucket = (
        _intersection_sizes(
            earlier_buckets.flatten().to_numpy(),
            earlier_buckets.value_lengths().to_numpy(),
            left,
            right,
        )
        == 0
    )
    left = left[is_first_bucket]
    right = right[is_first_bucket]
    is_match = is_similar(
        _intersection_sizes(tokens, lengths, left, right),
        sizes[left] + sizes[right],
        threshold,
    )
    left, right = left[is_match], right[is_match]

    link_counts = np.bincount(left, group_sizes[right], len(ids)) + np.bincount(
        right, group_sizes[left], len(ids)
    )
    linked = link_counts.nonzero()[0]
    return {
        "twin_key": tile["twin_key"].take(linked),
        "doc_id": ids[linked],
        "root": _min_component_ids(ids, left, right)[linked],
        "links": link_counts[linked].astype(np.int64),
    }


def _find_candidate_pairs(
    tile: pa.Table, points: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of row indices, one from each block of the tile, that remain after R-tree pruning."""
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0]
    high_block = tile["high_block"][0]
    low = (blocks == low_block.as_py()).nonzero()[0]
    high = (blocks == high_block.as_py()).nonzero()[0]
    if not len(low) or not len(high):
        return low[:0], high[:0]
    tree = CountRTree(points[low], sizes[low])
    left, right = tree.join(
        tree if low_block == high_block else CountRTree(points[high], sizes[high]),
        threshold,
    )
    return low[left], high[right]


def _intersection_sizes(
    tokens: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact intersection sizes for pairs of the sets concatenated in ``tokens``, using one bitset per set."""
    overlaps = np.zeros(len(left), np.int64)
    if not len(left) or not len(tokens):
        return overlaps
    codes, distinct = pd.factorize(tokens)
    words_per_bitset = len(distinct) // 64 + 1
    bitsets = np.zeros((len(lengths), words_per_bitset), np.uint64)
    word_indices = (np.arange(len(lengths)) * words_per_bitset).repeat(lengths) + (
        codes >> 6
    )
    np.add.at(
        bitsets.reshape(-1), word_indices, np.uint64(1) << (codes & 63).view(np.uint64)
    )
    batch_size = max(1, _WORDS_PER_BATCH // words_per_bitset)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        overlaps[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return overlaps


def _min_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's connected component, using union-find with path compression."""
    roots = np.arange(len(ids))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def _assign_clusters(
    candidates: DataFrame,
    representatives: DataFrame,
    forest: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Propagate each representative's component id and link count to all documents in its group."""
    roots = connected_components(
        forest.selectExpr("doc_id AS a", "root AS b")
    ).withColumnRenamed("node", "doc_id")
    group_results = (
        representatives.join(
            forest.groupBy("twin_key").agg(F.sum("links").alias("links")),
            "twin_key",
            "left",
        )
        .join(roots, "doc_id", "left")
        .selectExpr(
            "twin_key",
            "twins",
            "coalesce(links, 0) AS links",
            "coalesce(root, doc_id) AS root",
        )
    )
    matches_within_group = is_similar(
        F.col("n_shared"), 2 * F.col("n_shingles"), threshold
    )
    n_links = F.col("links") + F.when(
        matches_within_group, F.col("twins") - 1
    ).otherwise(0)
    component_id = F.when(n_links > 0, F.col("root")).otherwise(F.col("doc_id"))
    # A plain shuffle on both sides lets adaptive query execution split a skewed twin_key across tasks.
    joined = candidates.join(materialize_checkpoint(group_results), "twin_key")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        n_links.alias("n_links"),
    )
