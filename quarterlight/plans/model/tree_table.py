"""A forest stored as a DataFrame with one row per tree, for training sets whose trees would not fit on the driver.

All trees are grown level-wise, with one query per level. Rows are hash-partitioned into blocks and trees are grouped
into bundles. Each task computes histograms for one block and one bundle. The histograms are shuffled by tree and
summed over all blocks to choose the splits. A single block needs no such aggregation, so its trees are fully grown
in one query. Scoring pairs blocks and bundles in the same way. Trees are never collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterlight.errors import InvalidInputError
from quarterlight.operators.joins import union_all
from quarterlight.plans.model import nodes
from quarterlight.plans.model.lines import unpivot_features
from quarterlight.plans.model.settings import FEATURES, ForestSettings
from quarterlight.session import eager_shuffle_cleanup
from quarterlight.sources.workspace import ship_package, staged, materialize_parquet

# Each block shuffles a histogram for every open node, so it needs enough rows to amortize that cost.
ROWS_PER_BLOCK = 400_000

# Maximum total number of leaves in a bundle of trees, which takes about 30 MB.
_LEAVES_PER_BUNDLE = 1_500_000

# Quantile bin edges are chosen from this many equal-width buckets across a feature's range.
_NUM_BUCKETS = 1024

_TREE_SCHEMA = "tree int, nodes binary, gains array<double>"
_BLOCK_SCHEMA = "block int, binning int, row_count int, bins binary"
_HISTOGRAM_SCHEMA = "tree int, small binary, large binary"
_VOTE_SCHEMA = "_block int, tree int, votes binary"

# Ascending bin edges for each feature. Each edge is the inclusive lower bound of the next bin.
Binning = Sequence[Sequence[float]]
Records = Iterator[dict]


@dataclass(frozen=True)
class TreeTable:
    """A fitted forest. The ``binnings`` are assigned to its trees round-robin."""

    settings: ForestSettings
    binnings: Sequence[Binning]
    trees: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        weights: Sequence[float],
        settings: ForestSettings,
        binnings: Sequence[Binning],
    ) -> "TreeTable":
        """Fit the forest on all rows, which need ``line_no``, the features and ``label``. ``weights`` are per class."""
        if settings.bins > nodes.LAST_BIN + 1:
            raise InvalidInputError(
                f"a forest on this many rows can have at most {nodes.LAST_BIN + 1} bins"
            )
        spark = rows.sparkSession
        num_blocks = math.ceil(rows.count() / ROWS_PER_BLOCK)
        ship_package(spark)
        trees = spark.range(settings.trees).select(
            F.col("id").cast("int").alias("tree"),
            F.lit(nodes.ROOT.tobytes()).alias("nodes"),
            F.array_repeat(F.lit(0.0), len(FEATURES)).alias("gains"),
        )
        binned = _bin_features(
            _assign_blocks(rows.withColumnRenamed("line_no", "_row"), num_blocks),
            binnings,
            "label",
        )
        num_partitions = min(
            settings.trees, num_blocks * spark.sparkContext.defaultParallelism
        )
        with eager_shuffle_cleanup(spark), staged(
            binned
        ) as blocks, ExitStack() as previous_level_stack:
            if num_blocks == 1:
                initial_forest = cls(settings, binnings, trees)
                fitted_trees = initial_forest._paired_with(
                    blocks,
                    num_blocks,
                    partial(_fit_single_block_trees, settings, weights),
                    _TREE_SCHEMA,
                )
                return cls(settings, binnings, materialize_parquet(fitted_trees))
            for depth in range(settings.max_depth):
                current_forest = cls(settings, binnings, trees)
                histograms = current_forest._paired_with(
                    blocks,
                    num_blocks,
                    partial(_compute_block_histograms, settings, depth),
                    _HISTOGRAM_SCHEMA,
                )
                by_tree = union_all([trees, histograms]).repartitionById(
                    num_partitions, F.col("tree")
                )
                by_tree = by_tree.sortWithinPartitions("tree", F.isnull("nodes"))
                updated_trees = _map_partitions(
                    by_tree,
                    partial(_grow_one_level, settings, weights, depth),
                    _TREE_SCHEMA,
                )
                with ExitStack() as level_stack:
                    trees = level_stack.enter_context(staged(updated_trees))
                    previous_level_stack.close()
                    previous_level_stack.push(level_stack.pop_all())
            return cls(settings, binnings, materialize_parquet(trees))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        settings: ForestSettings,
        binnings: Sequence[Binning],
    ) -> "TreeTable":
        """Load a forest whose ``trees`` were written as Parquet."""
        return cls(settings, binnings, spark.read.schema(_TREE_SCHEMA).parquet(path))

    def importances(self) -> list[float]:
        """Return each feature's normalized decrease in Gini impurity, or all zeros if no tree has a split."""
        gains = [
            np.array(row.gains)
            for row in sorted(self.trees.select("tree", "gains").collect())
        ]
        importance_sums = sum(
            tree_gains / (tree_gains.sum() or 1) for tree_gains in gains
        )
        return (importance_sums / (importance_sums.sum() or 1)).tolist()

    def _paired_with(
        self, blocks: DataFrame, count: int, func: Callable[..., Records], schema: str
    ) -> DataFrame:
        """Apply ``func(block_id, bins, trees)`` to all ``count`` blocks, with one task per (block, bundle) pair."""
        settings = self.settings
        num_binnings = len(self.binnings)
        bundles_for_cores = blocks.sparkSession.sparkContext.defaultParallelism / count
        bundles_for_memory = settings.trees * 2**settings.max_depth / _LEAVES_PER_BUNDLE
        num_bundles = num_binnings * math.ceil(
            min(max(bundles_for_cores, bundles_for_memory), settings.trees)
            / num_binnings
        )
        replicated_inputs = [
            blocks.selectExpr(
                "*",
                f"explode(sequence(binning, {num_bundles - 1}, {num_binnings})) AS bundle",
            ),
            self.trees.selectExpr(
                "tree",
                "nodes",
                f"tree % {num_bundles} AS bundle",
                f"explode(sequence(0, {count - 1})) AS block",
            ),
        ]

        def process_partition(records: Records) -> Records:
            if (block := next(records, None)) and block["bins"]:
                bins = np.frombuffer(block["bins"], np.uint8).reshape(
                    block["row_count"], -1
                )
                trees = (
                    (record["tree"], np.frombuffer(record["nodes"], nodes.NODE_DTYPE))
                    for record in records
                )
                yield from func(block["block"], bins, trees)

        partitioned = union_all(replicated_inputs).repartitionById(
            count * num_bundles, F.col("block") * num_bundles + F.col("bundle")
        )
        return _map_partitions(
            partitioned.sortWithinPartitions(F.asc_nulls_first("tree")),
            process_partition,
            schema,
        )


def with_mean_votes(rows: DataFrame, forests: dict[str, TreeTable]) -> DataFrame:
    """Replace the features with one column per forest: the class 1 probability averaged over its trees."""
    ship_package(rows.sparkSession)
    rows_with_ids = materialize_parquet(
        rows.withColumn("_row", F.monotonically_increasing_id())
    )
    num_blocks = max(1, math.ceil(rows_with_ids.count() / ROWS_PER_BLOCK))
    block_rows = _assign_blocks(rows_with_ids, num_blocks)
    tree_counts = {name: forest.settings.trees for name, forest in forests.items()}

    def compute_votes(name: str, forest: TreeTable) -> DataFrame:
        votes = forest._paired_with(
            _bin_features(block_rows, forest.binnings),
            num_blocks,
            partial(_sum_bundle_votes, forest.settings),
            _VOTE_SCHEMA,
        )
        return votes.withColumn("forest", F.lit(name))

    def append_mean_votes(block: pa.Table, votes: pa.Table) -> pa.Table:
        block = block.sort_by("_row").drop_columns(["_row", "_block"])
        bundle_votes = sorted(votes.to_pylist(), key=itemgetter("tree"))
        for name, num_trees in tree_counts.items():
            total = sum(
                np.frombuffer(bundle["votes"])
                for bundle in bundle_votes
                if bundle["forest"] == name
            )
            block = block.append_column(name, pa.array(total / num_trees))
        return block

    votes = union_all(compute_votes(*item) for item in forests.items())
    schema = (
        rows_with_ids.drop("_row", *FEATURES)
        .withColumns(dict.fromkeys(forests, F.lit(None).cast("double")))
        .schema
    )
    return (
        block_rows.drop(*FEATURES)
        .groupBy("_block")
        .cogroup(votes.groupBy("_block"))
        .applyInArrow(append_mean_votes, schema)
    )


def compute_quantile_bins(
    rows: DataFrame, ranges: Sequence[tuple[float, float]], bins: int
) -> Binning:
    """Compute roughly equal-frequency bins without sampling. Low-cardinality features get one bin per value."""
    low, high = (F.lit(list(bounds))[F.col("feature_no")] for bounds in zip(*ranges))
    by_bucket = unpivot_features(rows, [], FEATURES).groupBy(
        "feature_no", F.width_bucket("value", low, high, _NUM_BUCKETS)
    )
    bucket_stats = by_bucket.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    )
    binning = []
    for _, feature_buckets in groupby(
        sorted(bucket_stats.select("feature_no", "low", "high", "rows").collect()),
        itemgetter(0),
    ):
        _, lows, highs, row_counts = np.array(list(feature_buckets)).T
        edges = (highs[:-1] + lows[1:]) / 2
        if len(edges) >= bins:
            cdf = row_counts.cumsum()[:-1, None] / row_counts.sum()
            edges = edges[
                np.unique(abs(cdf - np.arange(1, bins) / bins).argmin(axis=0))
            ]
        binning.append(edges.tolist())
    return binning


def _assign_blocks(rows: DataFrame, count: int) -> DataFrame:
    return rows.withColumn(
        "_block", F.pmod(F.xxhash64("_row"), F.lit(count)).cast("int")
    )


def _bin_features(
    block_rows: DataFrame, binnings: Sequence[Binning], *also: str
) -> DataFrame:
    """Encode the features as a uint8 matrix of bin indices for each block and binning.

    The columns in ``also`` are appended without binning, so their values must fit in a byte.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def encode_block(key: tuple, block: pa.Table) -> pa.Table:
        sort_indices = block["_row"].to_numpy().argsort()
        records = []
        for binning_index, binning in enumerate(binnings):
            bins = np.empty((len(block), len(FEATURES) + len(also)), np.uint8)
            for column_index, name in enumerate([*FEATURES, *also]):
                values = block[name].to_numpy()
                bins[:, column_index] = (
                    values
                    if name in also
                    else np.searchsorted(binning[column_index], values, "right")
                )
            records.append(
                dict(
                    zip(
                        arrow_schema.names,
                        [
                            key[0].as_py(),
                            binning_index,
                            len(block),
                            bins[sort_indices].tobytes(),
                        ],
                    )
                )
            )
        return pa.Table.from_pylist(records, arrow_schema)

    return (
        block_rows.select("_block", "_row", *FEATURES, *also)
        .groupBy("_block")
        .applyInArrow(encode_block, _BLOCK_SCHEMA)
    )


def _map_partitions(
    rows: DataFrame, func: Callable[[Records], Records], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. Rows are few and large, so inputs and results are streamed one at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in func(
            batch.slice(offset, 1).to_pylist()[0]
            for batch in batches
            for offset in range(len(batch))
        ):
            yield pa.RecordBatch.from_pylist([record], arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def _compute_block_histograms(
    settings: ForestSettings, depth: int, block: int, bins: np.ndarray, trees: Iterator
) -> Records:
    """Yield this block's encoded histograms for each tree that has open nodes.

    Nearly all counts fit in a byte and are stored in ``small``. Counts of 255 or more go to ``large`` instead,
    with 255 as a sentinel in ``small``.
    """
    columns = bins.T.copy()
    for tree_id, tree_nodes in trees:
        if tree_nodes["is_open"].any():
            counts = nodes.compute_histograms(
                tree_nodes, bins, settings, tree_id, block, depth, columns
            )
            capped_counts = np.minimum(counts, 255).astype(np.uint8)
            yield {
                "tree": tree_id,
                "small": capped_counts.tobytes(),
                "large": counts[capped_counts == 255].tobytes(),
            }


def _grow_one_level(
    settings: ForestSettings, weights: Sequence[float], depth: int, records: Records
) -> Records:
    """Sum each tree's histograms and split its open nodes. Each tree's record must directly precede its histograms."""
    for tree_id, group in groupby(records, itemgetter("tree")):
        tree_record = next(group)
        tree_nodes = np.frombuffer(tree_record["nodes"], nodes.NODE_DTYPE)
        gains = np.array(tree_record["gains"])
        if tree_nodes["is_open"].any():
            tree_nodes, level_gains = nodes.split(
                tree_nodes,
                sum(map(_decode_histogram, group)),
                settings,
                weights,
                tree_id,
                depth,
            )
            gains += level_gains
        yield {"tree": tree_id, "nodes": tree_nodes.tobytes(), "gains": gains}


def _fit_single_block_trees(
    settings: ForestSettings,
    weights: Sequence[float],
    block: int,
    bins: np.ndarray,
    trees: Iterator,
) -> Records:
    """Fit each tree within one task. A single block's histograms are already complete, so they need no shuffle."""
    for tree_id, _ in trees:
        tree_nodes, gains = nodes.fit_tree(bins, settings, weights, tree_id, block)
        yield {"tree": tree_id, "nodes": tree_nodes.tobytes(), "gains": gains}


def _decode_histogram(record: dict) -> np.ndarray:
    capped_counts = np.frombuffer(record["small"], np.uint8)
    counts = capped_counts.astype(np.int64)
    counts[capped_counts == 255] = np.frombuffer(record["large"], np.uint32)
    return counts


def _sum_bundle_votes(
    settings: ForestSettings, block: int, bins: np.ndarray, trees: Iterator
) -> Records:
    """Yield the summed votes of a bundle, keyed by its highest tree ID."""
    bundle = dict(trees)
    votes = nodes.sum_tree_votes(bundle.values(), bins, settings.max_depth)
    yield {"_block": block, "tree": max(bundle, default=-1), "votes": votes.tobytes()}
