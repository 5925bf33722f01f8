"""Per-task operations on one tree and one block of binned rows: traversal, histogram building and split selection.

A tree is an array of nodes in level order. A row goes to node ``left`` if its bin for ``feature`` is at most ``cut``,
and to ``left + 1`` otherwise. A leaf points to itself, and has ``is_open`` set while it can still be split.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from quarterlight.plans.model.settings import FEATURES, MIN_GAIN, ForestSettings

NODE_DTYPE = np.dtype(
    [
        ("feature", "u1"),
        ("cut", "u1"),
        ("is_open", "?"),
        ("left", "<i4"),
        ("share", "<f4"),
    ]
)
LAST_BIN = 255
ROOT = np.array([(0, LAST_BIN, True, 0, 0.5)], NODE_DTYPE)

_FEATURES_TRIED = math.ceil(math.sqrt(len(FEATURES)))

# Sized so that a batch stays in the CPU cache during tree traversal and histogram updates.
_ROWS_PER_BATCH = 8_192

# Number of upper tree levels traversed node by node. Their node IDs must fit in one byte.
_UPPER_LEVELS = 5


def find_leaf_nodes(
    nodes: np.ndarray, bins: np.ndarray, rows: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ID of the node that each selected row of ``bins`` reaches after ``depth`` splits."""
    leaves = np.empty(len(rows), np.intp)
    for batch, _, node_ids in _route_row_batches(nodes, bins, rows, depth):
        leaves[batch] = node_ids
    return leaves


def sum_tree_votes(
    trees: Iterable[np.ndarray], bins: np.ndarray, depth: int
) -> np.ndarray:
    """Sum each row's class 1 probability over the trees, evaluating each tree down to ``depth``."""
    columns = bins.T.copy()
    rows = np.arange(len(bins))
    votes = np.zeros(len(bins))
    for nodes in trees:
        probabilities = nodes["share"].astype(float)
        for batch, _, node_ids in _route_row_batches(nodes, bins, rows, depth, columns):
            votes[batch] += _at(probabilities, node_ids)
    return votes


def _traverse_upper_levels(
    nodes: np.ndarray, columns: np.ndarray, num_levels: int
) -> np.ndarray:
    """Return each row's node ID after ``num_levels`` splits (at most ``_UPPER_LEVELS``), given column-major bins.

    There are few nodes near the root, so testing all rows against each node is cheaper than a per-row node lookup.
    """
    node_ids, frontier = np.zeros(columns.shape[1], np.uint8), [0]
    upper_nodes = nodes[["feature", "cut", "left"]][: 2**num_levels].tolist()
    for _ in range(num_levels):
        internal_nodes = [
            (node, *upper_nodes[node])
            for node in frontier
            if upper_nodes[node][-1] != node
        ]
        for node, feature, cut, left in internal_nodes:
            deltas = (columns[feature] > cut).view(np.uint8)
            deltas += left - node
            deltas *= (node_ids == node).view(np.uint8)
            node_ids += deltas
        frontier = [child for *_, left in internal_nodes for child in (left, left + 1)]
    return node_ids


def compute_histograms(
    nodes: np.ndarray,
    bins: np.ndarray,
    settings: ForestSettings,
    tree: int,
    block_id: int,
    depth: int,
    columns: np.ndarray | None = None,
) -> np.ndarray:
    """Count the tree's sampled rows in a block by candidate feature, class, open node and bin.

    The last column of ``bins`` is the class label. Passing ``columns``, a transposed copy of ``bins``, speeds up
    traversal of the upper levels.
    """
    rows, sample_counts = _sample_rows(len(bins), settings, tree, block_id)
    return _accumulate_bin_counts(
        nodes,
        bins,
        _route_row_batches(nodes, bins, rows, depth, columns),
        sample_counts,
        settings,
        tree,
        depth,
    )


def fit_tree(
    bins: np.ndarray,
    settings: ForestSettings,
    class_weights: Sequence[float],
    tree: int,
    block_id: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a whole tree on a single-block training set and return its nodes and per-feature gains.

    Rows are sampled once and advanced one level per iteration.
    """
    rows, sample_counts = _sample_rows(len(bins), settings, tree, block_id)
    nodes = ROOT
    gains = np.zeros(len(FEATURES))
    batches = list(_route_row_batches(ROOT, bins, rows, 0))
    for depth in range(settings.max_depth):
        if not nodes["is_open"].any():
            break
        features, transitions = _build_routing_table(nodes)
        for _, row_offsets, node_ids in batches:
            _descend(features, transitions, bins, row_offsets, node_ids)
        histograms = _accumulate_bin_counts(
            nodes, bins, batches, sample_counts, settings, tree, depth
        )
        nodes, level_gains = split(
            nodes, histograms, settings, class_weights, tree, depth
        )
        gains += level_gains
    return nodes, gains


def _sample_rows(
    count: int, settings: ForestSettings, tree: int, block_id: int
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return a tree's sampled row indices and their bootstrap counts, or all rows and None without bootstrapping."""
    if not settings.bootstrap:
        return np.arange(count), None
    sample_counts = np.bincount(
        _make_rng(settings, tree, 0, block_id).integers(count, size=count)
    )
    rows = (sample_counts > 0).nonzero()[0]
    return rows, sample_counts.astype(np.uint32).take(rows)


def _accumulate_bin_counts(
    nodes: np.ndarray,
    bins: np.ndarray,
    batches: Iterable[tuple],
    sample_counts: np.ndarray | None,
    settings: ForestSettings,
    tree: int,
    depth: int,
) -> np.ndarray:
    is_open = nodes["is_open"]
    num_open = int(is_open.sum())
    slots = np.where(is_open, is_open.cumsum() - 1, num_open)
    candidate_features = _sample_features(settings, tree, depth, num_open).take(
        slots, axis=1, mode="clip"
    )
    histogram_offsets = ((slots[:, None] + [0, num_open + 1]) * settings.bins).ravel()
    histograms = np.zeros(
        (_FEATURES_TRIED, 2 * (num_open + 1) * settings.bins), np.uint32
    )
    for batch, row_offsets, node_ids in batches:
        base_offsets = _at(
            histogram_offsets, 2 * node_ids + _at(bins, row_offsets + len(FEATURES))
        )
        increments = np.uint32(1) if sample_counts is None else sample_counts[batch]
        for histogram, features in zip(histograms, candidate_features):
            np.add.at(
                histogram,
                base_offsets + _at(bins, _at(features, node_ids) + row_offsets),
                increments,
            )
    return histograms.reshape(_FEATURES_TRIED, 2, num_open + 1, settings.bins)[
        :, :, :num_open
    ].ravel()


def split(
    nodes: np.ndarray,
    histograms: np.ndarray,
    settings: ForestSettings,
    class_weights: Sequence[float],
    tree: int,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow the tree by one level and return it with each feature's impurity decrease.

    ``histograms`` is the output of ``compute_histograms`` summed over all blocks.
    """

    def weighted_impurity(rows: np.ndarray) -> np.ndarray:
        negative = rows[0] * class_weights[0]
        positive = rows[1] * class_weights[1]
        return negative * positive / (negative + positive)

    def total_weight(rows: np.ndarray) -> np.ndarray:
        return rows[0] * class_weights[0] + rows[1] * class_weights[1]

    open_ids = nodes["is_open"].nonzero()[0]
    candidates, left, totals, node_offsets = _cuts(
        histograms.reshape(_FEATURES_TRIED, 2, len(open_ids), settings.bins)
    )
    cuts_per_node = np.diff(node_offsets, append=len(candidates))
    right = totals.repeat(cuts_per_node, axis=1) - left
    with np.errstate(invalid="ignore"):
        child_impurity = weighted_impurity(left) + weighted_impurity(right)
    child_impurity[
        np.minimum(left[0] + left[1], right[0] + right[1])
        < max(settings.min_leaf_rows, 1)
    ] = np.inf
    min_impurity = np.minimum.reduceat(child_impurity, node_offsets)
    gains = weighted_impurity(totals) - min_impurity
    splittable = (gains >= MIN_GAIN * total_weight(totals)).nonzero()[0]
    min_indices = (child_impurity == min_impurity.repeat(cuts_per_node)).nonzero()[0]
    best_indices = min_indices[min_indices.searchsorted(node_offsets[splittable])]
    best_splits = candidates[best_indices] % (_FEATURES_TRIED * settings.bins)
    features = _sample_features(settings, tree, depth, len(open_ids))[
        best_splits // settings.bins, splittable
    ]

    child_counts = np.stack(
        [left[:, best_indices], right[:, best_indices]], axis=-1
    ).reshape(2, -1)
    children = ROOT.repeat(2 * len(splittable))
    children["left"] = len(nodes) + np.arange(len(children))
    children["share"] = child_counts[1] * class_weights[1] / total_weight(child_counts)
    children["is_open"] = child_counts.all(axis=0) & (
        child_counts.sum(axis=0) >= 2 * settings.min_leaf_rows
    )
    new_tree = np.concatenate([nodes, children])
    new_tree["is_open"][open_ids], new_tree["share"][open_ids] = False, totals[
        1
    ] * class_weights[1] / total_weight(totals)
    for field, values in {
        "feature": features,
        "cut": best_splits % settings.bins,
        "left": children["left"][::2],
    }.items():
        new_tree[field][open_ids[splittable]] = values
    return new_tree, np.bincount(features, gains[splittable], len(FEATURES))


def _cuts(
    histograms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate candidate splits at non-empty bins only, since most bins are empty deep in a tree.

    Return the candidates' flat (node, feature, bin) indices, their cumulative class counts within each feature,
    each node's class totals, and the offset of each node's first candidate.
    """
    num_features, _, num_nodes, num_bins = histograms.shape
    totals = histograms[0].sum(axis=-1, dtype=np.int64)
    by_node = histograms.transpose(1, 2, 0, 3).reshape(2, -1)
    candidates = np.logical_or(*by_node).nonzero()[0]
    offsets = candidates.searchsorted(np.arange(num_nodes * num_features) * num_bins)
    counts = by_node.take(candidates, axis=1).astype(np.int64, copy=False)
    # Each feature's histogram sums to the node total, so subtracting it resets the cumulative sum between features.
    counts[:, offsets[1:]] -= totals.repeat(num_features, axis=1)[:, :-1]
    return (
        candidates,
        counts.cumsum(axis=1, out=counts).astype(float),
        totals.astype(float),
        offsets[::num_features],
    )


def _route_row_batches(
    nodes: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    depth: int,
    columns: np.ndarray | None = None,
) -> Iterator[tuple]:
    """Yield each batch's slice of ``rows``, its flat row offsets into ``bins`` and the node IDs its rows reach."""
    features, transitions = _build_routing_table(nodes)
    upper_levels = 0 if columns is None else min(depth, _UPPER_LEVELS)
    start_nodes = (
        _traverse_upper_levels(nodes, columns, upper_levels)
        if upper_levels
        else np.zeros(len(bins), np.uint8)
    )
    for batch_start in range(0, len(rows), _ROWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _ROWS_PER_BATCH)
        row_offsets = rows[batch] * bins.shape[1]
        node_ids = _at(start_nodes, rows[batch]).astype(np.intp)
        for _ in range(depth - upper_levels):
            _descend(features, transitions, bins, row_offsets, node_ids)
        yield batch, row_offsets, node_ids


def _build_routing_table(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and a packed transition, where ``(transition + bin) >> 8`` is the child ID.

    A bin above the cut overflows the low byte, and the carry selects the right child.
    """
    return nodes["feature"].astype(np.intp), (nodes["left"].astype(np.intp) << 8) + (
        LAST_BIN - nodes["cut"]
    )


def _descend(
    features: np.ndarray,
    transitions: np.ndarray,
    bins: np.ndarray,
    row_offsets: np.ndarray,
    node_ids: np.ndarray,
) -> None:
    """Move each row one level down the tree, updating ``node_ids`` in place."""
    np.right_shift(
        _at(transitions, node_ids) + _at(bins, _at(features, node_ids) + row_offsets),
        8,
        out=node_ids,
    )


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values using the fastest ``take`` mode. The indices in ``places`` must be in bounds."""
    return values.take(places, mode="wrap")


def _sample_features(
    settings: ForestSettings, tree: int, depth: int, count: int
) -> np.ndarray:
    """Sample features without replacement, one column per open node in a level, seeded identically in every task."""
    return (
        _make_rng(settings, tree, 1, depth)
        .random((count, len(FEATURES)))
        .argsort()[:, :_FEATURES_TRIED]
        .T.copy()
    )


def _make_rng(settings: ForestSettings, *stream_keys: int) -> np.random.Generator:
    return np.random.default_rng([settings.seed % 2**32, *stream_keys])
