"""Task-local routines for building and traversing Gini decision trees, vectorised one level at a time.

A tree is an array of nodes with the root first. A point goes to the left node, at index ``child``, if its ``feature``
is at most ``threshold``, and otherwise to the right node at ``child + 1``. A leaf has child 0, and its ``votes`` divide
``VOTES_PER_TREE`` among the classes. Votes are integers, so their sum does not depend on aggregation order.
"""

from collections.abc import Iterator

import numpy as np

VOTES_PER_TREE = 1 << 15


def node_dtype(classes: int) -> np.dtype:
    return np.dtype(
        [
            ("threshold", "<f8"),
            ("feature", "<i4"),
            ("child", "<i4"),
            ("votes", "<u2", (classes,)),
        ]
    )


def leaves(tallies: np.ndarray) -> np.ndarray:
    """Create a leaf node for each row of class weights in ``tallies``."""
    nodes = np.zeros(len(tallies), node_dtype(tallies.shape[1]))
    nodes["votes"] = np.rint(
        VOTES_PER_TREE * (tallies / np.maximum(tallies.sum(axis=1, keepdims=True), 1))
    )
    return nodes


def find_leaves(nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the leaf index for each point."""
    child = nodes["child"].astype(np.intp)
    feature = nodes["feature"].copy()
    threshold = nodes["threshold"].copy()
    values = np.ravel(points)
    num_features = points.shape[1]
    leaf_ids = np.zeros(len(points), np.intp)
    active_rows = np.arange(len(points) if child[0] else 0)
    node_ids = leaf_ids[active_rows]
    while len(active_rows):
        node_ids = child.take(node_ids) + (
            values.take(active_rows * num_features + feature.take(node_ids))
            > threshold.take(node_ids)
        )
        if len(non_leaf := np.flatnonzero(child.take(node_ids) > 0)) < len(node_ids):
            leaf_ids[active_rows] = node_ids
            active_rows = active_rows.take(non_leaf)
            node_ids = node_ids.take(non_leaf)
    return leaf_ids


def group_by_leaf(
    nodes: np.ndarray, columns: np.ndarray, rows: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty leaf of a small tree, from left to right, with the indices of its points.

    ``columns`` has shape (features, points). If ``rows`` is given, only the points at those indices are included.
    """
    stack = [(0, np.arange(columns.shape[1]) if rows is None else rows)]
    while stack:
        node, rows = stack.pop()
        threshold, feature, child, _ = nodes.item(node)
        if len(rows) and child:
            is_right = columns[feature].take(rows) > threshold
            stack += [
                (child + 1, rows.compress(is_right)),
                (child, rows.compress(~is_right)),
            ]
        elif len(rows):
            yield node, rows


def depth_first_positions(nodes: np.ndarray) -> np.ndarray:
    """Return each node's position in a pre-order traversal, visiting the left subtree first."""
    preorder, stack = [], [0]
    while stack:
        preorder.append(stack.pop())
        if child := nodes["child"][preorder[-1]]:
            stack += [child + 1, child]
    return np.argsort(preorder)


def between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a split threshold between two values: the midpoint, or ``low`` if the midpoint rounds to ``high``."""
    midpoint = low / 2 + high / 2
    return np.where((low <= midpoint) & (midpoint < high), midpoint, low)


def find_best_splits(
    sizes: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's best split purity and the index of the last value to the left of that split.

    ``values`` consists of ascending segments with lengths ``sizes``, and ``weights`` has one row per class. Purity is
    the segment's total weight minus its weighted Gini impurity after the split; it is negative if all values are equal.
    """
    ends = np.cumsum(sizes) - 1
    starts = ends + 1 - sizes
    left = np.cumsum(weights, axis=1, dtype=np.float64)
    right = np.repeat(left[:, ends], sizes, axis=1)
    right -= left
    left -= np.repeat(left[:, starts] - weights[:, starts], sizes, axis=1)
    purity = _purity(left)
    purity += _purity(right)
    np.putmask(purity[:-1], values[1:] == values[:-1], -1)
    purity[ends] = -1
    best_purity = np.maximum.reduceat(purity, starts)
    best_indices = np.flatnonzero(purity == np.repeat(best_purity, sizes))
    return best_purity, best_indices[np.searchsorted(best_indices, starts)]


def _purity(weights: np.ndarray) -> np.ndarray:
    sum_squares = np.einsum("ij,ij->j", weights, weights)
    total = weights.sum(axis=0)
    return np.divide(sum_squares, np.maximum(total, 1, out=total), out=sum_squares)


def sample_split_features(
    is_varying: np.ndarray, max_features: int, chance: np.random.Generator
) -> np.ndarray:
    """Randomly sample ``max_features`` features for each node, taking non-constant features first."""
    return np.argsort(chance.random(is_varying.shape) - is_varying, axis=-1)[
        ..., :max_features
    ]


def grow(
    points: np.ndarray,
    tallies: np.ndarray,
    tried: int,
    max_depth: float,
    chance: np.random.Generator,
) -> np.ndarray:
    """Build a decision tree from ``points`` and their class weights in ``tallies``.

    Each node uses the best of all splits on ``tried`` randomly sampled features. Splitting stops only at ``max_depth``,
    or when a node contains a single class or a single distinct point.
    """
    num_points, num_features = points.shape
    # A *slot* is a point's index in the concatenated per-feature sort orders. Sorting a feature's slots sorts by value.
    slot_rows = np.argsort(np.ascontiguousarray(points.T), axis=1)
    slot_values = np.take_along_axis(points.T, slot_rows, axis=1).ravel()
    slot_weights = tallies.T.take(slot_rows.ravel(), axis=1)
    row_slots = np.empty((num_points, num_features), np.int32)
    row_slots[slot_rows, np.arange(num_features)[:, None]] = np.arange(
        num_points * num_features
    ).reshape(num_features, num_points)
    slots = np.arange(num_points)
    sizes = np.array([num_points])
    levels = []
    num_nodes = 0
    while True:
        starts = np.cumsum(sizes) - sizes
        active_slots = row_slots.take(slot_rows.take(slots), axis=0)
        class_totals = np.add.reduceat(
            slot_weights.take(slots, axis=1), starts, axis=1
        ).T
        is_varying = (
            slot_values[np.minimum.reduceat(active_slots, starts)]
            < slot_values[np.maximum.reduceat(active_slots, starts)]
        )
        can_split = (
            (np.count_nonzero(class_totals, axis=1) > 1)
            & is_varying.any(axis=1)
            & (len(levels) < max_depth)
        )
        levels.append(level := leaves(class_totals))
        num_nodes += len(level)
        if not can_split.any():
            return np.concatenate(levels)

        row_offsets = np.flatnonzero(np.repeat(can_split, sizes)) * num_features
        sizes = sizes[can_split]
        node_prefix = np.repeat(np.arange(len(sizes)) << 32, sizes)
        candidates = []
        sort_orders = []
        for feature in sample_split_features(is_varying[can_split], tried, chance).T:
            sorted_slots = node_prefix + active_slots.take(
                row_offsets + np.repeat(feature, sizes)
            )
            sorted_slots.sort()
            sorted_slots -= node_prefix
            values = slot_values.take(sorted_slots)
            purity, split_index = find_best_splits(
                sizes, values, slot_weights.take(sorted_slots, axis=1)
            )
            candidates.append(
                (
                    purity,
                    feature,
                    between(values[split_index], values[split_index + 1]),
                    split_index,
                )
            )
            sort_orders.append(sorted_slots)
        purities, features, thresholds, split_indices = map(np.array, zip(*candidates))
        best_splits = purities.argmax(axis=0), np.arange(len(sizes))
        level["feature"][can_split], level["threshold"][can_split] = (
            features[best_splits],
            thresholds[best_splits],
        )
        level["child"][can_split] = num_nodes + 2 * best_splits[1]

        # When sorted by the selected feature, the left child's points precede the right child's.
        slots = sort_orders[0]
        for candidate_index, sorted_slots in enumerate(sort_orders[1:], 1):
            np.putmask(
                slots, np.repeat(best_splits[0] == candidate_index, sizes), sorted_slots
            )
        right_sizes = np.cumsum(sizes) - 1 - split_indices[best_splits]
        sizes = np.column_stack([sizes - right_sizes, right_sizes]).ravel()
