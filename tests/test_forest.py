"""Tests for arbitrary-depth trees, using a recursive reference check and tasks much smaller than the dataset."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.learning import forest, trees
from tallyloom.learning.forest import Forest, ForestLearner
from tallyloom.workspace import literal_table
from tests.support import tuples

EXAMPLE_SCHEMA = "id bigint, label int, features array<double>"


def examples(spark, features, labels):
    return literal_table(
        spark,
        zip(range(-5, len(features)), labels.tolist(), features.tolist()),
        EXAMPLE_SCHEMA,
    )


def impurity(class_counts):
    totals = class_counts.sum(axis=0)
    return totals.sum() - (totals**2).sum() / totals.sum()


def test_splits_minimize_impurity_and_leaves_are_pure_or_unsplittable():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (300, 3)).astype(float)
    class_counts = np.eye(3)[rng.integers(0, 3, 300)] * rng.integers(1, 4, (300, 1))
    nodes = trees.grow(features, class_counts, 3, math.inf, rng)

    def check_node(node, node_mask):
        def split_impurity(feature, threshold):
            left_mask = features[:, feature] <= threshold
            return impurity(class_counts[node_mask & left_mask]) + impurity(
                class_counts[node_mask & ~left_mask]
            )

        splits = [
            (feature, value)
            for feature in range(3)
            for value in np.unique(features[node_mask, feature])[:-1]
        ]
        if not node["child"]:
            assert not splits or impurity(class_counts[node_mask]) == 0
            class_proportions = (
                class_counts[node_mask].sum(axis=0) / class_counts[node_mask].sum()
            )
            assert node["votes"] / trees.VOTES_PER_TREE == pytest.approx(
                class_proportions, abs=1e-4
            )
            return
        assert split_impurity(node["feature"], node["threshold"]) == pytest.approx(
            min(split_impurity(*split) for split in splits)
        )
        left_mask = features[:, node["feature"]] <= node["threshold"]
        check_node(nodes[node["child"]], node_mask & left_mask)
        check_node(nodes[node["child"] + 1], node_mask & ~left_mask)

    check_node(nodes[0], np.ones(300, bool))


def test_splits_separate_adjacent_and_very_large_floats():
    features = np.array(
        [[1.0], [np.nextafter(1.0, 2)], [np.nextafter(1.0, 0)], [1.7e308], [1.6e308]]
    )
    labels = np.array([0, 1, 1, 1, 0])
    nodes = trees.grow(
        features, np.eye(2)[labels], 1, math.inf, np.random.default_rng(0)
    )
    assert (
        nodes["votes"][trees.find_leaves(nodes, features)].argmax(axis=1) == labels
    ).all()


def test_distributed_tree_fits_data_within_task_row_limit_despite_duplicate_features(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    features = np.vstack([rng.normal(size=(2_000, 2)), np.full((1_000, 2), 0.25)])
    labels = np.append(
        features[:2_000].sum(axis=1) + rng.normal(size=2_000) > 0,
        np.arange(1_000) % 4 > 0,
    ).astype(int)
    original_grow = trees.grow

    def grow_with_size_check(task_features, *args):
        assert len(task_features) <= 600
        return original_grow(task_features, *args)

    monkeypatch.setattr(trees, "grow", grow_with_size_check)
    # With so few histogram bins, some large nodes fall entirely within a single bin.
    monkeypatch.setattr(forest, "_BINS", 3)
    df = examples(spark, features, labels)
    tree = ForestLearner(tree_count=1, randomised=False, task_rows=600).fit(df)
    actual = tuples(tree.predict(df).select("id", "prediction", "probabilities"))
    assert [row[1] for row in actual] == [*labels[:2_000], *[1] * 1_000] and actual[-1][
        2
    ] == [0.25, 0.75]
    assert tree.subtrees.count() > 5


def test_saved_forest_predicts_identically_with_and_without_broadcast_and_respects_max_depth(
    spark, tmp_path
):
    features = np.random.default_rng(2).normal(size=(1_500, 4))
    labels = (features[:, 0] > 0).astype(int) + (features[:, 1] > 0.5)
    df = examples(spark, features, labels)
    learner = ForestLearner(9, max_depth=4, classes=3, task_rows=700)
    learner.fit(df.repartition(3)).save(spark, str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    broadcast_predictions = tuples(loaded.predict(df))
    assert (
        broadcast_predictions
        == tuples(loaded.predict(df, max_shipped_bytes=0))
        == tuples(learner.fit(df).predict(df))
    )
    assert np.mean([row[1] == row[-1] for row in broadcast_predictions]) > 0.9
    serialized_trees = (
        loaded.subtrees.groupBy("tree").agg({"nodes": "collect_list"}).collect()
    )
    leaf_counts = [
        (np.frombuffer(b"".join(subtrees), trees.node_dtype(3))["child"] == 0).sum()
        for _, subtrees in serialized_trees
    ]
    assert len(leaf_counts) == 9 and 4 < max(leaf_counts) <= 2**4


def test_task_aggregates_histograms_across_batches():
    features = np.random.default_rng(3).normal(size=(20_000, 2))
    ids = np.arange(len(features))
    labels = (features[:, 0] > 0).astype(int)
    batches = pa.table(
        {"id": ids, "label": labels, "features": features.tolist()}
    ).to_batches(500)
    edges = np.quantile(features, np.arange(1, 128) / 128, axis=0).T
    histogram_batches = ForestLearner(1, seed=7)._histograms(
        iter(batches), [trees.leaves(np.zeros((1, 2)))], [[0]], edges
    )
    bins = pa.Table.from_batches(histogram_batches).sort_by(
        [("feature", "ascending"), ("bin", "ascending")]
    )
    assert len(bins) == 2 * 128
    bootstrap_counts = forest._bootstrap_counts(ids, 7, 0)
    bin_indices = np.searchsorted(edges[0], features[:, 0])
    assert (
        bins["weight_1"][:128].to_pylist()
        == np.bincount(bin_indices, bootstrap_counts * labels).tolist()
    )
    assert bins["low"][:128].to_pylist() == [
        features[(bin_indices == n) & (bootstrap_counts > 0), 0].min()
        for n in range(128)
    ]
    assert np.bincount(bootstrap_counts)[:4] / len(ids) == pytest.approx(
        np.array([1, 1, 1 / 2, 1 / 6]) / math.e, abs=0.01
    )


def test_large_forest_scoring_does_not_shuffle_rows_once_per_tree(
    spark, shuffles, monkeypatch
):
    features = np.random.default_rng(4).normal(size=(2_000, 4))
    df = examples(spark, features, (features.sum(axis=1) > 0).astype(int))
    model = ForestLearner(60, max_depth=3, task_rows=1_000).fit(df)
    broadcast_predictions = tuples(model.predict(df))
    shuffles.clear()
    assert tuples(model.predict(df, max_shipped_bytes=0)) == broadcast_predictions
    assert sum(shuffles) < 25 * features.nbytes
    monkeypatch.setattr(forest, "LOT_VALUES", 2_000)
    assert tuples(model.predict(df, max_shipped_bytes=0)) == broadcast_predictions
    assert model.predict(df.limit(0), max_shipped_bytes=0).count() == 0


def test_deep_tree_sorts_features_only_once(monkeypatch):
    rng = np.random.default_rng(5)
    sort_sizes = []
    original_argsort = np.argsort
    features = rng.normal(size=(5_000, 4))
    labels = rng.integers(0, 2, 5_000)
    monkeypatch.setattr(
        np,
        "argsort",
        lambda values, **kwargs: sort_sizes.append(values.size)
        or original_argsort(values, **kwargs),
    )
    nodes = trees.grow(features, np.eye(2)[labels], 2, math.inf, rng)
    assert (
        nodes["votes"][trees.find_leaves(nodes, features)].argmax(axis=1) == labels
    ).all()
    assert sum(sort_sizes) < 2 * features.size
