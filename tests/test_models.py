"""Test the member models against brute-force NumPy implementations or by test set accuracy."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyloom.learning import kernel_svm, neighbours
from tallyloom.learning.arrays import sum_over_batches
from tallyloom.learning.features import Scaler
from tallyloom.learning.linear import fit_least_squares
from tallyloom.plans import clicks, models
from tallyloom.plans.members import USAGE_MEASURES
from tallyloom.workspace import literal_table
from tests.support import assert_same_rows, table_rows, tuples, write_tables

EXAMPLE_SCHEMA = "id bigint, label int, features array<double>"


def all_finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def load_member_features(data_dir, labelled=False):
    """Return the valid members sorted by id, their standardised signals, and the test set mask."""
    members = sorted(
        table_rows(data_dir, "shoppers"), key=lambda row: row["shopper_id"]
    )
    members = [
        row
        for row in members
        if len(row["signals"] or ()) == 10 and all_finite(*row["signals"])
    ]
    members = [
        row for row in members if row["true_segment"] is not None or not labelled
    ]
    signals = np.array([row["signals"] for row in members])
    is_test = np.array([row["shopper_id"] % 10 < 3 for row in members])
    return members, (signals - signals.mean(0)) / signals.std(0), is_test


def nearest_neighbours(points, query, k):
    distances = np.linalg.norm(points - query, axis=1)
    indices = np.argsort(distances, kind="stable")[:k]
    return indices, distances[indices]


def majority_vote(labels):
    return min(Counter(labels).items(), key=lambda item: (-item[1], item[0]))


@pytest.fixture(params=["medium_dir", "odd_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def test_regression_matches_least_squares(spark, filled_dir, tmp_path):
    columns = ("shopper_id", "yearly_spend", *USAGE_MEASURES)
    rows = (
        [row[name] for name in columns] for row in table_rows(filled_dir, "shoppers")
    )
    rows = np.array([row for row in rows if all_finite(*row)])
    is_test = rows[:, 0] % 10 < 3
    design = np.column_stack([np.ones(len(rows)), rows[:, 2:]])
    weights = np.linalg.lstsq(design[~is_test], rows[~is_test, 1])[0]
    errors = rows[is_test, 1] - design[is_test] @ weights
    expected = dict(
        zip(("intercept", *USAGE_MEASURES), weights),
        train_rows=sum(~is_test),
        test_rows=sum(is_test),
    )
    expected |= {
        "mae": abs(errors).mean(),
        "mse": (errors**2).mean(),
        "rmse": (errors**2).mean() ** 0.5,
    }
    assert_same_rows(
        models.spend_regression(spark, filled_dir, output_dir=str(tmp_path)),
        expected.items(),
    )
    residuals_df = spark.read.parquet(f"{tmp_path}/predictions").select(
        "shopper_id", "residual"
    )
    assert_same_rows(residuals_df, zip(rows[is_test, 0], errors), 1e-8)


def test_least_squares_handles_constant_and_collinear_features(spark):
    rows = [(x, 2 * x, 0.1, 3 * x + 1) for x in range(7)]
    df = literal_table(spark, rows, "a double, b double, c double, y double")
    model, count = fit_least_squares(df, ["a", "b", "c"], "y")
    assert count == 7
    assert_same_rows(df.select(model.column()), tuples(df.select("y")))


def test_click_probabilities_match_reference_logistic_regression(spark, filled_dir):
    members = [
        row
        for row in table_rows(filled_dir, "shoppers")
        if None
        not in (row["clicked_ad"], row["tier"], row["sex"], row["signup_channel"])
        and all_finite(row["session_length"], row["site_time"])
    ]
    categories = [
        (name, value)
        for name in ("sex", "signup_channel")
        for value in sorted({row[name] for row in members})[1:]
    ]

    def build_features(member):
        age = (
            member["age"]
            if all_finite(member["age"])
            else {1: 37, 2: 29}.get(member["tier"], 24)
        )
        numeric_features = [
            1,
            member["tier"],
            age,
            member["session_length"],
            member["site_time"],
        ]
        return numeric_features + [member[name] == value for name, value in categories]

    design = np.array([build_features(member) for member in members], dtype=float)
    ids, clicked = np.array(
        [(member["shopper_id"], member["clicked_ad"]) for member in members]
    ).T

    def fit_predict_proba(x, y):
        weights = np.zeros(x.shape[1])
        penalty = np.diag([0] + [1] * (x.shape[1] - 1))
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            weights -= np.linalg.solve(
                (x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
            )
        return 1 / (1 + np.exp(-design @ weights))

    p = fit_predict_proba(design[ids % 10 >= 3], clicked[ids % 10 >= 3])
    expected = [row for row in zip(ids, clicked, p, p > 0.5) if row[0] % 10 < 3]
    assert_same_rows(clicks.ad_click_logistic(spark, filled_dir), expected, 1e-7)
    p = fit_predict_proba(design, clicked)
    scored_df = (
        clicks.saved_model_scoring(spark, filled_dir)
        .filter("NOT is_new")
        .dropna()
        .drop("is_new")
    )
    assert_same_rows(scored_df, zip(ids, p, p > 0.5), 1e-7)


def test_saved_model_scores_unlabelled_members(spark, tmp_path):
    member = {
        "tier": 1,
        "session_length": 1.0,
        "site_time": 1.0,
        "signup_channel": "app",
    }
    labelled = [
        {**member, "shopper_id": n, "sex": "ab"[n % 2], "clicked_ad": n % 2}
        for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path / "train", shoppers=[*labelled, {"shopper_id": 99, "clicked_ad": 7}]
    )
    scores = tuples(
        clicks.saved_model_scoring(spark, data_dir, model_dir=f"{tmp_path}/model")
    )
    assert scores[-1] == (99, True, None, None) and [row[3] for row in scores[:2]] == [
        0,
        1,
    ]

    new_members = [
        {**member, "shopper_id": n, "sex": sex, "age": 37.0}
        for n, sex in enumerate(["unseen", "b", None])
    ]
    df = spark.read.parquet(
        f"{write_tables(tmp_path / 'new', shoppers=new_members)}/shoppers.parquet"
    )
    df.drop("clicked_ad").write.parquet(f"{tmp_path}/unlabelled")
    scored_df = clicks.score_members(
        spark, f"{tmp_path}/unlabelled", f"{tmp_path}/model"
    )
    assert_same_rows(
        scored_df, [(0, *scores[0][2:]), (1, *scores[1][2:]), (2, None, None)]
    )
    single_class_df = clicks.saved_model_scoring(
        spark, write_tables(tmp_path / "one", shoppers=labelled[:1])
    )
    assert tuples(single_class_df) == [(0, False, None, None)]


def test_knn_classification_matches_brute_force(spark, filled_dir):
    members, points, is_test = load_member_features(filled_dir, labelled=True)
    ids, labels = np.array(
        [(row["shopper_id"], row["true_segment"]) for row in members]
    ).T
    knn_labels = [
        labels[~is_test][nearest_neighbours(points[~is_test], query, 39)[0]]
        for query in points[is_test]
    ]
    expected = [
        (*member, *majority_vote(votes[:23]))
        for *member, votes in zip(ids[is_test], labels[is_test], knn_labels)
    ]
    assert_same_rows(models.knn_classify(spark, filled_dir), expected)
    error_counts = [
        sum(labels[is_test] != [majority_vote(votes[:k])[0] for votes in knn_labels])
        for k in range(1, 40)
    ]
    expected_curve = [
        (k, len(knn_labels), errors, errors / len(knn_labels))
        for k, errors in enumerate(error_counts, 1)
    ]
    assert_same_rows(models.knn_error_curve(spark, filled_dir), expected_curve)


@pytest.mark.parametrize("cells_per_region", [5, 256])
def test_search_is_exact_across_many_cells_with_ties_and_duplicates(
    spark, many_tasks, cells_per_region
):
    points = np.random.default_rng(1).integers(0, 9, (900, 3)) / 7
    points[::3] = points[0]
    train = points[:700]
    queries = np.vstack([points[700:], [[50, 50, 50]]])
    split_rows = (
        [(n, 0, x) for n, x in enumerate(split.tolist())] for split in (train, queries)
    )
    dfs = (literal_table(spark, rows, EXAMPLE_SCHEMA) for rows in split_rows)
    result_df = neighbours.nearest_neighbours(
        *dfs, k=9, rows_per_cell=20, cells_per_region=cells_per_region
    )
    expected = [
        (query_id, rank, *match)
        for query_id, query in enumerate(queries)
        for rank, match in enumerate(zip(*nearest_neighbours(train, query, 9)), 1)
    ]
    assert_same_rows(
        result_df.select("id", "neighbour_rank", "neighbour_id", "distance"), expected
    )


def test_knn_uses_all_training_rows_when_fewer_than_k(spark, tmp_path):
    members = [
        {"shopper_id": n, "true_segment": n % 2, "signals": [float(n)] * 10}
        for n in (0, 1, 3)
    ]
    data_dir = write_tables(tmp_path, shoppers=members)
    assert tuples(models.knn_classify(spark, data_dir)) == [(0, 0, 1, 1), (1, 1, 1, 1)]
    assert tuples(models.knn_error_curve(spark, data_dir, max_k=3)) == [
        (k, 2, 1, 0.5) for k in (1, 2, 3)
    ]


def test_recall_increases_with_search_radius_across_many_cells(spark, medium_dir):
    _, points, is_test = load_member_features(medium_dir)
    train, queries = points[~is_test], points[is_test]
    true_pairs = {
        (query_id, neighbour)
        for query_id, query in enumerate(queries)
        for neighbour in nearest_neighbours(train, query, 23)[0]
    }
    dfs = [
        literal_table(
            spark, [(n, 0, x) for n, x in enumerate(split.tolist())], EXAMPLE_SCHEMA
        )
        for split in (train, queries)
    ]

    def compute_recall(radius_factor):
        result_df = neighbours.nearest_neighbours(
            *dfs, 23, radius_factor, rows_per_cell=len(train) // 36, cells_per_region=9
        )
        return len(
            true_pairs & set(tuples(result_df.select("id", "neighbour_id")))
        ) / len(true_pairs)

    assert compute_recall(0) < 0.8 < compute_recall(0.35) < 1


def test_search_meets_target_recall_across_many_regions(spark):
    train, queries = np.split(
        np.random.default_rng(5).normal(size=(14_000, 10)), [12_000]
    )
    true_pairs = {
        (query_id, neighbour)
        for query_id, query in enumerate(queries)
        for neighbour in nearest_neighbours(train, query, 23)[0]
    }
    dfs = [
        literal_table(
            spark, [(n, 0, x) for n, x in enumerate(split.tolist())], EXAMPLE_SCHEMA
        )
        for split in (train, queries)
    ]
    for recall in (0.92, 0.99):
        result_df = neighbours.nearest_neighbours_at_recall(
            *dfs, 23, recall, trials=500, rows_per_cell=100, cells_per_region=12
        )
        pairs = set(tuples(result_df.select("id", "neighbour_id")))
        assert len(pairs) == len(true_pairs) and len(pairs & true_pairs) / len(
            true_pairs
        ) == pytest.approx(recall, abs=0.01)


def test_search_at_recall_handles_empty_inputs_and_fewer_than_k_rows(spark):
    small_df = literal_table(
        spark, [(n, 0, [float(n)]) for n in range(2)], EXAMPLE_SCHEMA
    )
    counts = [
        neighbours.nearest_neighbours_at_recall(small_df, query_df, 5, 0.9).count()
        for query_df in (small_df, small_df.limit(0))
    ]
    assert (
        counts == [4, 0]
        and neighbours.nearest_neighbours_at_recall(
            small_df.limit(0), small_df, 5, 0.9
        ).count()
        == 0
    )


def test_approximate_neighbours_have_high_recall_and_exact_distances(spark, medium_dir):
    members, points, is_test = load_member_features(medium_dir)
    ids = np.array([row["shopper_id"] for row in members])
    true_pairs = {
        (query_id, neighbour_id)
        for query_id, query in zip(ids[is_test], points[is_test])
        for neighbour_id in ids[~is_test][
            nearest_neighbours(points[~is_test], query, 23)[0]
        ]
    }
    actual = tuples(models.approximate_neighbours(spark, medium_dir))
    points_by_id = dict(zip(ids, points))
    assert len(true_pairs & {(row[0], row[2]) for row in actual}) >= 0.9 * len(
        true_pairs
    )
    assert all(
        math.isclose(d, math.dist(points_by_id[a], points_by_id[b]), abs_tol=1e-9)
        for a, _, b, d in actual
    )


@pytest.mark.parametrize(
    ("job", "floor"),
    [
        (models.churn_decision_tree, 0.78),
        (models.churn_random_forest, 0.83),
        (models.churn_kernel_svm, 0.85),
        (models.churn_neural_network, 0.83),
        (models.segment_softmax, 0.87),
    ],
)
def test_classifiers_meet_minimum_test_accuracy(
    spark, medium_dir, tmp_path, job, floor
):
    rows = tuples(job(spark, medium_dir, output_dir=str(tmp_path)))
    accuracy = np.mean([row[1] == row[-1] for row in rows])
    assert accuracy >= floor
    assert all(row[0] % 10 < 3 for row in rows)
    metrics_df = spark.read.parquet(f"{tmp_path}/class_scores").filter(
        "class_name = 'accuracy'"
    )
    assert_same_rows(
        metrics_df, [("accuracy", accuracy, accuracy, accuracy, len(rows))]
    )


@pytest.mark.parametrize(
    "ids",
    [(), (0, 1), (0, 1, 5), (5, 6)],
    ids=["no rows", "no training", "one row", "no test"],
)
@pytest.mark.parametrize(
    "job",
    [
        clicks.ad_click_logistic,
        models.churn_decision_tree,
        models.churn_random_forest,
        models.churn_kernel_svm,
        models.churn_neural_network,
        models.segment_softmax,
    ],
)
def test_classifiers_score_every_test_row_of_degenerate_tables(
    spark, tmp_path, job, ids
):
    member = dict.fromkeys(USAGE_MEASURES, 1.0) | {
        "signals": [1.0] * 10,
        "tier": 1,
        "sex": "x",
        "signup_channel": "y",
    }
    rows = [
        {**member, "shopper_id": n, "churned": 1, "clicked_ad": 1, "true_segment": 1}
        for n in ids
    ]
    predictions_df = job(spark, write_tables(tmp_path, shoppers=rows)).select(
        "shopper_id", "prediction"
    )
    assert tuples(predictions_df) == [
        (n, 1 if 5 in ids else None) for n in ids if n < 3
    ]


@pytest.mark.parametrize(
    "job",
    [
        models.knn_classify,
        models.knn_error_curve,
        models.approximate_neighbours,
        models.svm_grid_search,
        models.kmeans_segments,
        models.principal_components,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_softmax_returns_probability_for_every_segment(spark, tmp_path):
    members = [
        {"shopper_id": n, "true_segment": n % 2 * 3, "signals": [n % 2 + n / 99] * 10}
        for n in range(40)
    ]
    scored_df = models.segment_softmax(spark, write_tables(tmp_path, shoppers=members))
    for _, segment, probabilities, prediction in tuples(scored_df):
        assert len(probabilities) == 10 and sum(probabilities) == pytest.approx(1)
        assert prediction == np.argmax(probabilities) == segment


def test_models_work_after_session_uses_observations(spark, small_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert models.churn_random_forest(spark, small_dir, trees=3).count() > 0


def test_grid_search_refits_with_best_hyperparameters(spark, medium_dir):
    rows = models.svm_grid_search(spark, medium_dir).collect()
    best = min(rows, key=lambda row: (-row.cv_accuracy, row.c, -row.gamma))
    assert len({(row.c, row.gamma) for row in rows}) == 25
    assert (
        [row for row in rows if row.is_best]
        == [row for row in rows if row.test_accuracy is not None]
        == [best]
    )
    assert min(best.cv_accuracy, best.test_accuracy) >= 0.85


def test_kernel_svm_converges_on_circular_decision_boundary(spark, many_tasks):
    points = np.random.default_rng(2).normal(size=(400, 2))
    labels = (np.linalg.norm(points, axis=1) > 1.1).astype(int)
    model = kernel_svm.fit(
        literal_table(
            spark, zip(range(400), labels.tolist(), points.tolist()), EXAMPLE_SCHEMA
        ),
        10.0,
        0.5,
    )
    features = model.kernel(points)
    signs = 2 * labels - 1
    exact_kernel = np.exp(-0.5 * ((points[:, None] - points) ** 2).sum(axis=2))
    assert np.abs(features[:, :-1] @ features[:, :-1].T - exact_kernel).mean() < 1e-3
    hinge_loss = np.maximum(1 - signs * (features @ model.weights), 0)
    gradient = np.append(model.weights[:-1], 0) - 20 * (signs * hinge_loss) @ features
    assert np.linalg.norm(gradient) < 0.05 * np.linalg.norm(model.weights)
    assert np.mean((features @ model.weights > 0) == labels) > 0.97


def test_kmeans_converges_with_low_inertia(spark, medium_dir, tmp_path):
    _, points, _ = load_member_features(medium_dir)
    _, _, clusters, distances = zip(
        *tuples(models.kmeans_segments(spark, medium_dir, output_dir=str(tmp_path)))
    )
    centres = np.array(
        [centre for _, centre in tuples(spark.read.parquet(f"{tmp_path}/centres"))]
    )
    means = np.array(
        [points[np.equal(clusters, cluster)].mean(0) for cluster in range(4)]
    )
    assert np.allclose(
        distances, np.linalg.norm(points - centres[list(clusters)], axis=1)
    )
    assert np.linalg.norm(centres - means, axis=1).max() < 0.01
    assert (
        np.mean(np.linalg.norm(points[:, None] - means, axis=2).argmin(1) == clusters)
        >= 0.995
    )
    assert np.mean(np.square(distances)) < 6


def test_principal_components_match_svd(spark, filled_dir):
    members, points, _ = load_member_features(filled_dir)
    axes = np.linalg.svd(points, full_matrices=False).Vh[:2]
    axes *= np.sign(axes[[0, 1], np.abs(axes).argmax(1)])[:, None]
    expected = [
        (member["shopper_id"], *scores)
        for member, scores in zip(members, points @ axes.T)
    ]
    assert_same_rows(models.principal_components(spark, filled_dir), expected)


def test_saved_scaler_applies_same_scaling_to_new_rows(spark, tmp_path):
    members = [
        {"shopper_id": n, "session_length": 2.0 * n + 1, "app_time": 0.1}
        for n in range(2)
    ]
    scaled_df = models.standard_scale(
        spark, write_tables(tmp_path, shoppers=members), output_dir=f"{tmp_path}/out"
    )
    assert tuples(scaled_df) == [(0, -1, 0, None, None), (1, 1, 0, None, None)]
    scaler = Scaler.from_table(spark.read.parquet(f"{tmp_path}/out/scaler"))
    assert tuples(
        scaler.transform(literal_table(spark, [(9, 5, 0.1, 1, 1)], scaled_df.schema))
    ) == [(9, 3, 0, None, None)]


def test_one_hot_encoding_handles_high_cardinality(spark, tmp_path):
    member = dict.fromkeys(USAGE_MEASURES, 2.0) | {"tier": 1, "sex": "x"}
    rows = [
        {**member, "shopper_id": n, "signup_channel": f"{n:05d}", "clicked_ad": n % 2}
        for n in range(10_001)
    ]
    data_dir = write_tables(tmp_path, shoppers=rows)
    features = (
        models.feature_matrix(spark, data_dir)
        .filter("shopper_id = 10000")
        .first()
        .features
    )
    assert features == [37.0, 2.0, 2.0, 2.0, 2.0, *[0.0] * 9_999, 1.0]
    assert clicks.ad_click_logistic(spark, data_dir).dropna().count() == 3_001


def test_kernel_svm_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(kernel_svm, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        models.churn_kernel_svm(spark, small_dir, landmarks=20)


def test_partial_sums_are_combined_over_many_partitions(spark):
    df = spark.range(1000, numPartitions=20)
    totals = sum_over_batches(
        df, lambda batch: np.array([len(batch), batch["id"].sum().as_py()])
    )
    assert totals.tolist() == [1000, 499500]
