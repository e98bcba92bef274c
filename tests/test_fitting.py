"""Test the numerical operators against NumPy on small inputs, including degenerate cases."""

import numpy as np
import pytest

from doortime.operators.effects import (
    DIRECT_SOLVER_LIMIT,
    fit_effects,
    compute_unit_levels,
)
from doortime.operators.kmeans import with_clusters
from doortime.operators.neighbours import nearest_neighbours
from doortime.operators.regression import (
    compute_cross_products,
    fit_logistic_regression,
)
from tests.tables import create_df, values

POINTS_SCHEMA = "id bigint, x double, y double, z double"


def create_points_df(spark, points: np.ndarray):
    return create_df(
        spark,
        POINTS_SCHEMA,
        [(point_id, *point) for point_id, point in enumerate(points.tolist())],
    )


def generate_skewed_points() -> np.ndarray:
    """Generate points in whole minutes, a third of them identical, plus a few outliers."""
    gaussian_points = np.random.default_rng(1).normal(200, 30, (300, 3)).round()
    outliers = [
        [0, 0, 0],
        [-0.0, 0, 0],
        [-40, 5, 5],
        [9e3, 200, 200],
        [1e12, 1e12, 1e-9],
    ]
    return np.vstack([gaussian_points, np.full((150, 3), 200.0), outliers])


@pytest.mark.parametrize("size", [1, 4, None])
def test_nearest_neighbours_match_brute_force(spark, size):
    points = generate_skewed_points()[:size]
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    expected = []
    for point_id, row in enumerate(distances):
        neighbour_ids = [
            other_id
            for other_id in np.argsort(row, kind="stable")
            if other_id != point_id
        ]
        for rank, neighbour_id in enumerate(neighbour_ids[:5], 1):
            expected.append(
                (point_id, rank, neighbour_id, pytest.approx(row[neighbour_id]))
            )
    assert (
        values(nearest_neighbours(create_points_df(spark, points), "id", "xyz", 5))
        == expected
    )


@pytest.mark.parametrize(
    "direct_limit", [DIRECT_SOLVER_LIMIT, 0], ids=["direct", "iterative"]
)
def test_effects_are_least_squares_with_zero_mean_per_connected_component(
    spark, direct_limit
):
    rng = np.random.default_rng(2)
    components = [
        (["a", "b", "c", None], ["p", "q", None]),
        (["d", "e"], ["r", "s"]),
        (["f"], ["t"]),
    ]
    cells = [
        (unit, category, int(rng.integers(1, 4)), float(rng.normal(300, 80)))
        for units, categories in components
        for unit in units
        for category in categories
        if (unit, category) != ("a", "q")
    ]
    cells_df = create_df(
        spark, "unit string, category string, n bigint, total double", cells
    )
    effects_df = fit_effects(cells_df, direct_limit)
    effects = dict(effects_df.select("category", "effect").collect())
    levels = dict(
        compute_unit_levels(cells_df, effects_df).select("unit", "level").collect()
    )

    # A fit is least-squares if and only if its residuals sum to zero in each unit and category.
    residuals = {
        (u, c): total - n * (levels[u] + effects[c]) for u, c, n, total in cells
    }
    for axis, groups in enumerate([levels, effects]):
        for group in groups:
            residual_sum = sum(
                value for cell, value in residuals.items() if cell[axis] == group
            )
            assert residual_sum == pytest.approx(0, abs=1e-5)
    for units, _ in components:
        weighted_sum = sum(
            n * effects[category] for unit, category, n, _ in cells if unit in units
        )
        assert weighted_sum == pytest.approx(0, abs=1e-5)


def test_kmeans_recovers_imbalanced_clusters(spark):
    rng = np.random.default_rng(3)
    blobs = {(0, 0, 5): 300, (40, 10, 5): 200, (30, 60, 5): 100, (200, 200, 5): 3}
    points = np.vstack(
        [rng.normal(centroid, [1, 1, 0], (size, 3)) for centroid, size in blobs.items()]
    )
    clustered_df = with_clusters(create_points_df(spark, points), "xyz", 4, "cluster")
    expected = np.repeat(range(4), list(blobs.values()))
    assert values(clustered_df, "id", "cluster") == list(enumerate(expected))


@pytest.mark.parametrize("places", [[5.0], [1.0, 2.0], [1.0, 1.001, 1.002, 900.0]])
def test_kmeans_assigns_one_cluster_per_distinct_point_up_to_k(spark, places):
    points = np.array([[x, 0, 0] for x in places] * 3)
    clustered_df = with_clusters(create_points_df(spark, points), "xyz", 4, "cluster")
    assert values(clustered_df.select("cluster", "x").distinct()) == list(
        enumerate(places)
    )


def test_linear_regression_matches_least_squares(spark):
    points = np.random.default_rng(4).normal(size=(2000, 3))
    points[:, 2] += 1 + 2 * points[:, 0] - 3 * points[:, 1]
    expected = np.linalg.lstsq(np.insert(points[:, :2], 0, 1, axis=1), points[:, 2])[0]
    coefficients = compute_cross_products(create_points_df(spark, points), "xyz").fit(
        "z", "xy"
    )
    assert list(coefficients.values()) == pytest.approx(expected, rel=1e-3)


def test_logistic_regression_recovers_true_coefficients(spark):
    rng = np.random.default_rng(5)
    margins = rng.uniform(-1, 1, 20_000)
    outcomes = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 6 * margins))
    training_df = create_df(
        spark, "margin double, slow boolean", zip(margins.tolist(), outcomes.tolist())
    )
    coefficients = fit_logistic_regression(training_df, "slow", ["margin"])
    assert list(coefficients.values()) == pytest.approx([-1, 6], rel=0.1)


@pytest.mark.parametrize(
    "rows", [[], [(0.5, True)], [(-0.5, False), (0.5, True)] * 5000]
)
def test_logistic_regression_stays_finite_on_empty_or_separable_data(spark, rows):
    coefficients = fit_logistic_regression(
        create_df(spark, "margin double, slow boolean", rows), "slow", ["margin"]
    )
    assert np.isfinite(list(coefficients.values())).all()
    assert coefficients["margin"] >= 0
