"""Linear and logistic regression on a few columns, each fitted in a single pass over the data.

Cross products are sufficient statistics for least squares and are additive over rows, so one
aggregation supports any choice of target and features, and any union of its groups.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Shrinks coefficients toward zero with roughly the weight of one row. This gives underdetermined
# coefficients a unique solution, and becomes negligible as the data grows.
_RIDGE_PENALTY = 0.1

# Just enough to keep the log odds finite when the features separate the classes perfectly.
_LOGISTIC_RIDGE_PENALTY = 0.002
_GRID_DIGITS = 2
_MAX_NEWTON_ITERATIONS = 100
_NEWTON_TOLERANCE = 1e-8


@dataclass(frozen=True)
class CrossProducts:
    """The cross-product (Gram) matrix of ``terms`` per group. The first term is the intercept."""

    terms: list[str]
    groups: dict[tuple, np.ndarray]

    def fit(
        self,
        target_col: str,
        feature_cols: Sequence[str],
        groups: Sequence[tuple] | None = None,
    ) -> dict[str, float]:
        """Fit the intercept and feature coefficients on the given groups, or on all by default."""
        selected_groups = self.groups if groups is None else groups
        matrix = sum(
            (self.groups[group] for group in selected_groups),
            np.zeros((len(self.terms),) * 2),
        )
        names = [INTERCEPT, *feature_cols]
        indices = [self.terms.index(name) for name in names]
        normal_matrix = matrix[np.ix_(indices, indices)] + _RIDGE_PENALTY * np.eye(
            len(indices)
        )
        solution = np.linalg.solve(
            normal_matrix, matrix[indices, self.terms.index(target_col)]
        )
        return dict(zip(names, solution.tolist()))


def compute_cross_products(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> CrossProducts:
    """Sum the cross products in one pass. The ``by`` columns must have low cardinality."""
    terms = [F.lit(1.0), *map(F.col, columns)]
    upper_indices = np.triu_indices(len(terms))
    sums = F.array(
        *[F.zeroifnull(F.sum(terms[i] * terms[j])) for i, j in zip(*upper_indices)]
    )
    groups = {}
    for *group, values in sorted(df.groupBy(*by).agg(sums).collect()):
        matrix = np.zeros((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
        groups[tuple(group)] = matrix
    return CrossProducts([INTERCEPT, *columns], groups)


def linear_prediction(coefficients: Mapping[str, float | Column]) -> Column:
    """Compute the linear prediction, treating null features as zero."""
    weights = {name: value for name, value in coefficients.items() if name != INTERCEPT}
    products = [F.zeroifnull(name) * value for name, value in weights.items()]
    return sum(products, F.lit(coefficients[INTERCEPT]))


def fit_logistic_regression(
    df: DataFrame, target_col: str, feature_cols: Sequence[str]
) -> dict[str, float]:
    """Fit a logistic regression of a boolean target on one or two features between -1 and 1.

    One pass counts the outcomes on a fine grid of the features, whose size does not depend on the
    number of rows. Newton's method then runs on that grid alone.
    """
    bins = [F.round(name, _GRID_DIGITS) for name in feature_cols]
    counts = df.groupBy(*bins).agg(F.count("*"), F.count_if(target_col)).collect()
    grid = np.array(sorted(counts)).reshape(-1, len(feature_cols) + 2)
    design = np.insert(grid[:, :-2], 0, 1.0, axis=1)
    trials = grid[:, -2]
    successes = grid[:, -1]

    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = (
            design.T @ (successes - trials * probs)
            - _LOGISTIC_RIDGE_PENALTY * coefficients
        )
        hessian = design.T * (trials * probs * (1 - probs)) @ design
        step = np.linalg.solve(
            hessian + _LOGISTIC_RIDGE_PENALTY * np.eye(len(gradient)), gradient
        )
        coefficients += step
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            return dict(zip([INTERCEPT, *feature_cols], coefficients.tolist()))
    raise ArithmeticError(
        f"The logistic fit did not converge in {_MAX_NEWTON_ITERATIONS} steps"
    )
