"""Least-squares regression from a Gram matrix of cross-product sums.

The 36 cross-product sums of a constant, the six inputs and the target are sufficient statistics
for a linear fit. They come from one aggregation and are additive across groups, so fitting many
subsets with many penalties takes a single pass over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wagemill.errors import EmptyInputError
from wagemill.models.features import MODEL_INPUTS
from wagemill.models.linear import FitResult, LinearModel

# Offset years by 2020 in the sums; squaring four-digit years would lose six digits of precision.
_INPUT_OFFSETS = np.array(
    [2020.0 if name == "x_work_year" else 0.0 for name in MODEL_INPUTS]
)
_GRAM_MATRIX_SIZE = len(MODEL_INPUTS) + 2
_EPSILON = 1e-12


def cross_product_sums(
    target: str = "salary_in_usd", weight: str | None = None
) -> Column:
    """Build the aggregate for ``CrossProducts.from_sums``. Requires the model input columns."""
    shifted = [
        f"(double({name}) - {offset}D)"
        for name, offset in zip(MODEL_INPUTS, _INPUT_OFFSETS)
    ]
    factors = ["1D", *shifted, f"double({target})"]
    weight_prefix = f"{weight} * " if weight else ""
    sums = [
        f"sum({weight_prefix}{a} * {b})"
        for a, b in combinations_with_replacement(factors, 2)
    ]
    return expr(f"array({', '.join(sums)})")


@dataclass(frozen=True)
class CrossProducts:
    """The symmetric Gram matrix of ``(1, *inputs, target)``."""

    matrix: np.ndarray

    @classmethod
    def from_sums(cls, sums: Sequence[float | None] | None = None) -> "CrossProducts":
        """Build the matrix from a collected ``cross_product_sums`` value, or zeros if omitted."""
        upper = np.zeros((_GRAM_MATRIX_SIZE, _GRAM_MATRIX_SIZE))
        if sums is not None:
            upper[np.triu_indices(_GRAM_MATRIX_SIZE)] = [value or 0.0 for value in sums]
        return cls(upper + np.triu(upper, 1).T)

    @property
    def rows(self) -> int:
        """The number of rows aggregated."""
        return round(self.matrix[0, 0])

    def __add__(self, other: "CrossProducts") -> "CrossProducts":
        return CrossProducts(self.matrix + other.matrix)

    def solve(self, penalty: float = 0.0) -> LinearModel:
        """Minimise the mean squared error plus ``penalty`` times the squared standardised weights.

        The intercept is not penalised, and a constant input gets weight 0. If the solution is not
        unique, the one whose standardised weights have the minimum norm is returned.
        """
        if self.matrix[0, 0] == 0:
            raise EmptyInputError("there are no rows to train on")
        moments = self.matrix / self.matrix[0, 0]
        means = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(means, means)
        variances = np.diag(covariance)[:-1]
        non_constant = np.flatnonzero(variances > _EPSILON * np.diag(moments)[1:-1])

        weights = np.zeros(len(MODEL_INPUTS))
        if non_constant.size:
            stddevs = np.sqrt(variances[non_constant])
            correlation = covariance[np.ix_(non_constant, non_constant)] / np.outer(
                stddevs, stddevs
            )
            system = correlation + penalty * np.eye(non_constant.size)
            solution = np.linalg.lstsq(
                system, covariance[non_constant, -1] / stddevs, rcond=_EPSILON
            )
            weights[non_constant] = solution[0] / stddevs
        intercept = means[-1] - weights @ (means[:-1] + _INPUT_OFFSETS)
        return LinearModel(float(intercept), tuple(weights.tolist()))

    def squared_error(self, model: LinearModel) -> float:
        """Return the model's residual sum of squares over the aggregated rows."""
        return self._sum_of_squares(model, target_factor=-1.0)

    def squared_prediction(self, model: LinearModel) -> float:
        """Return the sum of squared predictions over the aggregated rows."""
        return self._sum_of_squares(model, target_factor=0.0)

    def _sum_of_squares(self, model: LinearModel, target_factor: float) -> float:
        shifted_intercept = model.intercept + _INPUT_OFFSETS @ model.weights
        coefficients = np.array([shifted_intercept, *model.weights, target_factor])
        return max(float(coefficients @ self.matrix @ coefficients), 0.0)


def fit_least_squares(examples: DataFrame, penalty: float = 0.0) -> FitResult:
    """Fit a linear regression of ``salary_in_usd`` on the model input columns."""
    cross_products = CrossProducts.from_sums(
        examples.agg(cross_product_sums()).first()[0]
    )
    return FitResult(cross_products.solve(penalty), cross_products.rows)
