"""Linear regression that is robust to outliers such as mistyped or unconverted salaries.

The Huber loss is quadratic for errors up to a threshold and linear beyond it. MLlib's version
estimates that threshold along with the weights; here it is a fixed number of dollars.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from wagemill.errors import JobError
from wagemill.models.features import MODEL_INPUTS
from wagemill.models.least_squares import CrossProducts, cross_product_sums
from wagemill.models.linear import FitResult, LinearModel
from wagemill.session import materialize

_MIN_DAMPING = 1e-8
_LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _LossEvaluation:
    """A model's loss and its weighted residual cross products within and beyond the threshold."""

    model: LinearModel
    loss: float
    within: CrossProducts
    beyond: CrossProducts

    def step(self, damping: float) -> LinearModel:
        """Compute the update to the model's coefficients.

        Damping 0 gives a Newton step, which is exact once no row crosses the threshold. Damping 1
        gives an iteratively reweighted least squares step, which is slow but never raises the loss.
        """
        system = self.within.matrix + damping * self.beyond.matrix
        system[:, -1] = system[-1, :] = (self.within + self.beyond).matrix[-1]
        return CrossProducts(system).solve()


def fit_huber(
    examples: DataFrame,
    threshold: float = 50_000.0,
    tolerance: float = 1e-4,
    max_passes: int = 500,
) -> FitResult:
    """Minimise the Huber loss on ``salary_in_usd``, starting from the least-squares fit.

    Converges when a step changes the predictions by less than ``tolerance`` dollars (root mean
    square), usually after five passes. Each pass scans the distinct examples, not the salary table.
    """
    example_counts = materialize(
        examples.groupBy(*MODEL_INPUTS, "salary_in_usd").count()
    )
    ols_sums = CrossProducts.from_sums(
        example_counts.agg(cross_product_sums(weight="count")).first()[0]
    )
    best = _evaluate_huber_loss(example_counts, ols_sums.solve(), threshold)
    damping = 0.01
    for _ in range(max_passes):
        step = best.step(damping)
        if math.sqrt(ols_sums.squared_prediction(step) / ols_sums.rows) < tolerance:
            return FitResult(best.model + step, ols_sums.rows)
        candidate = _evaluate_huber_loss(example_counts, best.model + step, threshold)
        if candidate.loss <= best.loss * (1 + _LOSS_TOLERANCE) or damping == 1:
            best = candidate
            damping = max(damping / 10, _MIN_DAMPING)
        else:
            damping = min(damping * 100, 1.0)
    raise JobError(f"the robust fit did not settle within {max_passes} passes")


def _evaluate_huber_loss(
    example_counts: DataFrame, model: LinearModel, threshold: float
) -> _LossEvaluation:
    abs_error = F.abs("error")
    is_inlier = abs_error <= threshold
    loss = when(is_inlier, abs_error * abs_error / 2).otherwise(
        threshold * (abs_error - threshold / 2)
    )
    group_totals = (
        example_counts.withColumn("error", col("salary_in_usd") - model.prediction())
        .withColumn(
            "weight", col("count") * threshold / greatest(abs_error, lit(threshold))
        )
        .groupBy(is_inlier.alias("within"))
        .agg(
            cross_product_sums("error", "weight").alias("sums"),
            F.sum(col("count") * loss).alias("loss"),
        )
        .collect()
    )
    sums = {row.within: row.sums for row in group_totals}
    return _LossEvaluation(
        model,
        loss=sum(row.loss for row in group_totals),
        within=CrossProducts.from_sums(sums.get(True)),
        beyond=CrossProducts.from_sums(sums.get(False)),
    )
