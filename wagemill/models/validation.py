"""Backtesting and cross-validation of the linear model on held-out years.

One pass aggregates cross products by year. Every training set is a union of years, so all fits
come from adding those sums. They are fetched one partition at a time to limit driver memory use.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from wagemill.models.least_squares import CrossProducts, cross_product_sums
from wagemill.models.linear import WEIGHT_COLUMNS, linear_prediction
from wagemill.operators.lookup import Lookup
from wagemill.schemas import BOOLEAN, DOUBLE, LINEAR_MODEL_SCHEMA, LONG, schema
from wagemill.session import iter_chunks, materialize, create_small_dataframe

RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)

_FITS_PER_BLOCK = 100_000
# The yearly trend cannot be estimated from a single training year.
_MIN_TRAINING_YEARS = 2

_to_fractions = np.vectorize(Fraction)


def backtest(examples: DataFrame) -> DataFrame:
    """Compute error metrics for each year, using a model trained on all earlier years."""

    def iter_model_rows() -> Iterator[tuple]:
        train_sums = CrossProducts.from_sums()
        for index, (year, sums) in enumerate(
            _iter_yearly_cross_products(_cross_products_by_year(examples))
        ):
            if index >= _MIN_TRAINING_YEARS:
                model = train_sums.solve()
                yield year, model.intercept, *model.weights, train_sums.rows
            train_sums += sums

    spark = examples.sparkSession
    model_schema = schema(LINEAR_MODEL_SCHEMA, training_rows=LONG)
    chunks = (
        create_small_dataframe(spark, chunk, model_schema)
        for chunk in iter_chunks(iter_model_rows(), _FITS_PER_BLOCK)
    )
    models = reduce(
        DataFrame.union,
        map(materialize, chunks),
        create_small_dataframe(spark, [], model_schema),
    )
    model_lookup = Lookup.of(models.withColumnRenamed("model_id", "x_work_year"))

    prediction = linear_prediction(
        col("intercept"), [col(name) for name in WEIGHT_COLUMNS]
    )
    error = prediction - col("salary_in_usd")
    return (
        model_lookup.attach_to(examples, ["x_work_year"], "inner")
        .groupBy(col("x_work_year").alias("test_year"), "training_rows")
        .agg(
            count("*").alias("test_rows"),
            avg("salary_in_usd").alias("average_salary"),
            avg(prediction).alias("average_prediction"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def cross_validate_ridge(
    examples: DataFrame, penalties: Sequence[float] = RIDGE_PENALTIES
) -> DataFrame:
    """Compute each penalty's pooled RMSE with leave-one-year-out cross-validation.

    Ties go to the larger penalty. Returns no rows if there are fewer than two years.
    """
    yearly_sums = _cross_products_by_year(examples)
    result_schema = schema(
        penalty=DOUBLE, held_out_rows=LONG, rmse=DOUBLE, is_best=BOOLEAN
    )
    if yearly_sums.count() < 2:
        return create_small_dataframe(examples.sparkSession, [], result_schema)

    # Use exact fractions to avoid catastrophic cancellation when subtracting a year with huge sums.
    total = sum(
        _to_fractions(sums.matrix)
        for _, sums in _iter_yearly_cross_products(yearly_sums)
    )
    row_count, squared_errors = 0, dict.fromkeys(penalties, 0.0)
    for _, holdout_sums in _iter_yearly_cross_products(yearly_sums):
        train_sums = CrossProducts(
            (total - _to_fractions(holdout_sums.matrix)).astype(float)
        )
        row_count += holdout_sums.rows
        for penalty in squared_errors:
            squared_errors[penalty] += holdout_sums.squared_error(
                train_sums.solve(penalty)
            )
    rmse = {
        penalty: math.sqrt(sse / row_count) for penalty, sse in squared_errors.items()
    }
    best_penalty = min(penalties, key=lambda penalty: (rmse[penalty], -penalty))
    results = [
        (penalty, row_count, rmse[penalty], penalty == best_penalty)
        for penalty in penalties
    ]
    return create_small_dataframe(examples.sparkSession, results, result_schema)


def _cross_products_by_year(examples: DataFrame) -> DataFrame:
    return materialize(
        examples.groupBy("x_work_year").agg(cross_product_sums()).orderBy("x_work_year")
    )


def _iter_yearly_cross_products(
    yearly_sums: DataFrame,
) -> Iterator[tuple[int, CrossProducts]]:
    return (
        (year, CrossProducts.from_sums(sums))
        for year, sums in yearly_sums.toLocalIterator()
    )
