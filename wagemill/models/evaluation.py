"""Evaluation of saved models against reported salaries. ``salaries`` rows must be complete."""

from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from wagemill.errors import EmptyInputError
from wagemill.functions.labels import map_company_region
from wagemill.models.encoders import LabelEncoders
from wagemill.models.features import with_model_inputs
from wagemill.models.linear import LinearModel
from wagemill.models.scoring import Scorer
from wagemill.operators.lookup import Lookup
from wagemill.operators.percentiles import percentile, summarize_histogram
from wagemill.session import iter_chunks, materialize

_MODELS_PER_PASS = 100


def rank_models(
    salaries: DataFrame, encoders: LabelEncoders, registry: DataFrame
) -> DataFrame:
    """Evaluate all registered models, 100 per pass over the data, and rank by ascending RMSE."""
    examples = with_model_inputs(salaries, encoders)
    model_batches = iter_chunks(registry.toLocalIterator(), _MODELS_PER_PASS)
    metric_dfs = [
        materialize(_compute_model_errors(examples, models)) for models in model_batches
    ]
    if not metric_dfs:
        raise EmptyInputError("there are no saved models")
    rank = row_number().over(Window.orderBy("rmse", desc("model_id")))
    return reduce(DataFrame.unionByName, metric_dfs).withColumn("model_rank", rank)


def error_by_segment(salaries: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute prediction error metrics by job title and company region."""
    predicted = col("predicted_salary")
    actual = col("salary_in_usd")
    return (
        scorer.score(salaries)
        .groupBy(
            "job_title",
            map_company_region(col("company_location")).alias("company_region"),
        )
        .agg(
            count("*").alias("total_jobs"),
            avg(actual).alias("average_salary"),
            avg(predicted).alias("average_prediction"),
            avg(F.abs(predicted - actual)).alias("mae"),
            count_if(predicted > actual).alias("overestimated_jobs"),
        )
    )


def predict_with_intervals(
    requests: DataFrame,
    salaries: DataFrame,
    scorer: Scorer,
    fractions: tuple[float, float] = (0.05, 0.95),
    min_rows: int = 30,
) -> DataFrame:
    """Score each request and add a prediction interval calibrated on reported salaries.

    The interval uses exact percentiles of the residuals at the request's experience level,
    falling back to all residuals if that level has fewer than ``min_rows`` rows.
    """
    level_col = "x_experience_level"
    residual = (col("salary_in_usd") - col("predicted_salary")).alias("residual")
    histogram = (
        scorer.score(salaries)
        .select(level_col, residual)
        .groupingSets([[level_col, "residual"], ["residual"]], level_col, "residual")
        .count()
    )
    intervals = Lookup.of(
        summarize_histogram(
            histogram,
            [level_col],
            "residual",
            percentile("residual", fractions[0]).alias("low"),
            percentile("residual", fractions[1]).alias("high"),
            F.sum("count").alias("calibration_rows"),
        )
    )
    fallback_interval = (
        intervals.table.filter(col(level_col).isNull()).drop(level_col).first()
    )
    eligible_intervals = intervals.narrowed(
        lambda table: table.filter(col("calibration_rows") >= min_rows)
    )
    predictions = scorer.scored_requests(requests).select(
        "request_id", "predicted_salary", level_col
    )
    return (
        eligible_intervals.attach_to(predictions, [level_col])
        .fillna(
            fallback_interval.asDict() if fallback_interval else {"calibration_rows": 0}
        )
        .select(
            "request_id",
            "predicted_salary",
            (col("predicted_salary") + col("low")).alias("low_salary"),
            (col("predicted_salary") + col("high")).alias("high_salary"),
            "calibration_rows",
        )
    )


def _compute_model_errors(examples: DataFrame, models: list[Row]) -> DataFrame:
    metrics = []
    for row in models:
        error = LinearModel.from_row(row).prediction() - col("salary_in_usd")
        mse = avg(error * error)
        metrics.append(
            struct(
                lit(row.model_id).cast("long").alias("model_id"),
                count("*").alias("scored_rows"),
                avg(error).alias("mean_error"),
                avg(F.abs(error)).alias("mae"),
                sqrt(mse).alias("rmse"),
                (1 - try_divide(mse, var_pop("salary_in_usd"))).alias("r2"),
            )
        )
    return examples.agg(array(*metrics).alias("models")).select(inline("models"))
