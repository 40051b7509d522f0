"""Exact salary percentiles and outlier detection within groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wagemill.functions.numbers import finite_or_null
from wagemill.operators.lookup import Lookup
from wagemill.operators.percentiles import (
    exact_percentiles,
    percentile,
    summarize_histogram,
)
from wagemill.schemas import ROLE_COLUMNS

_BAND_PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def compute_salary_bands(salaries: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and five percentiles of pay per role, for groups of any size."""
    return summarize_histogram(
        salaries.groupBy(*ROLE_COLUMNS, "salary_in_usd").count(),
        ROLE_COLUMNS,
        "salary_in_usd",
        F.sum("count").alias("total_jobs"),
        F.min("salary_in_usd").alias("min_salary"),
        *(
            percentile("salary_in_usd", quantile).alias(name)
            for name, quantile in _BAND_PERCENTILES.items()
        ),
        F.max("salary_in_usd").alias("max_salary"),
    )


def find_outliers(
    salaries: DataFrame, iqr_multiplier: float = 1.5, min_jobs: int = 20
) -> DataFrame:
    """Return salaries more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their role."""
    quartiles = exact_percentiles(
        salaries, ROLE_COLUMNS, "salary_in_usd", {"q1": 0.25, "q3": 0.75}
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    fences = quartiles.filter(col("group_size") >= min_jobs).select(
        *ROLE_COLUMNS,
        (col("q1") - margin).alias("low_fence"),
        (col("q3") + margin).alias("high_fence"),
    )
    salary_rows = salaries.select("row_id", *ROLE_COLUMNS, "salary_in_usd")
    return (
        Lookup.of(fences)
        .attach_to(salary_rows, ROLE_COLUMNS, "inner")
        .filter(~col("salary_in_usd").between(col("low_fence"), col("high_fence")))
        .select(*salary_rows.columns, "low_fence", "high_fence")
    )


def find_exchange_rate_outliers(
    salary_table: DataFrame, low_factor: float = 0.9, high_factor: float = 1.1
) -> DataFrame:
    """Return rows whose implied USD exchange rate is far from the currency's median that year."""
    group_keys = ["work_year", "salary_currency"]
    rates = salary_table.filter(
        col("work_year").isNotNull()
        & col("salary_currency").isNotNull()
        & (finite_or_null(col("salary")) > 0)
        & (col("salary_in_usd") > 0)
    ).select(
        "row_id",
        *group_keys,
        "salary",
        "salary_in_usd",
        (col("salary_in_usd") / col("salary")).alias("implied_rate"),
    )
    medians = exact_percentiles(rates, group_keys, "implied_rate", {"median_rate": 0.5})
    median = col("median_rate")
    return (
        Lookup.of(medians)
        .attach_to(rates, group_keys, "inner")
        .filter(~col("implied_rate").between(low_factor * median, high_factor * median))
        .select(*rates.columns, median)
    )
