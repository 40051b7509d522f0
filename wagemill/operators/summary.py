"""The pay summary and the mergeable partial aggregates used to build it and its variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from wagemill.schemas import DOUBLE, LONG, ROLE_COLUMNS, schema

PAY_TOTALS_SCHEMA = schema(total_jobs=LONG, usd_sum=DOUBLE, remote_sum=DOUBLE)


def dollar_total(amount_col: str) -> Column:
    """Return the control total ``usd_total``: the sum of ``amount_col``, or 0 if it has no values."""
    return coalesce(F.sum(col(amount_col).cast(DOUBLE)), lit(0.0)).alias("usd_total")


def pay_totals() -> list[Column]:
    """Return additive partial aggregates of salary rows. Sums use doubles to avoid overflow."""
    return [
        count("*").alias("total_jobs"),
        F.sum(col("salary_in_usd").cast(DOUBLE)).alias("usd_sum"),
        F.sum(col("remote_ratio").cast(DOUBLE)).alias("remote_sum"),
    ]


def merge_pay_totals() -> list[Column]:
    """Return aggregates that merge ``pay_totals`` rows into the three summary metrics."""
    total_jobs = F.sum("total_jobs")
    return [
        (F.sum("usd_sum") / total_jobs).alias("average_salary"),
        (F.sum("remote_sum") / total_jobs).alias("remote_ratio_mean"),
        total_jobs.alias("total_jobs"),
    ]


def summarize_pay(salaries: DataFrame, arrival: str | None = None) -> DataFrame:
    """Compute mean salary, mean remote ratio, job count and one company size per level and title.

    ``salaries`` must contain only complete rows. The company size comes from the group's earliest
    row by the ``arrival`` column if given, and is otherwise the lexicographic minimum, so the
    result does not depend on input partitioning.

    Aggregating a string column forces a sort aggregate. Grouping by company size as well keeps
    the pass over all rows a hash aggregate, so only the partial totals need sorting.
    """
    grouped = salaries.groupBy(*ROLE_COLUMNS, "company_size")
    if arrival is None:
        totals_df = grouped.agg(*pay_totals())
        company_size = F.min("company_size")
    else:
        totals_df = grouped.agg(*pay_totals(), F.min(arrival).alias(arrival))
        company_size = min_by("company_size", arrival)
    return totals_df.groupBy(*ROLE_COLUMNS).agg(
        *merge_pay_totals(), company_size.alias("company_size")
    )
