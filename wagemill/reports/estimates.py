"""Single-pass sketch aggregations whose shuffle size does not grow with the number of values.

Each input task emits one sketch per group. Hundreds of thousands of tasks would overload a single
reducer, so sketches are first combined within merge groups (the ``lane`` column). The second
merge also produces the subtotals without rescanning the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from wagemill.operators.requests import well_formed_requests
from wagemill.schemas import SALARY_FIELDS

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_TASKS_PER_MERGE_GROUP = 512

# Sketch sizes and error bounds: KLL has 0.15% rank error (99% confidence), theta has 0.8% relative
# standard error on distinct counts, and top-k counts are off by at most 0.05% of all requests.
_KLL_SIZE = 2048
_THETA_SIZE_BITS = 14
_MAX_TRACKED_TITLES = 6000


def estimate_pay_percentiles(salaries: DataFrame) -> DataFrame:
    """Estimate four pay percentiles by year and location, with yearly subtotals (null location)."""
    merged_sketch = kll_merge_agg_bigint("sketch", _KLL_SIZE)
    estimates = kll_sketch_get_quantile_bigint(
        merged_sketch, lit(list(_PERCENTILES.values()))
    )
    group_keys = ["work_year", "company_location"]
    return (
        salaries.groupBy(*group_keys, _merge_group_id())
        .agg(
            count("*").alias("jobs"),
            kll_sketch_agg_bigint("salary_in_usd", _KLL_SIZE).alias("sketch"),
        )
        .groupingSets([group_keys, ["work_year"]], *group_keys)
        .agg(F.sum("jobs").alias("total_jobs"), estimates.alias("estimates"))
        .select(
            *group_keys,
            "total_jobs",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def estimate_distinct_counts(salaries: DataFrame) -> DataFrame:
    """Estimate distinct title and record counts per year, with a grand total (null year).

    A merged theta sketch retains the smallest hashes, so the estimates are unaffected by
    duplicate records or row order.
    """
    fields_by_metric = {
        "distinct_titles": ["job_title"],
        "distinct_records": SALARY_FIELDS,
    }
    sketches = [
        theta_sketch_agg(xxhash64(*fields), _THETA_SIZE_BITS).alias(name)
        for name, fields in fields_by_metric.items()
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _THETA_SIZE_BITS)).alias(name)
        for name in fields_by_metric
    ]
    return (
        salaries.groupBy("work_year", _merge_group_id())
        .agg(count("*").alias("jobs"), *sketches)
        .rollup("work_year")
        .agg(F.sum("jobs").alias("total_jobs"), *estimates)
    )


def estimate_frequent_titles(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate which titles appear in at least ``min_share`` of the well-formed requests.

    The threshold is lowered by 25% so that underestimated counts do not cause false negatives.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    max_items_tracked = max(_MAX_TRACKED_TITLES, 20 * top_k)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        well_formed_requests(requests)
        .filter(col("job_title").isNotNull())
        .groupBy(_merge_group_id())
        .agg(
            count("*").alias("requests"),
            expr(f"approx_top_k_accumulate(job_title, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Without a grouping key, empty partitions would emit an empty sketch, which Spark rejects.
        .groupBy(lit(True).alias("all_lanes"))
        .agg(F.sum("requests").alias("total_requests"), expr(top_k_expr).alias("top"))
        .select(
            inline("top").alias("job_title", "estimated_requests"), "total_requests"
        )
        .filter(col("estimated_requests") >= threshold * col("total_requests"))
    )


def _merge_group_id() -> Column:
    return floor(spark_partition_id() / _TASKS_PER_MERGE_GROUP).alias("lane")
