"""A pay index per company location, adjusted for role mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log

from wagemill.operators.lookup import Lookup
from wagemill.schemas import ROLE_COLUMNS


def compute_location_index(salaries: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Decompose log pay into role and location fixed effects by alternating means.

    Each iteration sets every role's effect to its mean log pay net of the location effects, then
    every location's effect to its mean net of those role effects. ``pay_index`` is the final
    effect as a multiplier; ``raw_index`` is the unadjusted geometric mean relative to the overall
    one. Rows without positive pay are excluded.

    The iterations run over one aggregate per role and location, so a role has at most one row
    per location. The aggregates are partitioned by role once and are not shuffled again.
    """
    totals = (
        salaries.filter(col("salary_in_usd") > 0)
        .groupBy(*ROLE_COLUMNS, "company_location")
        .agg(count("*").alias("jobs"), F.sum(log("salary_in_usd")).alias("log_sum"))
        .repartition(*ROLE_COLUMNS)
        .sortWithinPartitions(*ROLE_COLUMNS)
        .persist()
    )
    try:
        locations = _update_location_effects(totals.withColumn("effect", lit(0.0)))
        for _ in range(num_iterations - 1):
            effects = locations.narrowed(
                lambda df: df.select("company_location", "effect")
            )
            locations = _update_location_effects(
                effects.attach_to(totals, ["company_location"])
            )
    finally:
        totals.unpersist()

    overall_mean = locations.table.agg(_mean_per_job(col("log_sum"))).scalar()
    return locations.table.select(
        "company_location",
        col("jobs").alias("total_jobs"),
        exp(col("log_sum") / col("jobs") - overall_mean).alias("raw_index"),
        exp("effect").alias("pay_index"),
    )


def _update_location_effects(totals: DataFrame) -> Lookup:
    """Compute each location's next effect from role-location totals with its current ``effect``."""
    role_window = Window.partitionBy(*ROLE_COLUMNS)
    net_of_location = col("log_sum") - col("jobs") * col("effect")
    net_of_role = col("log_sum") - col("jobs") * col("role_effect")
    return Lookup.of(
        totals.withColumn(
            "role_effect",
            F.sum(net_of_location).over(role_window) / F.sum("jobs").over(role_window),
        )
        .groupBy("company_location")
        .agg(
            _mean_per_job(net_of_role).alias("effect"),
            F.sum("jobs").alias("jobs"),
            F.sum("log_sum").alias("log_sum"),
        )
    )


def _mean_per_job(total: Column) -> Column:
    return F.sum(total) / F.sum("jobs")
