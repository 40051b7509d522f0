"""Exact percentiles of groups that are too large for one task.

Spark's ``percentile`` keeps every distinct value of a group in the memory of one task. This module
counts equal values before the shuffle and ranks the resulting histogram across many tasks. The
final aggregate keeps only the two values around each requested position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from wagemill.operators.ordering import with_running_total


def percentile(value_col: str, fraction: float) -> Column:
    """Build a percentile aggregate over ``value_col`` for use with ``summarize_histogram``.

    Interpolates linearly at position ``fraction * (n - 1)`` of the ``n`` sorted values.
    """
    cumulative_count = col("running_total")
    position = fraction * (col("group_total") - 1)

    def value_at(rank: Column) -> Column:
        contains_rank = (cumulative_count - col("count") <= rank) & (
            rank < cumulative_count
        )
        return F.max(when(contains_rank, col(value_col))).cast("double")

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + F.max(position - floor(position)) * (upper - lower)


def summarize_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *agg_exprs: Column,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a histogram that has a ``count`` per group and distinct non-null ``value_col``.

    ``agg_exprs`` may include ``percentile`` expressions and ordinary aggregates.

    A value's count may be split across rows that differ in the ``split_by`` columns. These rows are
    ranked directly, avoiding the shuffle needed to merge them. That leaves more and wider rows to
    sort, so the sort uses twice the configured number of shuffle partitions.
    """
    shuffle_partitions = int(
        histogram.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = 2 * shuffle_partitions if split_by else None
    ranked_df = with_running_total(
        histogram, keys, [value_col, *split_by], "count", num_partitions
    )
    return ranked_df.groupBy(*keys).agg(*agg_exprs)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``group_size`` and one named percentile per fraction, ignoring null values."""
    return summarize_histogram(
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count(),
        keys,
        value_col,
        F.sum("count").alias("group_size"),
        *(
            percentile(value_col, fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )
