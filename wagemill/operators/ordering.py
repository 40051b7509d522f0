"""Running totals that scale to large or skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wagemill.operators.columns import with_columns_no_pushdown
from wagemill.session import materialize_and_observe

SLICE_ROWS_KEY = "spark.wagemill.sliceRows"
_DEFAULT_SLICE_ROWS = 50_000
# Caps the size of both broadcasts below. Results are unaffected: more data only means larger slices.
_MAX_BOUNDARIES = 100_000


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``value_col`` within each group.

    A window partitioned by ``keys`` would sort an entire group in one task. Instead, large groups
    are range-partitioned into slices; each slice is summed independently and then offset by the
    total of the preceding slices.

    The ``order_by`` columns sort ascending with nulls first and must uniquely identify each row in
    a group. Null keys are grouped like any other value. ``df`` is read up to three times, so
    materialize it if it is expensive to compute or may change between reads. ``num_partitions``
    sets the parallelism of the sort; by default Spark decides.
    """

    def maybe_repartition(input_df: DataFrame, *cols: str) -> DataFrame:
        return (
            input_df
            if num_partitions is None
            else input_df.repartition(num_partitions, *cols)
        )

    boundaries_df, max_boundary_count = materialize_and_observe(
        _sample_slice_boundaries(df, keys, order_by), F.max(size("_cuts"))
    )
    if max_boundary_count is None:
        running_total, total = _window_sums(keys, order_by, value_col)
        return maybe_repartition(df, *keys).withColumns(
            {"running_total": running_total, "group_total": total}
        )

    sliced_df = _with_slice_id(df, keys, order_by, boundaries_df, max_boundary_count)
    offsets_df = _compute_slice_offsets(
        sliced_df.filter(col("_group").isNotNull()), keys, value_col
    )
    running_total, total = _window_sums([*keys, "_slice"], order_by, value_col)
    is_same_slice = struct(*keys, "_slice") == col("_piece")
    joined_df = sliced_df.join(broadcast(offsets_df), is_same_slice, "left")
    return maybe_repartition(joined_df, *keys, "_slice").select(
        *df.columns,
        (running_total + coalesce("_earlier", lit(0))).alias("running_total"),
        coalesce("_total", total).alias("group_total"),
    )


def _window_sums(
    keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> tuple[Column, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value_col).over(running_window), F.sum(value_col).over(full_window)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return a sorted array of slice boundaries for each large group.

    The rows with the lowest hashes become boundaries. This samples uniformly for any value
    distribution and needs no counts: if ``df`` is an aggregate, Spark pushes the filter below it.
    """
    slice_rows = int(df.sparkSession.conf.get(SLICE_ROWS_KEY, str(_DEFAULT_SLICE_ROWS)))
    sample_hash = shiftrightunsigned(xxhash64(*keys, *order_by), 1)
    return (
        df.filter(sample_hash <= (2**63 - 1) // slice_rows)
        .select(
            xxhash64(*keys).alias("_group"),
            struct(*order_by).alias("cut"),
            sample_hash.alias("draw"),
        )
        .orderBy("draw")
        .limit(_MAX_BOUNDARIES)
        .groupBy("_group")
        .agg(sort_array(collect_list("cut")).alias("_cuts"))
        .filter(size("_cuts") > 2)
    )


def _with_slice_id(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries_df: DataFrame,
    max_boundary_count: int,
) -> DataFrame:
    """Add ``_slice`` (the number of boundaries at or before a row) and ``_group`` (null if unsliced).

    Uses binary search. Each step references the previous one three times, so the steps must not
    be plain projections: collapsed into one expression, they would grow exponentially.
    """
    sliced_df = df.join(
        broadcast(boundaries_df), xxhash64(*keys) == col("_group"), "left"
    )
    sliced_df = sliced_df.withColumn("_slice", lit(0))
    for bit in reversed(range(max_boundary_count.bit_length())):
        probe_index = col("_slice") + 2**bit
        is_at_or_after_boundary = try_element_at("_cuts", probe_index) <= struct(
            *order_by
        )
        slice_id = when(is_at_or_after_boundary, probe_index).otherwise(col("_slice"))
        sliced_df = with_columns_no_pushdown(sliced_df, {"_slice": slice_id})
    return sliced_df.drop("_cuts")


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each slice, compute the sum of its group's preceding slices and the group total."""
    running_total, total = _window_sums(keys, ["_slice"], value_col)
    return (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            struct(*keys, "_slice").alias("_piece"),
            (running_total - col(value_col)).alias("_earlier"),
            total.alias("_total"),
        )
    )
