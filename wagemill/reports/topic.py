"""Data quality checks for the salary topic: offset gaps and schema drift."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    inline,
    lag,
    shiftright,
)

from wagemill.functions.json_text import get_object_keys
from wagemill.functions.times import to_utc_date
from wagemill.operators.columns import with_columns_no_pushdown
from wagemill.operators.lookup import Lookup
from wagemill.schemas import SALARY_FIELDS
from wagemill.session import materialize

# Offsets are compared within blocks of 2**24, then of 2**44, then within the whole partition.
_BLOCK_BITS = (24, 44, None)

# Decode a 64-bit mask of offsets starting at ``base`` into contiguous offset ranges.
_OFFSET_RANGES_SQL = """
    CASE WHEN delivered = -1 THEN array(named_struct('low', base, 'high', base + 63))
    ELSE zip_with(
        filter(sequence(0, 63), bit -> getbit(delivered & ~shiftleft(delivered, 1), bit) = 1),
        filter(
            sequence(0, 63), bit -> getbit(delivered & ~shiftrightunsigned(delivered, 1), bit) = 1
        ),
        (low, high) -> named_struct('low', base + low, 'high', base + high)
    ) END
"""


def find_offset_gaps(deliveries: DataFrame) -> DataFrame:
    """Find missing offset ranges between delivered messages in each topic partition.

    Sorting a partition's offsets would send most of a topic through one task. Instead, offsets are
    packed into bitmasks before the shuffle and decoded into contiguous ranges. Gaps are then found
    hierarchically to bound the window size: between ranges within a block, between blocks within
    a larger block, and finally between the larger blocks.
    """
    ranges = (
        deliveries.groupBy("topic_partition", expr("msg_offset & -64").alias("base"))
        .agg(expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("delivered"))
        .select("topic_partition", inline(expr(_OFFSET_RANGES_SQL)))
    )
    gaps = []
    for bits in _BLOCK_BITS:
        block_keys = ["topic_partition"] + ([shiftright("low", bits)] if bits else [])
        previous_high = lag("high").over(Window.partitionBy(*block_keys).orderBy("low"))
        gaps.append(
            ranges.select(
                "topic_partition", (previous_high + 1).alias("first_missing"), "low"
            )
        )
        ranges = ranges.groupBy(*block_keys).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        reduce(DataFrame.unionByName, gaps)
        .filter(col("first_missing") < col("low"))
        .select(
            "topic_partition",
            "first_missing",
            (col("low") - 1).alias("last_missing"),
            (col("low") - col("first_missing")).alias("missing_messages"),
        )
    )


def count_keys_by_day(deliveries: DataFrame) -> DataFrame:
    """Count the JSON objects with and without each top-level key, per UTC day.

    Nearly all messages share a few distinct key lists, so the lists are aggregated before they
    are exploded.
    """
    key_list_counts = materialize(
        with_columns_no_pushdown(deliveries, {"keys": get_object_keys(col("payload"))})
        .filter(col("keys").isNotNull())
        .groupBy(to_utc_date(col("sent_at")).alias("sent_day"), "keys")
        .count()
    )
    daily_totals = Lookup.of(
        key_list_counts.groupBy("sent_day").agg(F.sum("count").alias("objects"))
    )
    key_counts = (
        key_list_counts.withColumn("json_key", explode(array_distinct("keys")))
        .groupBy("sent_day", "json_key")
        .agg(F.sum("count").alias("with_key"))
    )
    return daily_totals.attach_to(key_counts, ["sent_day"]).select(
        *key_counts.columns,
        (col("objects") - col("with_key")).alias("without_key"),
        col("json_key").isin(*SALARY_FIELDS).alias("is_expected"),
    )
