"""Sessionize messages into bursts to detect missing, extra or oversized producer runs.

Spark's streaming session windows drop rows older than the watermark and send all deliveries of a
topic partition to one task. Instead, each batch is pre-aggregated into ten-minute windows and
merged with the stored bursts. A late delivery can cause existing bursts to merge.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from wagemill.schemas import LONG, TIMESTAMP, schema
from wagemill.sources.tables import KeyedTable
from wagemill.sources.topics import Topic
from wagemill.streaming.runner import Batch, start_batches

MAX_BURST_GAP = timedelta(minutes=10)

_BURST_SCHEMA = schema(
    topic_partition=LONG,
    first_sent=TIMESTAMP,
    last_sent=TIMESTAMP,
    lowest_offset=LONG,
    highest_offset=LONG,
    deliveries=LONG,
)


def get_burst_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the burst table, including each partition's latest burst, which may still be open."""
    return KeyedTable(spark, folder, _BURST_SCHEMA, ["topic_partition", "first_sent"])


def start_burst_detection(
    topic: Topic,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
    max_gap: timedelta = MAX_BURST_GAP,
) -> StreamingQuery:
    """Update the bursts in ``table`` as deliveries arrive."""

    def write_batch(batch: Batch) -> None:
        previous_df = table.read(before=batch.number)
        table.replace(update_bursts(previous_df, batch.rows, max_gap), batch.number)

    deliveries_df = topic.subscribe().drop("payload")
    return start_batches(deliveries_df, write_batch, checkpoint, interval)


def update_bursts(
    bursts_df: DataFrame, deliveries_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Merge deliveries into existing bursts. Only a gap longer than ``max_gap`` separates bursts.

    A tumbling window of length ``max_gap`` cannot contain such a gap, so its rows share one burst.
    Pre-aggregating them bounds the window functions' input by time range, not message volume.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    windowed_df = (
        deliveries_df.select(
            "topic_partition",
            col("sent_at").alias("first_sent"),
            col("sent_at").alias("last_sent"),
            col("msg_offset").alias("lowest_offset"),
            col("msg_offset").alias("highest_offset"),
            lit(1).alias("deliveries"),
        )
        .groupBy("topic_partition", window("first_sent", f"{gap_micros} microseconds"))
        .agg(*_build_burst_merge_aggregations())
        .drop("window")
    )
    window_spec = Window.partitionBy("topic_partition").orderBy("first_sent")
    previous_end = F.max("last_sent").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windowed_df.unionByName(bursts_df)
        .withColumn(
            "after_pause",
            unix_micros("first_sent") - unix_micros(previous_end) > gap_micros,
        )
        .withColumn("burst", count_if("after_pause").over(window_spec))
        .groupBy("topic_partition", "burst")
        .agg(*_build_burst_merge_aggregations())
        .drop("burst")
    )


def _build_burst_merge_aggregations() -> list[Column]:
    return [
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.min("lowest_offset").alias("lowest_offset"),
        F.max("highest_offset").alias("highest_offset"),
        F.sum("deliveries").alias("deliveries"),
    ]
