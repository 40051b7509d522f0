"""Archive each message exactly once, regardless of duplicate or late deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wagemill.functions.times import to_utc_date
from wagemill.schemas import DATE, DELIVERY_SCHEMA, MESSAGE_ID_SCHEMA, schema
from wagemill.session import collect_bounded
from wagemill.sources.tables import PartitionedTable
from wagemill.sources.topics import Topic
from wagemill.streaming.runner import Batch, start_batches

_MAX_DATE_ORDINAL = date.max.toordinal()


class MessageArchive:
    """A table with at most one row per message, partitioned by send date.

    Spark's streaming deduplication must either evict messages older than a watermark or keep every
    message ID in state. This class deduplicates against the table instead. A redelivery has the
    original ``sent_at``, so each batch is checked only against the IDs in its own date partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_schema: StructType = DELIVERY_SCHEMA,
    ) -> None:
        self._layout = table_schema
        self._table = PartitionedTable(
            spark, folder, schema(table_schema, sent_day=DATE), "sent_day"
        )

    def add_unseen(self, batch: Batch) -> None:
        """Append the batch's messages, skipping those already stored by another batch."""
        batch_df = batch.rows.select(
            *self._layout.names, to_utc_date(col("sent_at")).alias("sent_day")
        )
        batch_df.persist()
        try:
            days = collect_bounded(
                batch_df.select("sent_day").distinct(), _MAX_DATE_ORDINAL, "days"
            )
            stored_df = self._table.read([day for (day,) in days])
            other_loads_df = stored_df.filter(col("load_id") != batch.load_id)
            self._table.append(
                get_new_messages(batch_df, other_loads_df), batch.load_id
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        """Return one row per archived message."""
        return self._table.read().select(*self._layout.names)


def get_new_messages(deliveries_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return one row per message that is not already stored.

    Repartitioning by message ID lets the deduplication and the anti join share one shuffle.
    """
    repartitioned_df = deliveries_df.repartition(*MESSAGE_ID_SCHEMA.names)
    return repartitioned_df.distinct().join(
        stored_df, MESSAGE_ID_SCHEMA.names, "left_anti"
    )


def start_archiving(
    topic: Topic, archive: MessageArchive, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and archive a topic's raw messages, including malformed ones."""
    return start_batches(topic.subscribe(), archive.add_unseen, checkpoint, interval)
