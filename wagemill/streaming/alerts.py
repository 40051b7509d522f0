"""Outlier alerts for incoming salaries, based on the stored average for their role."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wagemill.functions.labels import first_matching_label
from wagemill.operators.lookup import Lookup
from wagemill.operators.messages import extract_valid_salaries
from wagemill.schemas import (
    DOUBLE,
    MESSAGE_ID_SCHEMA,
    ROLE_COLUMNS,
    SALARY,
    TEXT,
    select_fields,
    schema,
)
from wagemill.sources.topics import Topic
from wagemill.streaming.archive import MessageArchive
from wagemill.streaming.runner import Batch, start_batches

_ALERT_SCHEMA = schema(
    MESSAGE_ID_SCHEMA,
    select_fields(SALARY, *ROLE_COLUMNS, "salary_in_usd"),
    average_salary=DOUBLE,
    direction=TEXT,
)


@dataclass(frozen=True)
class AlertThresholds:
    """Outlier bounds as multiples of the role average, for roles with ``least_jobs`` or more jobs."""

    low_factor: float = 0.25
    high_factor: float = 2.0
    least_jobs: int = 20


def get_alert_table(spark: SparkSession, folder: str) -> MessageArchive:
    """Return the alert table, which holds at most one alert per message."""
    return MessageArchive(spark, folder, _ALERT_SCHEMA)


def start_salary_alerts(
    topic: Topic,
    summary_df: DataFrame,
    alert_table: MessageArchive,
    checkpoint: str,
    interval: str | None = None,
    thresholds: AlertThresholds = AlertThresholds(),
) -> StreamingQuery:
    """Flag outliers among valid messages, using a snapshot of ``summary_df`` taken at startup."""
    baseline = Lookup.of(
        summary_df.filter(col("total_jobs") >= thresholds.least_jobs).select(
            *ROLE_COLUMNS, "average_salary"
        )
    )
    salary = col("salary_in_usd")
    average = col("average_salary")
    direction = first_matching_label(
        {
            "low": salary < thresholds.low_factor * average,
            "high": salary > thresholds.high_factor * average,
        }
    )

    def write_batch(batch: Batch) -> None:
        labeled_df = baseline.attach_to(batch.rows, ROLE_COLUMNS, "inner").withColumn(
            "direction", direction
        )
        alert_table.add_unseen(
            batch._replace(rows=labeled_df.filter(col("direction").isNotNull()))
        )

    salaries_df = extract_valid_salaries(topic.subscribe()).select(
        *MESSAGE_ID_SCHEMA.names, "sent_at", *ROLE_COLUMNS, salary
    )
    return start_batches(salaries_df, write_batch, checkpoint, interval)
