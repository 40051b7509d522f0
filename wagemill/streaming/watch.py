"""Run the monitoring queries concurrently, with their output tables under one directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wagemill.models.scoring import Scorer
from wagemill.operators.cleaning import complete_salaries
from wagemill.operators.summary import summarize_pay
from wagemill.sources.topics import Topic
from wagemill.streaming import monitors
from wagemill.streaming.alerts import get_alert_table, start_salary_alerts
from wagemill.streaming.archive import MessageArchive, start_archiving
from wagemill.streaming.bursts import get_burst_table, start_burst_detection
from wagemill.streaming.runner import start_upserts


def start_topic_monitoring(
    topic: Topic, salaries_df: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the queries that write the archive, summary, health, bursts and alerts tables."""
    spark = salaries_df.sparkSession
    checkpoint_root = f"{folder}/progress"
    archive = MessageArchive(spark, f"{folder}/archive")
    summary_table = monitors.TopicSummary(spark, f"{folder}/summary")
    health_table = monitors.get_hourly_health_table(spark, f"{folder}/health")
    burst_table = get_burst_table(spark, f"{folder}/bursts")
    alert_table = get_alert_table(spark, f"{folder}/alerts")
    baseline_df = summarize_pay(complete_salaries(salaries_df))
    deliveries_df = topic.subscribe()
    return [
        start_salary_alerts(
            topic, baseline_df, alert_table, f"{checkpoint_root}/alerts", interval
        ),
        start_archiving(topic, archive, f"{checkpoint_root}/archive", interval),
        start_upserts(
            monitors.aggregate_topic_totals(deliveries_df),
            summary_table,
            f"{checkpoint_root}/summary",
            interval,
        ),
        start_upserts(
            monitors.compute_hourly_health(deliveries_df),
            health_table,
            f"{checkpoint_root}/health",
            interval,
        ),
        start_burst_detection(
            topic, burst_table, f"{checkpoint_root}/bursts", interval
        ),
    ]


def start_request_monitoring(
    requests_df: DataFrame, scorer: Scorer, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that writes the prediction windows table."""
    table = monitors.get_prediction_windows_table(
        requests_df.sparkSession, f"{folder}/windows"
    )
    windows_df = monitors.aggregate_prediction_windows(requests_df, scorer)
    return start_upserts(windows_df, table, f"{folder}/progress/windows", interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
