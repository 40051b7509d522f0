"""Producer job: publish salary CSV exports to the salary topic."""

from pyspark.sql import SparkSession

from wagemill.operators.messages import encode_salaries
from wagemill.sources.salary_csv import read_salary_csv
from wagemill.sources.topics import Topic


def publish_csv(
    spark: SparkSession,
    csv_path: str,
    topic: Topic,
    multi_line: bool = True,
    run_id: str | None = None,
) -> None:
    """Publish each record, including duplicates, as a JSON message with string or null values.

    Validation is left to the consumer. Raises if the input is unreadable or a message fails to
    send.
    """
    topic.publish(encode_salaries(read_salary_csv(spark, csv_path, multi_line)), run_id)
