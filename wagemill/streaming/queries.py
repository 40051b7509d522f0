"""Streaming jobs exposed as queries over a data directory.

Each query streams all available data from its source table, writes to a new directory under
``spark.checkpoint.dir`` and returns the resulting table.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.models.scoring import Scorer
from wagemill.models.serving import ServingFolder
from wagemill.models.training import train_category_model
from wagemill.operators.summary import summarize_pay
from wagemill.plans.predict import PredictionTables
from wagemill.schemas import (
    DOUBLE,
    INGESTED_SALARY_SCHEMA,
    INT,
    LONG,
    DB_REJECTED_DELIVERY_SCHEMA,
    REJECTED_DELIVERY_SCHEMA,
    REQUEST_SCHEMA,
    SERVED_REPLY_SCHEMA,
    TEXT,
)
from wagemill.session import new_scratch_path, unique_name
from wagemill.sources.data_folder import DataFolder
from wagemill.sources.files import write_dataset
from wagemill.sources.jdbc import JdbcTable, get_session_database
from wagemill.sources.tables import ParquetTable
from wagemill.streaming import monitors
from wagemill.streaming.alerts import get_alert_table, start_salary_alerts
from wagemill.streaming.archive import MessageArchive, start_archiving
from wagemill.streaming.bursts import get_burst_table, start_burst_detection
from wagemill.streaming.predict import start_predictions, start_serving

_MODEL_CUTOVER_TIME = datetime(2025, 10, 27, tzinfo=UTC)
_SQL_TYPES = {
    LONG: "BIGINT",
    INT: "INTEGER",
    DOUBLE: "DOUBLE PRECISION",
    TEXT: "VARCHAR(100)",
}


def _create_constrained_salary_table(spark: SparkSession) -> JdbcTable:
    """Create a database table that rejects negative USD salaries and text over 100 characters."""
    database = get_session_database(spark)
    name = unique_name("job_salaries")
    columns_ddl = ", ".join(
        f"{field.name} {_SQL_TYPES[field.dataType]}" for field in INGESTED_SALARY_SCHEMA
    )
    database.execute(
        spark, f"CREATE TABLE {name} ({columns_ddl}, CHECK (salary_in_usd >= 0))"
    )
    database.execute(
        spark, f"CREATE INDEX {name}_ids ON {name} (topic_partition, msg_offset)"
    )
    return JdbcTable(spark, database, name, INGESTED_SALARY_SCHEMA, "msg_offset")


def _get_ingest_tables(
    spark: SparkSession, work: str
) -> tuple[ParquetTable, ParquetTable]:
    return (
        ParquetTable(spark, f"{work}/job_salaries", INGESTED_SALARY_SCHEMA),
        ParquetTable(spark, f"{work}/rejected_messages", REJECTED_DELIVERY_SCHEMA),
    )
