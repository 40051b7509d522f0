"""Standalone queries over a data directory for inspecting the output of individual job stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wagemill.operators.cleaning import cast_to_schema
from wagemill.operators.conform import conform_to_schema
from wagemill.operators.messages import (
    encode_salaries,
    parse_deliveries,
    with_json_fields,
)
from wagemill.operators.requests import parse_requests
from wagemill.operators.summary import summarize_pay
from wagemill.plans.warehouse import SUMMARY_TABLE, store
from wagemill.schemas import (
    MESSAGE_ID_SCHEMA,
    PREDICTION_SNAPSHOT_SCHEMA,
    SALARY_FIELDS,
    SALARY_SNAPSHOT_SCHEMA,
)
from wagemill.session import new_scratch_path
from wagemill.sources.data_folder import DataFolder
from wagemill.sources.salary_csv import parse_csv_records
from wagemill.sources.warehouses import FolderWarehouse


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON message the producer would send for each CSV record."""
    records = DataFolder(spark, data_dir).read("salary_csv_records")
    return encode_salaries(parse_csv_records(records))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven fields of each delivery as strings, before casting."""
    deliveries = DataFolder(spark, data_dir).read("salary_messages")
    decoded_df = with_json_fields(deliveries, "payload", SALARY_FIELDS)
    return decoded_df.select(*MESSAGE_ID_SCHEMA.names, "is_object", *SALARY_FIELDS)


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by rejection reason and invalid field. A null reason means accepted."""
    parsed_df = parse_deliveries(DataFolder(spark, data_dir).read("salary_messages"))
    return parsed_df.groupBy("reason", "bad_field").agg(count("*").alias("deliveries"))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation error, if any: a malformed body or the first missing key."""
    requests = DataFolder(spark, data_dir).read("prediction_requests")
    return parse_requests(requests).select("request_id", "error")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete salary rows used by reports and models."""
    return DataFolder(spark, data_dir).complete_salaries()


def cast_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the CSV records to the snapshot schema. Invalid numbers become null."""
    records = DataFolder(spark, data_dir).read("salary_csv_records")
    return cast_to_schema(parse_csv_records(records), SALARY_SNAPSHOT_SCHEMA)


def cast_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the full prediction log to the snapshot's types and column order."""
    return cast_to_schema(
        DataFolder(spark, data_dir).read("new_predictions"), PREDICTION_SNAPSHOT_SCHEMA
    )


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pay summary into its warehouse table, quarantining invalid rows, and return the table."""
    summary = summarize_pay(DataFolder(spark, data_dir).complete_salaries())
    warehouse = FolderWarehouse(spark, new_scratch_path(spark, "warehouse"))
    store(
        conform_to_schema(summary, SUMMARY_TABLE.layout),
        warehouse,
        SUMMARY_TABLE.name,
        "overwrite",
    )
    return warehouse.read(SUMMARY_TABLE.name)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary table's row count, used to validate a load."""
    return (
        DataFolder(spark, data_dir)
        .read("job_salaries")
        .agg(count("*").alias("source_rows"))
    )
