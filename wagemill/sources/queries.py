"""Queries over a data directory that exercise sources and sinks without running a job."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators.conform import conform_to_schema
from wagemill.plans.warehouse import PREDICTION_TABLE, store
from wagemill.schemas import DELIVERY_SCHEMA
from wagemill.session import new_scratch_path, unique_name
from wagemill.sources.data_folder import DataFolder
from wagemill.sources.files import describe_part_files, read_dataset
from wagemill.sources.warehouses import CatalogWarehouse


def discover_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Parquet files that a load of the staged export would read, with their sizes."""
    return describe_part_files(
        read_dataset(spark, DataFolder(spark, data_dir).path("staged_salaries"))
    )


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a stale catalog table with the prediction log and return the table.

    Rows that do not conform to the schema are quarantined.
    """
    warehouse = CatalogWarehouse.create(
        spark, unique_name("warehouse"), new_scratch_path(spark, "warehouse")
    )
    predictions_df = DataFolder(spark, data_dir).read("new_predictions")
    warehouse.write(PREDICTION_TABLE.name, predictions_df, "append")
    store(
        conform_to_schema(predictions_df, PREDICTION_TABLE.layout),
        warehouse,
        PREDICTION_TABLE.name,
        "overwrite",
    )
    return warehouse.read(PREDICTION_TABLE.name)
