"""A data directory that stores the project's tables as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wagemill import schemas
from wagemill.operators.cleaning import complete_salaries
from wagemill.sources.files import escaped

TABLE_SCHEMAS = {
    "job_salaries": schemas.schema(schemas.schema(row_id=schemas.LONG), schemas.SALARY),
    "salary_csv_records": schemas.CSV_RECORD_SCHEMA,
    "salary_messages": schemas.DELIVERY_SCHEMA,
    "prediction_requests": schemas.REQUEST_SCHEMA,
    "new_predictions": schemas.PREDICTION_LOG_SCHEMA,
    "label_encoders": schemas.LABEL_ENCODER_SCHEMA,
    "salary_models": schemas.LINEAR_MODEL_SCHEMA,
    "country_codes": schemas.COUNTRY_CODE_SCHEMA,
}


@dataclass(frozen=True)
class DataFolder:
    """Read-only access to the tables under ``root``. Each is a single file or a directory."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids schema inference."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            escaped(self.path(name))
        )

    def complete_salaries(self) -> DataFrame:
        """Return the rows of the salary table that have all eleven fields."""
        return complete_salaries(self.read("job_salaries"))
