"""The linear salary model and its registry, a Parquet table with one row per saved model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from wagemill.errors import EmptyInputError
from wagemill.models.features import MODEL_INPUTS
from wagemill.schemas import (
    DOUBLE,
    LINEAR_MODEL_SCHEMA,
    LONG,
    MODEL_FEATURES,
    TEXT,
    schema,
)
from wagemill.session import create_small_dataframe
from wagemill.sources.files import escaped, glob_paths

WEIGHT_COLUMNS = tuple(f"w_{name}" for name in MODEL_FEATURES)


def linear_prediction(intercept: Column, weights: list[Column]) -> Column:
    """Return the intercept plus the weighted ``x_<feature>`` columns, unrounded and unclamped."""
    terms = (
        weight * col(name) for weight, name in zip(weights, MODEL_INPUTS, strict=True)
    )
    return sum(terms, intercept)


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one unstandardised weight for each of ``MODEL_FEATURES``."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def from_row(cls, row: Row) -> "LinearModel":
        """Build a model from a registry row."""
        return cls(row["intercept"], tuple(row[name] for name in WEIGHT_COLUMNS))

    def prediction(self) -> Column:
        """Return the predicted salary in US dollars. Requires the model input columns."""
        return linear_prediction(
            lit(self.intercept), [lit(weight) for weight in self.weights]
        )

    def __add__(self, other: "LinearModel") -> "LinearModel":
        weights = tuple(a + b for a, b in zip(self.weights, other.weights, strict=True))
        return LinearModel(self.intercept + other.intercept, weights)


@dataclass(frozen=True)
class FitResult:
    """A trained model and its training row count."""

    model: LinearModel
    training_rows: int

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per coefficient, including the intercept."""
        names = ("intercept", *MODEL_FEATURES)
        values = (self.model.intercept, *self.model.weights)
        return create_small_dataframe(
            spark,
            [
                (name, value, self.training_rows)
                for name, value in zip(names, values, strict=True)
            ],
            schema(term=TEXT, coefficient=DOUBLE, training_rows=LONG),
        )


def get_latest_model(registry: DataFrame) -> LinearModel:
    """Return the active model, which is the one with the highest id."""
    latest_row = registry.orderBy(desc("model_id")).first()
    if latest_row is None:
        raise EmptyInputError("there are no saved models")
    return LinearModel.from_row(latest_row)


def register_model(spark: SparkSession, model: LinearModel, registry_path: str) -> int:
    """Append a model to the registry under the next id, making it active, and return that id."""
    existing_paths = glob_paths(spark, registry_path)
    registry = spark.read.schema(LINEAR_MODEL_SCHEMA).parquet(
        *map(escaped, existing_paths)
    )
    model_id = (registry.agg(F.max("model_id")).first()[0] or 0) + 1
    row = (model_id, model.intercept, *model.weights)
    create_small_dataframe(spark, [row], LINEAR_MODEL_SCHEMA).write.parquet(
        registry_path, mode="append"
    )
    return model_id
