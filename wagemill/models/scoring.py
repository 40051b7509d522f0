"""Score prediction requests with a saved model."""

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, to_json, when

from wagemill.models.categorical import CategoryModel
from wagemill.models.encoders import LabelEncoders
from wagemill.models.features import (
    derive_features,
    with_model_inputs,
    with_residence_iso3,
)
from wagemill.models.linear import LinearModel, get_latest_model, register_model
from wagemill.operators.requests import parse_requests
from wagemill.schemas import REQUEST_FIELDS
from wagemill.sources.data_folder import DataFolder
from wagemill.sources.files import glob_paths


class RequestScorer(Protocol):
    """The model interface required by the prediction jobs."""

    kind: ClassVar[str]

    def save(self, folder: str) -> None:
        """Write all artifacts that ``load_scorer`` needs to a new folder."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add the eight raw request fields, and either a ``predicted_salary`` or an ``error``."""


@dataclass(frozen=True)
class Scorer:
    """A linear model and the label encoders it was trained with."""

    kind: ClassVar[str] = "six_feature"

    encoders: LabelEncoders
    model: LinearModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scorer":
        """Read ``label_encoders.parquet`` and the newest row of ``salary_models.parquet``."""
        artifacts = DataFolder(spark, folder)
        encoders = LabelEncoders(artifacts.read("label_encoders"))
        return cls(encoders, get_latest_model(artifacts.read("salary_models")))

    def save(self, folder: str) -> None:
        """Save encoders and model. The folder must be new: older models need their own encoders."""
        spark = self.encoders.table.sparkSession
        artifacts = DataFolder(spark, folder)
        self.encoders.table.write.parquet(
            artifacts.path("label_encoders"), mode="errorifexists"
        )
        register_model(spark, self.model, artifacts.path("salary_models"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's inputs and ``predicted_salary``, which is null without a valid year."""
        inputs = with_model_inputs(df, self.encoders)
        return inputs.withColumn("predicted_salary", self.model.prediction())

    def answer(self, requests: DataFrame) -> DataFrame:
        """Parse and score requests, adding a ``predicted_salary`` or an ``error`` to each."""
        return _with_prediction_or_error(
            self.score(parse_requests(requests)), col("x_work_year")
        )

    def scored_requests(self, requests: DataFrame) -> DataFrame:
        """Score requests and return only those without an error."""
        return self.answer(requests).filter(col("error").isNull()).drop("body", "error")


@dataclass(frozen=True)
class CategoryScorer:
    """The eleven-feature model and the country code lookup for ``employee_residence_iso3``."""

    kind: ClassVar[str] = "eleven_feature"

    country_codes: DataFrame
    model: CategoryModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryScorer":
        countries = DataFolder(spark, folder).read("country_codes")
        return cls(countries, CategoryModel.load(spark, folder))

    def save(self, folder: str) -> None:
        """Save the country codes and model. The folder must not already contain a model."""
        artifacts = DataFolder(self.country_codes.sparkSession, folder)
        self.country_codes.write.parquet(artifacts.path("country_codes"))
        self.model.save(folder)

    def score(self, df: DataFrame) -> DataFrame:
        """Derive the features from the request fields, and add ``predicted_salary``."""
        return self.model.transform(
            derive_features(with_residence_iso3(df, self.country_codes))
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add a ``predicted_salary`` or an ``error`` to each request in a table or micro-batch."""
        parsed = parse_requests(requests).withColumn("_sent", struct(*REQUEST_FIELDS))
        scored = _with_prediction_or_error(self.score(parsed), col("work_year"))
        return scored.select(*requests.columns, "_sent.*", "predicted_salary", "error")


def load_scorer(spark: SparkSession, folder: str) -> RequestScorer:
    """Detect the type of model saved in a folder and load the matching scorer."""
    has_effects = glob_paths(spark, DataFolder(spark, folder).path("label_effects"))
    return (CategoryScorer if has_effects else Scorer).load(spark, folder)


def build_reply_json() -> Column:
    """Build the JSON reply for a scored request: its prediction or its error, never both."""
    return to_json(struct("predicted_salary", "error"), {"ignoreNullFields": "true"})


def _with_prediction_or_error(scored: DataFrame, year: Column) -> DataFrame:
    return scored.withColumns(
        {
            "predicted_salary": when(col("error").isNull(), col("predicted_salary")),
            "error": coalesce("error", when(year.isNull(), "Invalid field: work_year")),
        }
    )
