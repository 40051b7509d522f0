"""Diagnostic queries showing the output of each feature engineering step on request values.

Every query returns one row per distinct input value (``sent``) in the well-formed requests, with
the step's ``result`` and the number of ``requests``. Use them to debug a request's features.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wagemill.functions import labels
from wagemill.functions.numbers import parse_decimal
from wagemill.models.encoders import LabelEncoders
from wagemill.models.features import fill_remote_ratio, with_residence_iso3
from wagemill.operators.requests import well_formed_requests
from wagemill.schemas import TEXT
from wagemill.sources.data_folder import DataFolder


def country_iso3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employee residence to its ISO alpha-3 country code."""
    residences = _sent(spark, data_dir, "employee_residence")
    with_iso3 = with_residence_iso3(
        residences, DataFolder(spark, data_dir).read("country_codes")
    )
    return _select_result(with_iso3, col("employee_residence_iso3"))


def expand_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each experience level code to its full name."""
    levels = _sent(spark, data_dir, "experience_level")
    return _select_result(levels, labels.expand_experience(col("sent")))


def abbreviate_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviate each employment type name to its code."""
    types = _sent(spark, data_dir, "employment_type")
    return _select_result(types, labels.abbreviate_employment(col("sent")))


def uppercase_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each company size for label encoding."""
    return _select_result(
        _sent(spark, data_dir, "company_size"),
        labels.normalize_labels()["company_size"],
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each remote ratio as a number, returning null for non-numeric values."""
    return _select_result(
        _sent(spark, data_dir, "remote_ratio"), parse_decimal(col("sent"))
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each remote ratio for the model, filling missing or invalid values with 0."""
    return _select_result(
        _sent(spark, data_dir, "remote_ratio"), fill_remote_ratio(col("sent"), TEXT)
    )


def remote_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each remote ratio into its remote work category."""
    ratios = _sent(spark, data_dir, "remote_ratio")
    return _select_result(
        ratios, labels.remote_category(fill_remote_ratio(col("sent"), TEXT))
    )


def company_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company location to its region."""
    locations = _sent(spark, data_dir, "company_location")
    return _select_result(locations, labels.map_company_region(col("sent")))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each company location with the saved label encoders."""
    encoders = LabelEncoders(DataFolder(spark, data_dir).read("label_encoders"))
    locations = _sent(spark, data_dir, "company_location")
    encoded = encoders.encode(locations, {"company_location": col("sent")})
    return _select_result(encoded, col("company_location"))


def _sent(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    requests = well_formed_requests(
        DataFolder(spark, data_dir).read("prediction_requests")
    )
    counts = requests.groupBy(field).agg(count("*").alias("requests"))
    return counts.withColumn("sent", col(field))


def _select_result(value_counts: DataFrame, result: Column) -> DataFrame:
    return value_counts.select("sent", result.alias("result"), "requests")
