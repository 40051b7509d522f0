"""Feature engineering: build model inputs from the eight request fields, as strings or typed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper
from pyspark.sql.types import DataType, StructType

from wagemill.functions.labels import (
    map_company_region,
    normalize_labels,
    remote_category,
)
from wagemill.functions.numbers import (
    FractionPolicy,
    convert,
    finite_or_null,
    parse_decimal,
)
from wagemill.models.encoders import LabelEncoders
from wagemill.operators.lookup import Lookup
from wagemill.schemas import (
    DOUBLE,
    ENCODED_FEATURES,
    LONG,
    MODEL_FEATURES,
    REQUEST_FIELDS,
    TEXT,
)

FEATURE_COLUMNS = (
    *REQUEST_FIELDS,
    "employee_residence_iso3",
    "remote_category",
    "company_region",
)

INPUT_PREFIX = "x_"
MODEL_INPUTS = tuple(INPUT_PREFIX + name for name in MODEL_FEATURES)


def fill_remote_ratio(ratio: Column, source: DataType) -> Column:
    """Convert a remote ratio of type ``source`` to a double, or 0 if it is not a finite number."""
    parsed = (
        parse_decimal(ratio) if source == TEXT else finite_or_null(ratio.cast(DOUBLE))
    )
    return coalesce(parsed, lit(0.0))


def parse_numeric_features(input_schema: StructType) -> dict[str, Column]:
    """Return expressions for the year (null if not an integer) and the filled remote ratio."""
    year = convert(
        col("work_year"),
        input_schema["work_year"].dataType,
        LONG,
        FractionPolicy.REFUSE,
    )
    ratio = fill_remote_ratio(
        col("remote_ratio"), input_schema["remote_ratio"].dataType
    )
    return {"work_year": year, "remote_ratio": ratio}


def with_residence_iso3(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Add the ISO alpha-3 code of ``employee_residence`` (case-insensitive; null if unmatched)."""
    countries = country_codes.select(
        "alpha_2", col("alpha_3").alias("employee_residence_iso3")
    )
    with_join_key = df.withColumn("alpha_2", upper("employee_residence"))
    return Lookup.of(countries).attach_to(with_join_key, ["alpha_2"]).drop("alpha_2")


def derive_features(df: DataFrame) -> DataFrame:
    """Normalise the request fields in place, and add the remote category and company region."""
    return df.withColumns(
        parse_numeric_features(df.schema) | normalize_labels()
    ).withColumns(
        {
            "remote_category": remote_category(col("remote_ratio")),
            "company_region": map_company_region(col("company_location")),
        }
    )


def build_encoded_features(
    df: DataFrame, encoders: LabelEncoders, country_codes: DataFrame
) -> DataFrame:
    """Build all ``FEATURE_COLUMNS`` and label-encode the four ``ENCODED_FEATURES``."""
    features = derive_features(with_residence_iso3(df, country_codes))
    return encoders.encode(features, {name: col(name) for name in ENCODED_FEATURES})


def with_model_inputs(df: DataFrame, encoders: LabelEncoders) -> DataFrame:
    """Add the linear model's six inputs as ``x_<feature>``, leaving source columns unchanged."""
    numeric_inputs = {
        INPUT_PREFIX + name: expr
        for name, expr in parse_numeric_features(df.schema).items()
    }
    return encoders.encode(
        df.withColumns(numeric_inputs), normalize_labels(), INPUT_PREFIX
    )
