"""Parse and validate prediction requests. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    isnull,
    json_object_keys,
    when,
)

from wagemill.functions.json_text import quote_numeric_values
from wagemill.functions.labels import first_matching_label
from wagemill.operators.columns import with_columns_no_pushdown
from wagemill.operators.messages import with_json_fields
from wagemill.schemas import REQUEST_FIELDS


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``body`` into eight string fields, with an ``error`` if it is malformed or lacks a key.

    A key with a null value counts as present. Distinguishing it from a missing key requires the
    object's key list, so the few bodies that yield a null are parsed a second time.
    """
    has_null = isnull(concat(*REQUEST_FIELDS))
    json_keys = when(
        has_null, json_object_keys(quote_numeric_values(col("body"), REQUEST_FIELDS))
    )
    missing_field_checks = {
        f"Missing field: {name}": col(name).isNull() & ~array_contains("_keys", name)
        for name in REQUEST_FIELDS
    }
    error = first_matching_label(
        {"Malformed request": ~col("is_object"), **missing_field_checks}
    )
    decoded_df = with_json_fields(requests, "body", REQUEST_FIELDS).withColumn(
        "_keys", json_keys
    )
    return with_columns_no_pushdown(decoded_df, {"error": error}).drop(
        "is_object", "_keys"
    )


def well_formed_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that have all eight keys, with their values as strings."""
    return parse_requests(requests).filter(col("error").isNull()).drop("body", "error")
