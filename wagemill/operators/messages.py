"""Serialize and parse salary records as JSON messages. Supports batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, when
from pyspark.sql.types import StructField

from wagemill.functions.json_text import (
    decode_object,
    encode_object,
    is_valid_object,
    quote_numeric_values,
)
from wagemill.functions.labels import first_matching_label
from wagemill.functions.numbers import (
    parse_decimal,
    parse_integer,
    clean_numeric_string,
)
from wagemill.operators.cleaning import complete_salaries
from wagemill.operators.columns import with_columns_no_pushdown
from wagemill.operators.conform import SplitResult
from wagemill.schemas import DOUBLE, SALARY, SALARY_FIELDS, TEXT

_NUMERIC_FIELDS = [field for field in SALARY if field.dataType != TEXT]


def encode_salaries(records: DataFrame) -> DataFrame:
    """Serialize each record's eleven salary fields into a JSON ``payload``."""
    return records.select(encode_object(SALARY_FIELDS).alias("payload"))


def with_json_fields(
    df: DataFrame, source: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse the JSON column ``source``, adding ``is_object`` and a string column per field."""
    decoded = col("_decoded")
    quoted_df = df.withColumn("_json", quote_numeric_values(col(source), field_names))
    return with_columns_no_pushdown(
        quoted_df, {"_decoded": decode_object(col("_json"), field_names)}
    ).select(
        *df.columns,
        is_valid_object(decoded).alias("is_object"),
        *(
            when(is_valid_object(decoded), decoded[name]).alias(name)
            for name in field_names
        ),
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse each payload into the eleven typed salary fields and add a rejection reason.

    ``reason`` is null for a valid delivery, ``not_json_object``, or ``bad_number`` with the first
    invalid field in ``bad_field``. A missing key yields null and is not an error.
    """
    return _cast_and_validate(
        with_json_fields(deliveries, "payload", SALARY_FIELDS), deliveries.columns
    )


def repair_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse like ``parse_deliveries``, but treat blank numbers as null and accept formats like ``$85,000``."""
    cleaned_cols = {
        field.name: clean_numeric_string(col(field.name), field.dataType)
        for field in _NUMERIC_FIELDS
    }
    decoded_df = with_json_fields(deliveries, "payload", SALARY_FIELDS)
    return _cast_and_validate(decoded_df.withColumns(cleaned_cols), deliveries.columns)


def split_deliveries(parsed_df: DataFrame) -> SplitResult:
    """Split the output of ``parse_deliveries`` into salary rows and rejected payloads."""
    return SplitResult(
        accepted=parsed_df.filter(col("reason").isNull()).drop(
            "payload", "reason", "bad_field"
        ),
        rejected=parsed_df.filter(col("reason").isNotNull()).drop(*SALARY_FIELDS),
    )


def extract_valid_salaries(deliveries: DataFrame) -> DataFrame:
    """Return typed salary rows for the valid deliveries that have all eleven fields."""
    return complete_salaries(split_deliveries(parse_deliveries(deliveries)).accepted)


def _cast_and_validate(
    decoded_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    typed_df = with_columns_no_pushdown(
        decoded_df,
        {f"_{field.name}": _parse_number(field) for field in _NUMERIC_FIELDS},
    )
    numeric_cols = {field.name: col(f"_{field.name}") for field in _NUMERIC_FIELDS}
    bad_field = first_matching_label(
        {
            name: col(name).isNotNull() & number.isNull()
            for name, number in numeric_cols.items()
        }
    )
    reason = first_matching_label(
        {"not_json_object": ~col("is_object"), "bad_number": bad_field.isNotNull()}
    )
    return typed_df.select(
        *passthrough_cols,
        *(numeric_cols.get(name, col(name)).alias(name) for name in SALARY_FIELDS),
        reason.alias("reason"),
        bad_field.alias("bad_field"),
    )


def _parse_number(field: StructField) -> Column:
    raw_value = col(field.name)
    if field.dataType != DOUBLE:
        return parse_integer(raw_value, field.dataType)
    # Exports use NaN for unknown amounts. It is stored as is and treated as missing downstream.
    return when(trim(raw_value) == "NaN", float("nan")).otherwise(
        parse_decimal(raw_value)
    )
