"""Data quality checks for the stored salary table and prediction log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from wagemill.functions.labels import COMPANY_SIZES, EMPLOYMENT_CODES, EXPERIENCE_NAMES
from wagemill.operators.cleaning import is_missing
from wagemill.schemas import INT, SALARY_FIELDS, TEXT

_COUNTRY_FIELDS = ("employee_residence", "company_location")


def count_missing_values(
    df: DataFrame, table_name: str, fields: StructType
) -> DataFrame:
    """Count rows where each field is missing, is the only missing field, or is an empty string."""
    missing_count = sum(is_missing(field).cast(INT) for field in fields)
    field_metrics = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("field_name"),
            count("*").alias("total_rows"),
            count_if(col("gaps") > 0).alias("dropped_rows"),
            count_if(is_missing(field)).alias("missing_rows"),
            count_if(is_missing(field) & (col("gaps") == 1)).alias("sole_cause_rows"),
            count_if(_is_empty_string(field)).alias("empty_rows"),
        )
        for field in fields
    ]
    counts = df.withColumn("gaps", missing_count).agg(
        array(*field_metrics).alias("fields")
    )
    return counts.select(inline("fields"))


def find_domain_violations(
    salary_table: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Return values outside a field's allowed codes or range, with row count and first row ID.

    Country codes are aggregated before the lookup, so each is joined only once per field.
    """
    violation_conditions: dict[str, Column] = {
        "experience_level": ~col("experience_level").isin(*EXPERIENCE_NAMES),
        "employment_type": ~col("employment_type").isin(*EMPLOYMENT_CODES.values()),
        "company_size": ~col("company_size").isin(*COMPANY_SIZES),
        "remote_ratio": ~col("remote_ratio").between(0, 100),
        "salary_in_usd": col("salary_in_usd") <= 0,
    }
    valid_countries = country_codes.select(
        explode(lit(list(_COUNTRY_FIELDS))).alias("field_name"),
        col("alpha_2").alias("bad_value"),
    )
    return (
        salary_table.withColumns(
            {
                name: when(is_invalid, col(name).cast(TEXT))
                for name, is_invalid in violation_conditions.items()
            }
        )
        .unpivot(
            "row_id",
            [*violation_conditions, *_COUNTRY_FIELDS],
            "field_name",
            "bad_value",
        )
        .filter(col("bad_value").isNotNull())
        .groupBy("field_name", "bad_value")
        .agg(count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        .join(valid_countries, ["field_name", "bad_value"], "left_anti")
    )


def find_duplicates(salary_table: DataFrame) -> DataFrame:
    """Return one row per duplicated record. Nulls compare equal to nulls, and NaNs to NaNs."""
    return (
        salary_table.groupBy(*SALARY_FIELDS)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select("first_row_id", "last_row_id", "copies", *SALARY_FIELDS)
    )


def _is_empty_string(field: StructField) -> Column:
    return col(field.name) == "" if field.dataType == TEXT else lit(False)
