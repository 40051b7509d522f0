"""Column renaming, type casting and completeness checks for extracted tables."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from wagemill.errors import EmptyInputError, JobError
from wagemill.functions.numbers import FractionPolicy, convert
from wagemill.schemas import METADATA_COLUMNS, SALARY_FIELDS, select_fields


def is_missing(field: StructField) -> Column:
    """Check whether a field is null or NaN. Empty strings do not count as missing."""
    column = col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return column.isNull() | isnan(column)
    return column.isNull()


def is_complete(fields: StructType) -> Column:
    """Check that no field is missing. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, (~is_missing(field) for field in fields))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any ``subset`` column (all columns by default)."""
    return df.filter(is_complete(select_fields(df.schema, *(subset or df.columns))))


def complete_salaries(salaries: DataFrame) -> DataFrame:
    """Return the rows with all eleven salary fields present, as used by reports and models."""
    return drop_incomplete(salaries, SALARY_FIELDS)


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop metadata columns and rename the rest by position, ignoring their source names."""
    data_df = df.drop(*METADATA_COLUMNS)
    if len(data_df.columns) != len(names):
        raise JobError(f"expected the columns {list(names)}, found {data_df.columns}")
    return data_df.toDF(*names)


def lenient_casts(source: StructType, target: StructType) -> dict[str, Column]:
    """Build casts to ``target`` types that truncate fractions and turn invalid numbers to null."""
    return {
        field.name: convert(
            col(field.name),
            source[field.name].dataType,
            field.dataType,
            FractionPolicy.CUT_OFF,
        )
        for field in target
    }


def cast_to_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Select the columns of ``target`` in schema order, leniently cast to its types."""
    return df.withColumns(lenient_casts(df.schema, target)).select(*target.names)


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise if it is empty. Call this before overwriting valid output."""
    if df.isEmpty():
        raise EmptyInputError(f"there are no {description}")
    return df
