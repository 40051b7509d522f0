"""Conform a DataFrame to a target schema by column name."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.types import FractionalType, StructField, StructType

from wagemill.errors import JobError
from wagemill.functions.labels import first_matching_label
from wagemill.functions.numbers import FractionPolicy, convert, finite_or_null
from wagemill.operators.columns import alias_columns, column_named


class SplitResult(NamedTuple):
    """Accepted and rejected rows. Each input row appears in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def conform_to_schema(
    df: DataFrame, target: StructType, *metadata_cols: Column, finite_only: bool = False
) -> SplitResult:
    """Cast ``df`` to the ``target`` schema, matching columns by case-insensitive name.

    Missing columns become null, extra columns are dropped, and casts to integer types round to
    the nearest value. A row with a value that cannot be cast is rejected as
    ``(bad_field, record)``: the first invalid column and the full source row as JSON, preceded by
    any ``metadata_cols``. With ``finite_only``, NaN and infinity are also invalid.
    """
    casts, bad_field = _build_casts(df.schema, target, finite_only)
    return SplitResult(
        accepted=df.filter(bad_field.isNull()).select(*alias_columns(casts)),
        rejected=df.filter(bad_field.isNotNull()).select(
            *metadata_cols,
            bad_field.alias("bad_field"),
            to_json(struct("*")).alias("record"),
        ),
    )


def first_invalid_field(source_schema: StructType, target: StructType) -> Column:
    """Return the ``bad_field`` that ``conform_to_schema`` would report, or null for valid rows."""
    _, bad_field = _build_casts(source_schema, target, finite_only=False)
    return bad_field


def _build_casts(
    source_schema: StructType, target: StructType, finite_only: bool
) -> tuple[dict[str, Column], Column]:
    """Build a cast for each ``target`` column and an expression naming the first that fails."""
    casts, cast_failures = {}, {}
    for field in target:
        source_field = _find_column(source_schema, field.name)
        if source_field is None:
            casts[field.name] = lit(None).cast(field.dataType)
            continue
        source_col = column_named(source_field.name)
        casts[field.name] = convert(
            source_col, source_field.dataType, field.dataType, FractionPolicy.NEAREST
        )
        must_be_finite = finite_only and isinstance(field.dataType, FractionalType)
        if must_be_finite:
            casts[field.name] = finite_or_null(casts[field.name])
        if must_be_finite or source_field.dataType != field.dataType:
            cast_failures[field.name] = (
                source_col.isNotNull() & casts[field.name].isNull()
            )
    return casts, first_matching_label(cast_failures)


def _find_column(source_schema: StructType, name: str) -> StructField | None:
    matches = [field for field in source_schema if field.name.lower() == name.lower()]
    if len(matches) > 1:
        raise JobError(
            f"{[field.name for field in matches]} all match the column {name}"
        )
    return matches[0] if matches else None
