"""Projection helpers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def column_named(name: str) -> Column:
    """Reference a top-level column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but blocks predicate pushdown so expensive expressions run only once.

    Spark pushes a downstream filter below a projection by inlining the projected expression
    wherever the filter uses it, so filtering on eleven parsed fields would parse each message
    eleven more times. Filters on a generator's output stay above it; this one yields a single row.
    """
    passthrough_columns = [
        column_named(name) for name in df.columns if name not in columns
    ]
    return df.select(
        *passthrough_columns, inline(array(struct(*alias_columns(columns))))
    )
