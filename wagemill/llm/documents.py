"""Column expressions and joins shared by the document operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

from wagemill.llm.storage import hint_shuffle_join
from wagemill.operators.columns import alias_columns, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def extract_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key(*extra_cols: Column) -> Column:
    """Build the join key for per-document results from the document id and a content hash.

    The hash distinguishes rows with duplicate or null ids. Keys sort by id, with nulls last.
    """
    return F.struct(
        isnull("doc_id").alias("has_no_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text", *extra_cols).alias("content"),
    )


def join_document_results(
    docs: DataFrame, results_df: DataFrame, join_key: Column
) -> DataFrame:
    """Left join ``results_df``, which must be unique on its ``document`` key, to ``docs``."""
    result_cols = [name for name in results_df.columns if name != "document"]
    key_col = unique_column_name(docs, "document_key")
    keyed_df = docs.drop(*result_cols).withColumn(key_col, join_key).alias("docs")
    join_condition = col(key_col) == col("findings.document")
    joined_df = keyed_df.join(
        hint_shuffle_join(results_df).alias("findings"), join_condition, "left"
    )
    return joined_df.select("docs.*", *result_cols).drop(key_col)


def with_struct_fields(
    df: DataFrame, fields: Column | Mapping[str, Column]
) -> DataFrame:
    """Add the fields of a struct as columns. Downstream filters do not re-evaluate the struct."""
    struct = fields if isinstance(fields, Column) else F.struct(*alias_columns(fields))
    expanded = inline(array(struct))
    field_names = df.select(expanded).columns
    rename_map = {unique_column_name(df, f"new_{name}"): name for name in field_names}
    return (
        df.select("*", expanded.alias(*rename_map))
        .drop(*field_names)
        .withColumnsRenamed(rename_map)
    )
