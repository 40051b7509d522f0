"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Texts are processed without
truncation, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from wagemill.llm.bpe import BpeCodec
from wagemill.llm.language_id import fit_language_model, filter_by_language_score
from wagemill.llm.packing import pack_documents
from wagemill.llm.quality import apply_quality_rules
from wagemill.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER, read_documents
from wagemill.llm.sampling import is_holdout
from wagemill.llm.simhash import drop_near_duplicates
from wagemill.llm.storage import Workspace
from wagemill.llm.substring_dedup import remove_repeated_spans
from wagemill.llm.vocabulary import get_tokenizer_path
from wagemill.operators.columns import column_named


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the languages in ``lang``.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a row from
    training, but with no usable training rows the model has no languages and every row is dropped.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_holdout()))
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are short, repetitive or lose too much text.

    Null and empty texts count as short, rows with a null ``source`` are treated as one host, and
    duplicate rows get the same result.
    """
    return _apply_text_operator(
        docs, lambda df: apply_quality_rules(df, "row.source").filter("kept")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates.

    Duplicate rows collapse to one row, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document.

    Documents that lose all their words are dropped. Null texts and rows with a null id are
    unchanged, and rows with the same id are not deduplicated against each other.
    """
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return _apply_text_operator(
        docs, lambda df: remove_repeated_spans(df).filter(~all_words_removed)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with their token ids.

    Every row is packed, including duplicates. A null or empty text produces only the
    end-of-document token.
    """
    pieces_df = pack_documents(
        docs, BpeCodec(get_tokenizer_path(TOKENIZER)), END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Workspace(spark, "corpus_pipeline") as workspace:
        for name, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
        return packing_stage(spark, docs, sf_dir)


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return only the input columns, updating ``text`` and ``n_chars``."""
    passthrough_struct = struct(
        *(column_named(name) for name in docs.columns if name != "text")
    )
    result_df = operator(docs.select("doc_id", "text", passthrough_struct.alias("row")))
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    row = col("row")
    return result_df.select(
        *(updated_cols.get(name, row[name]).alias(name) for name in docs.columns)
    )
