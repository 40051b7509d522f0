"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from wagemill.llm.bpe import BpeCodec
from wagemill.llm.documents import sanitize_text, with_struct_fields
from wagemill.llm.language_id import fit_language_model, identify_language
from wagemill.llm.packing import pack_documents
from wagemill.llm.quality import apply_quality_rules
from wagemill.llm.sampling import is_holdout
from wagemill.llm.sharding import shard_prefix, write_shards
from wagemill.llm.simhash import find_near_duplicate_groups
from wagemill.llm.substring_dedup import remove_repeated_spans
from wagemill.llm.token_counts import PieceAutomaton, count_tokens
from wagemill.llm.toxicity import fit_toxicity_model, score_toxicity
from wagemill.llm.vocabulary import get_tokenizer_path
from wagemill.session import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents; return word counts and a hash of the remaining text."""
    normalized_text = trim(regexp_replace(sanitize_text(), r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_holdout()))
    return identify_language(docs, model).select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    automaton = PieceAutomaton.from_file(get_tokenizer_path(TOKENIZER))
    return count_tokens(read_documents(spark, data_dir), automaton).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    codec = BpeCodec(get_tokenizer_path(TOKENIZER))
    pieces = pack_documents(read_documents(spark, data_dir), codec, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, boilerplate removal counts and quality flags."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and the decoded text."""
    codec = BpeCodec(get_tokenizer_path(TOKENIZER))
    encoded = with_struct_fields(
        read_documents(spark, data_dir), {"ids": codec.encode("text")}
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the holdout labels."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity_model(docs, labels.filter(~is_holdout()))
    return score_toxicity(docs, model).select(
        "doc_id", is_holdout().alias("held_out"), "score", "predicted"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write corpus shards to the shared scratch directory and return each document's shard."""
    sharded = write_shards(
        read_documents(spark, data_dir), new_scratch_path(spark, "shards")
    )
    return sharded.select(
        "doc_id",
        "shard_id",
        "shard_depth",
        shard_prefix("shard_id").alias("prefix"),
        "n_bytes",
    )
