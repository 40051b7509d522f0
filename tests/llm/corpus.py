"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagemill.session import create_small_dataframe


def generate_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.sample(alphabet, rng.randint(3, 7))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    """Generate a text of ``count`` random words. Texts with different seeds share no phrases."""
    return " ".join(generate_words(count, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Nulls, texts without words, unusual characters, a very long text, and duplicate ids and rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (
        5,
        "  Größe\u00a0naïve İstanbul ΣΟΦΟΣ 漢字 😀 e\u0301 \x00\x1c\u2028 it's  <|endoftext|>\n\n",
    ),
    (6, "12345 !!! ..."),
    (7, generate_text(60_000, seed=7)),
    (8, "z" * 50_000),
    (9, generate_text(80, seed=9)),
    (9, generate_text(80, seed=9)),
    (9, generate_text(70, seed=10)),
    (None, generate_text(80, seed=9)),
    (None, None),
    (-(2**63), generate_text(55, seed=11)),
    (2**63 - 1, generate_text(55, seed=11)),
]

# Output and intermediate column names (some in a different case), plus names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    document _document Document_Key docs findings address slot bucket words Lines phrases label rank
    count start length ids offset sequence_id Score lang_pred language predicted fingerprint N_Words
    new_n_words new_text n_removed removed_spans removed_lines n_removed_words kept n_tokens n_bytes
    shard_id shard_depth host line _salt _pieces _key_hash a.b c`d
""".split()


def create_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    schema = StructType.fromDDL(
        ", ".join(filter(None, ["doc_id long, text string", extra_columns]))
    )
    return create_small_dataframe(spark, list(rows), schema).repartition(3)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
