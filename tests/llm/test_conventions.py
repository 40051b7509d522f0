"""Contract tests for all operators: empty input, pass-through columns and temporary files."""

import os

import pytest
from pyspark.sql.functions import lit, struct, to_json, unhex

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, create_corpus_df, generate_text
from tests.support import to_multiset
from wagemill.llm.fingerprints import with_fingerprints
from wagemill.llm.language_id import fit_language_model, identify_language
from wagemill.llm.packing import pack_documents
from wagemill.llm.quality import apply_quality_rules
from wagemill.llm.sharding import write_shards
from wagemill.llm.simhash import drop_near_duplicates
from wagemill.llm.storage import Workspace
from wagemill.llm.substring_dedup import remove_repeated_spans
from wagemill.llm.token_counts import PieceAutomaton, count_tokens
from wagemill.llm.toxicity import fit_toxicity_model, score_toxicity
from wagemill.operators.columns import column_named
from wagemill.session import new_scratch_path

EXTRA_COLUMNS = "lang string, source string, toxic int"
OPERATORS = {
    "substring_dedup": lambda docs, _: remove_repeated_spans(docs),
    "language_id": lambda docs, _: identify_language(docs, fit_language_model(docs)),
    "simhash": lambda docs, _: drop_near_duplicates(docs),
    "token_counts": lambda docs, _: count_tokens(docs, PieceAutomaton([b"a"], [b"b"])),
    "packing": lambda docs, codec: pack_documents(docs.coalesce(1), codec, 1),
    "quality": lambda docs, _: apply_quality_rules(docs),
    "bpe": lambda docs, codec: docs.withColumn("ids", codec.encode("text")),
    "toxicity": lambda docs, _: score_toxicity(docs, fit_toxicity_model(docs, docs)),
    "fingerprints": lambda docs, _: with_fingerprints(docs),
    "sharding": lambda docs, _: write_shards(
        docs, new_scratch_path(docs.sparkSession, "shards")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, codec, name):
    assert (
        OPERATORS[name](create_corpus_df(spark, [], EXTRA_COLUMNS), codec).collect()
        == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(
    spark, codec, as_if_large, name
):
    rows = [
        (n, generate_text(60, n % 6) + "\nfooter", "en", "site", n % 2)
        for n in range(8)
    ]
    docs = create_corpus_df(spark, rows + [(None,) * 5], EXTRA_COLUMNS)
    baseline_df = OPERATORS[name](docs, codec)
    conflicting_df = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))), codec
    )

    row_json = to_json(struct(*baseline_df.columns))
    assert to_multiset(conflicting_df.select(row_json)) == to_multiset(
        baseline_df.select(row_json)
    )
    if "text" in baseline_df.columns:
        passthrough_cols = [
            column
            for column in CONFLICTING_COLUMN_NAMES
            if column.lower() not in baseline_df.columns
        ]
        assert sorted(conflicting_df.columns) == sorted(
            baseline_df.columns + passthrough_cols
        )
        assert set(
            to_multiset(conflicting_df.select(*map(column_named, passthrough_cols)))
        ) == {("mine",) * len(passthrough_cols)}


def test_invalid_utf8_bytes_are_replaced(spark, codec):
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(codec.decode(codec.encode("text"))).first()[0] == "a\ufffdb"
    )


def test_workspace_removes_files_and_restores_config_on_error(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with pytest.raises(ZeroDivisionError), Workspace(spark, "test") as workspace:
        (file_uri,) = workspace.store(
            spark.range(1).coalesce(1), "numbers"
        ).inputFiles()
        assert os.path.exists(file_uri.removeprefix("file:"))
        raise ZeroDivisionError
    assert not os.path.exists(file_uri.removeprefix("file:"))
    assert spark.conf.get(conf_key) == "false"
