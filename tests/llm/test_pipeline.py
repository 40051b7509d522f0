from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_rows,
)
from wagemill.llm.storage import store

EXTRA_COLUMNS = "lang string, source string, n_chars long"


def create_documents_df(spark, rows):
    return create_corpus_df(
        spark, [(n, text, "en", "site", len(text)) for n, text in rows], EXTRA_COLUMNS
    )


def iter_stage_results(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, ""), name)
        yield docs


def test_each_stage_transforms_previous_stage_output(spark, tokenizer):
    clean_texts = {n: generate_text(400, seed=n) for n in range(10)}
    passage = " ".join(clean_texts[1].split()[100:160])
    rows = [(n, f"{text}\nAll rights reserved") for n, text in clean_texts.items()]
    rows += [
        (20, "1 2 3 4 5"),
        (21, generate_text(20, seed=21)),
        (22, clean_texts[0].upper()),
        (23, f"{generate_text(300, seed=23)}\n{passage}"),
        (24, passage),
    ]
    *cleaned_dfs, pieces_df = iter_stage_results(
        spark, create_documents_df(spark, rows)
    )

    remaining_ids = [
        {row.doc_id for row in docs.collect()} - set(clean_texts)
        for docs in cleaned_dfs
    ]
    assert remaining_ids == [{21, 22, 23, 24}, {22, 23, 24}, {23, 24}, {23}]
    assert all(
        docs.dtypes == create_documents_df(spark, []).dtypes for docs in cleaned_dfs
    )
    expected = clean_texts | {23: generate_text(300, seed=23) + "\n"}
    assert {row.doc_id: row.text for row in cleaned_dfs[-1].collect()} == expected
    assert cleaned_dfs[-1].filter(length("text") != col("n_chars")).isEmpty()
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        n: len(tokenizer.encode(text).ids) + 1 for n, text in expected.items()
    }


def test_language_filter_keeps_long_mostly_english_document(spark, sample_dir):
    rows = [(row["doc_id"], row["text"], row["lang"]) for row in read_rows(sample_dir)]
    english = "\n".join(text for _, text, lang in rows if lang == "en")
    non_english = "\n".join(text[:200] for _, text, lang in rows if lang != "en")
    # Synthetic book-length document with less than 3% non-English text.
    long_text = "\n".join([english, english, non_english, english, english])
    assert len(long_text) > 3_000_000 and len(non_english) < 0.03 * len(long_text)
    docs = create_corpus_df(
        spark, [*rows, (-1, long_text, None), (-2, long_text, "en")], "lang string"
    )
    filtered_rows = (
        corpus_pipeline.filter_by_language(spark, docs, "")
        .filter("doc_id < 0")
        .collect()
    )
    assert {row.doc_id: row.text == long_text for row in filtered_rows} == {
        -1: True,
        -2: True,
    }


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark):
    rows = [
        (*row, "en" if index % 2 else None, None, None)
        for index, row in enumerate(EDGE_CASE_ROWS)
    ]
    passthrough_cols = dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "row"], lit("mine"))
    docs = create_corpus_df(spark, rows, EXTRA_COLUMNS).withColumns(passthrough_cols)
    *cleaned_dfs, pieces_df = iter_stage_results(spark, docs)
    assert all(stage_df.dtypes == docs.dtypes for stage_df in cleaned_dfs)
    assert {row[5:] for row in cleaned_dfs[-1].collect()} == {
        ("mine",) * len(passthrough_cols)
    }
    first_pieces = pieces_df.filter("start = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == Counter([7, 9, 9, -(2**63)])


@pytest.mark.parametrize("count", [0, 3])
def test_run_pipeline_reads_documents_from_data_dir(spark, tmp_path, count):
    docs = create_documents_df(
        spark, [(n, generate_text(100, seed=n)) for n in range(count)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert sorted(row.doc_id for row in pieces_df.collect()) == list(range(count))
