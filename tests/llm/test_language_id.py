import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, generate_words, read_rows
from tests.support import to_multiset
from wagemill.llm import queries
from wagemill.llm.language_id import (
    NgramHasher,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from wagemill.llm.sampling import balanced_sample

ALPHABETS = {"front": "abcdefghi", "back": "ghipqrstu", "greek": "αβγδεζηθι"}


def generate_language_text(language, seed, words=40):
    return " ".join(generate_words(words, seed, ALPHABETS[language]))


EXAMPLES = [
    (n, generate_language_text(language, n), language)
    for n, language in enumerate(list(ALPHABETS) * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (100, None, "front"),
        (101, "12 34", "digits"),
        (102, "abc", None),
        (None, "a", "x"),
    ]
    return fit_language_model(
        create_corpus_df(spark, EXAMPLES * 2 + invalid_rows, "lang string")
    )


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir)}
    rows = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_kernel_counts_shared_ngrams():
    texts = ["Banana", "bandana", "ß", ""]
    ngram_sets = [
        {encoded[i : i + n] for n in range(1, 5) for i in range(len(encoded) - n + 1)}
        for encoded in (text.lower().encode() for text in texts)
    ]
    (presence,) = NgramHasher(bits=20).presence(pa.array(texts))
    kernel = presence.astype(int) @ presence.T
    assert kernel.tolist() == [
        [len(left & right) for right in ngram_sets] for left in ngram_sets
    ]


def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(model):
    def extract_normalized_features(texts):
        presence = np.vstack(list(model.spectrum.presence(pa.array(texts))))
        return presence / np.linalg.norm(presence, axis=1, keepdims=True)

    test_texts = [generate_language_text(language, 1000) for language in ALPHABETS]
    train_features = extract_normalized_features([text for _, text, _ in EXAMPLES])
    targets = [
        [label == language for language in model.languages] for _, _, label in EXAMPLES
    ]
    dual_coef = np.linalg.solve(
        train_features @ train_features.T + 0.1 * np.eye(len(train_features)), targets
    )
    scores = model.spectrum.project(pa.array(test_texts), model.weights)
    assert model.languages == ("back", "front", "greek")
    assert scores == pytest.approx(
        extract_normalized_features(test_texts) @ train_features.T @ dual_coef, abs=1e-6
    )


def test_prediction_uses_full_text(spark, model):
    mixed_text = (
        generate_language_text("front", 1, words=3)
        + " 7" * 100_000
        + generate_language_text("greek", 2, words=300)
    )
    assert (
        identify_language(create_corpus_df(spark, [(1, mixed_text)]), model)
        .first()
        .lang_pred
        == "greek"
    )


def test_handles_edge_case_rows(spark, model):
    rows = identify_language(create_corpus_df(spark, EDGE_CASE_ROWS), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in model.languages) == has_letter == (0 < row.score <= 1)
        assert has_letter or (row.lang_pred, row.score) == ("und", 0)


def test_filter_drops_rows_with_undetermined_language(spark, model):
    rows = [
        (1, generate_language_text("back", 77), "x"),
        (2, "?!", "y"),
        (3, None, None),
    ]
    assert to_multiset(
        filter_by_language_score(
            create_corpus_df(spark, rows, "language string"), model
        )
    ) == {rows[0]: 1}


def test_predicts_undetermined_without_training_labels(spark):
    docs = create_corpus_df(spark, [(1, "some words", None)], "lang string")
    assert identify_language(docs, fit_language_model(docs)).first().lang_pred == "und"


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    rows = [(n, f"text {n}", "rare" if n < 3 else "common") for n in range(2000)]
    docs = create_corpus_df(spark, rows + rows[:1] * 500, "label string")
    assert to_multiset(balanced_sample(docs, docs, 50), "label") == {
        "rare": 3,
        "common": 47,
    }
