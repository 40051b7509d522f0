"""The insults and obfuscated spellings in this file are synthetic test data."""

import random
from itertools import product

import numpy as np
import pytest

from tests.data_folders import get_data_dir
from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, read_rows
from tests.support import to_multiset
from wagemill.llm import deobfuscation, queries
from wagemill.llm.toxicity import fit_toxicity_model, score_toxicity

NON_TOXIC_WORDS = (
    "you are a good cook and i like this little street so tell all people hello".split()
)
TOXIC_WORDS = ["idiot", "stupid", "loser", "fool"]


def generate_non_toxic_text(seed, words=30):
    return " ".join(random.Random(seed).choices(NON_TOXIC_WORDS, k=words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_non_toxic_text(n), 0) for n in range(200)]
    rows += [
        (
            n,
            f"{generate_non_toxic_text(n)} {TOXIC_WORDS[n % 4]} {generate_non_toxic_text(-n)}",
            1,
        )
        for n in range(200, 320)
    ]
    invalid_rows = [
        (400, None, 0),
        (401, "fine", None),
        (None, "fine", 1),
        (402, "fine", 7),
    ]
    docs_df = create_corpus_df(spark, rows + rows[:5] + invalid_rows, "toxic int")
    return fit_toxicity_model(docs_df, docs_df)


@pytest.mark.parametrize(
    "written, meant",
    [
        ("1d10t", "idiot"),
        ("You $TUP!D l0$3r!!", "you stupid loser!!"),
        ("1itt1e f001", "little fool"),
        ("stuuuupid, looooser", "stupid, loser"),
        ("foooool and iddiot", "fool and idiot"),
        ("you i d i o t.", "you idiot."),
        ("a l o s e r", "a loser"),
        ("s.t.u.p.i.d f-0-0-l", "stupid fool"),
        ("so stu.pid", "so stupid"),
        ("you id iot and cook", "you idiot and cook"),
        ("you i  d  i  o  t", "you idiot"),
        ("l. o. s. e. r and s - t - u - p - i - d", "loser and stupid"),
        ("st up id, $tu..p1d", "stupid, stupid"),
        ("y o u  f o o l", "you  fool"),
    ],
)
def test_restores_obfuscated_text(model, written, meant):
    assert model.deobfuscator.restore_text(written) == meant


@pytest.mark.parametrize(
    "text", ["hello! good street", "in 2024 1 0 1 cost $15", "a | b", "é", ""]
)
def test_plain_text_is_unchanged(model, text):
    assert model.deobfuscator.restore_text(text) == text


@pytest.mark.parametrize(
    "text",
    [generate_non_toxic_text(5, words=2000), "good-cook.  little_street - so... 15"],
)
def test_whole_words_are_not_joined(model, text):
    assert model.deobfuscator.restore_text(text) == text


@pytest.mark.parametrize(
    "stretch", ["1d10t", "f00|!", "g o 0 d", "he111o", "a$$.x", "1d. i  o t"]
)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    decoder, costs = model.deobfuscator, {}
    for path in product(*deobfuscation._build_lattice(stretch)):
        text = "".join(candidate for candidate, _ in path)
        trigrams = deobfuscation._encode_trigrams(
            decoder._symbols[[ord(c) for c in "  " + text]]
        )
        cost = decoder._costs[trigrams[trigrams > 0]].sum() + sum(
            cost for _, cost in path
        )
        costs[text[:-1]] = min(cost, costs.get(text[:-1], cost))
    assert costs[decoder._viterbi(stretch)] == pytest.approx(min(costs.values()))


def test_detects_obfuscated_insults_at_any_position(spark, model):
    toxic_texts = [
        "what an 1d10t",
        "s t u p i d",
        generate_non_toxic_text(1, words=100_000) + " l00000ser",
    ]
    docs_df = create_corpus_df(
        spark,
        enumerate(
            [
                *toxic_texts,
                generate_non_toxic_text(2),
                generate_non_toxic_text(3, words=100_000),
            ]
        ),
    )
    predictions = dict(
        score_toxicity(docs_df, model).select("doc_id", "predicted").collect()
    )
    assert predictions == {0: 1, 1: 1, 2: 1, 3: 0, 4: 0}


def test_detects_insults_split_by_separators(spark, model):
    docs_df = create_corpus_df(
        spark, enumerate(["you st.upid cook", "id iot", "l  o  s  e  r"])
    )
    assert to_multiset(score_toxicity(docs_df, model), "predicted") == {1: 3}


def test_scoring_handles_edge_cases(spark, model):
    scored_df = score_toxicity(
        create_corpus_df(spark, [*EDGE_CASE_ROWS, (50, "a 1 " * 5000)]), model
    )
    rows = scored_df.withColumn(
        "restored", model.deobfuscator.restore("text")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert {(row.restored, row.predicted) for row in rows if not row.text} == {("", 0)}


@pytest.mark.parametrize("label", [None, 0])
def test_score_is_zero_without_positive_training_examples(spark, label):
    docs_df = create_corpus_df(spark, [(1, "you idiot", label)], "toxic int")
    assert to_multiset(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, docs_df)), "score"
    ) == {0.0: 1}


def test_held_out_precision_and_recall(spark):
    large_dir = get_data_dir("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    rows = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id]) for row in rows if row.doc_id in labels
    ]
    predicted, actual = np.array(predictions_and_labels).T
    assert actual[predicted == 1].mean() > 0.9
    assert predicted[actual == 1].mean() > 0.85
