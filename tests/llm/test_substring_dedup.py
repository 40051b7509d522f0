import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    run_sql_definition,
    capture_executed_plans,
)
from wagemill.llm import queries, substring_dedup
from wagemill.llm.batches import PhraseHasher
from wagemill.llm.substring_dedup import remove_repeated_spans


def reference_substring_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    first_seen = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_seen.setdefault(ngram, doc_id)
    results = Counter()
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate_ngrams(words):
            if doc_id is not None and first_seen[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), retained_words] += 1
    return results


def collect_dedup_results(result_df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in result_df.collect()
    )


def generate_repetitive_rows(letters, count=120):
    """Generate texts from a small vocabulary so their graph has many branches and cycles."""
    rng = random.Random(letters)
    texts = (" ".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(count))
    return [
        *enumerate(texts),
        (500, "a " * 60),
        (501, "b a " * 30),
        (502, "a " * 25 + "b a " * 20),
    ]


def test_query_matches_sql_definition(spark, sample_dir):
    expected = run_sql_definition(sample_dir, "words_kept_by_substring_dedup")
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "letters, window", [("ab", 11), ("abcdefghijklmnopqrstuvwxyz", 2)]
)
def test_graphs_with_branches_and_cycles_match_brute_force(
    spark, as_if_large, letters, window
):
    rows = generate_repetitive_rows(letters)
    result_df = remove_repeated_spans(create_corpus_df(spark, rows), window)
    assert collect_dedup_results(result_df) == reference_substring_dedup(rows, window)

    words_by_doc = {doc_id: text.split() for doc_id, text in rows}
    for row in result_df.collect():
        for start, length, source_id, source_start in row.removed_spans:
            assert source_id < row.doc_id and length >= window
            assert (
                words_by_doc[row.doc_id][start:][:length]
                == words_by_doc[source_id][source_start:][:length]
            )


def test_edge_cases_match_brute_force(spark):
    assert collect_dedup_results(
        remove_repeated_spans(create_corpus_df(spark, EDGE_CASE_ROWS))
    ) == reference_substring_dedup(EDGE_CASE_ROWS, 50)


def test_removes_duplicate_passage_as_one_span_and_preserves_formatting(spark):
    passage = generate_text(400, seed=1)
    too_short = generate_text(49, seed=2)
    rows = [
        (1, f" intro {passage}\n{too_short}"),
        (2, f"Title\n\n{passage}\nLast\tline\n"),
        (3, f"other {too_short} words"),
        (4, f"{generate_text(60, seed=3)} " * 2),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_spans(create_corpus_df(spark, rows)).collect()
    }
    assert result[2].text == "Title\n\nLast\tline\n"
    assert [tuple(span) for span in result[2].removed_spans] == [(1, 400, 1, 1)]
    assert all(result[doc_id].text == text for doc_id, text in rows if doc_id != 2)


def test_hot_ngram_triggers_skew_join(spark, as_if_large, configure):
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        configure(f"spark.sql.adaptive.{setting}", "1k")
    rows = [
        (n, generate_text(120, n // 2) if n % 3 else "spam " * 120) for n in range(600)
    ]
    docs_df = create_corpus_df(spark, rows)
    results = []
    plans = capture_executed_plans(
        spark, lambda: results.append(remove_repeated_spans(docs_df))
    )
    assert any("skew=true" in plan for plan in plans)
    assert collect_dedup_results(results[0]) == reference_substring_dedup(rows, 50)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    class CollidingHasher(PhraseHasher):
        def __call__(self, starts, ends):
            return super().__call__(starts, ends) % 5

    monkeypatch.setattr(substring_dedup, "PhraseHasher", CollidingHasher)
    rows = [(seed, generate_text(70, seed)) for seed in range(20)] + [
        (99, generate_text(70, seed=0))
    ]
    result_df = remove_repeated_spans(create_corpus_df(spark, rows))
    assert to_multiset(result_df.filter("n_removed > 0"), "doc_id", "n_removed") == {
        (99, 70): 1
    }
