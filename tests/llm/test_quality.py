import re
from collections import Counter

import pyarrow.parquet as pq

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
    get_physical_plan,
)
from wagemill.llm import queries
from wagemill.llm.quality import QualityRules, apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def run_quality_rules(spark, rows, **thresholds):
    docs = create_corpus_df(spark, rows, "source string")
    return {
        r.doc_id: r
        for r in apply_quality_rules(docs, rules=QualityRules(**thresholds)).collect()
    }


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    expected = run_sql_definition(sample_dir, "document_quality")
    assert sum(expected["n_removed_lines"].to_pylist()) > 0
    assert_same_rows(result_df, expected)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_edge_case_rows_match_reference_metrics(spark):
    half_repeated = f"{generate_text(15, seed=1)} {generate_text(30, seed=2)} {generate_text(15, seed=1)}"
    texts = [
        "a a a a",
        "a b",
        "x\n\nx\n \n \nx\r\n<#>",
        "ho " * 40_000,
        "ok\n" * 30_000,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate([*texts, half_repeated], 100)]
    result_df = apply_quality_rules(
        create_corpus_df(spark, [(*row, None) for row in rows], "source string")
    )
    expected = Counter(
        (doc_id, text, *reference_text_metrics(text)) for doc_id, text in rows
    )
    assert to_multiset(result_df, "doc_id", "text", *METRIC_COLUMNS) == expected


def test_removes_boilerplate_and_rejects_documents_that_lose_too_much_text(
    spark, as_if_large
):
    footer = generate_text(70, seed=0)
    rows = [
        (n, f"Page {n} of 12\n{generate_text(80, n)}\n\n{footer}", "site")
        for n in range(1, 13)
    ]
    rows += [
        (20, f"  PAGE\t7 OF 9\r\n{generate_text(50, 20)}", "site"),
        (21, f"{generate_text(60, 21)}\n{footer}", "site"),
        (22, f"Page 1 of 1\n{generate_text(49, 22)}", "site"),
        (23, f"{generate_text(60, 23)}\n{footer}", "another site"),
        *((n, f"{generate_text(60, n)}\nno host", None) for n in range(30, 35)),
        *(
            (n, f"{generate_text(60, n)}\nat the limit", "small site")
            for n in range(40, 44)
        ),
    ]
    results = run_quality_rules(spark, rows + rows[:1])
    assert (results[1].text, results[1].removed_lines) == (
        generate_text(80, 1) + "\n",
        [0, 3],
    )
    assert results[1].n_removed_words == 74
    assert (results[20].text, results[30].text) == (
        generate_text(50, 20),
        generate_text(60, 30),
    )
    assert results[23].removed_lines == results[40].removed_lines == []
    assert [doc_id for doc_id in sorted(results) if not results[doc_id].kept] == [
        21,
        22,
    ]
    assert not any(row.base_failed for row in results.values())


def test_keeps_duplicate_documents_and_lines_below_host_frequency_threshold(spark):
    duplicate_rows = [(n, generate_text(60, seed=0), "site") for n in range(100, 300)]
    distinct_rows = [
        (n, generate_text(60, n) + "\nshared" * (n <= 6), "site") for n in range(1, 60)
    ]
    results = run_quality_rules(
        spark, duplicate_rows + distinct_rows, max_line_percent=10
    )
    assert all(row.kept and not row.removed_lines for row in results.values())


def test_removes_licence_lines_on_large_host_and_preserves_near_duplicates(
    spark, as_if_large
):
    # The pages and their licence lines are synthetic.
    licences = [
        "All rights reserved.",
        "Released under the Example License, Version 2.0.",
    ]
    clean_texts = {n: generate_text(60, n) for n in range(6000)}
    lines = [generate_text(12, seed) for seed in range(10_000, 10_008)]
    clean_texts[0] = "\n".join(lines)
    for n in range(1, 30):
        clean_texts[n] = clean_texts[0].replace(
            lines[n % 8], f"{lines[n % 8]} {generate_text(1, n)}"
        )
    clean_texts |= {
        n: f"{generate_text(300, n)}\n{clean_texts[40]}" for n in range(41, 47)
    }
    clean_texts |= {n: f"{clean_texts[n]}\nThank you" for n in range(50, 70)}
    clean_texts |= {n: f"{clean_texts[n]}\nOnly four have this" for n in range(70, 74)}
    footers = dict.fromkeys(range(100, 105), licences[0])
    footers |= dict.fromkeys([0, 1, *range(200, 225)], licences[1])
    rows = [
        (n, f"{text}\n{footers[n]}" if n in footers else text, "site")
        for n, text in clean_texts.items()
    ]

    results = run_quality_rules(spark, rows + rows[:120])
    texts_without_quote = {n: generate_text(300, n) for n in range(41, 47)}
    assert [
        n
        for n, text in (clean_texts | texts_without_quote).items()
        if results[n].text != text
    ] == []
    assert [results[n].n_removed_words for n in (0, 2, 40, 100)] == [7, 0, 0, 3]
    assert all(row.kept for row in results.values())


def test_query_matches_reference_sql_on_single_large_host(spark, sample_dir, tmp_path):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").drop_columns("source")
    single_host_docs = docs.append_column("source", [["site"] * len(docs)])
    pq.write_table(single_host_docs, tmp_path / "documents.parquet")
    result_df = queries.quality_verdicts(spark, str(tmp_path))
    assert_same_rows(result_df, run_sql_definition(str(tmp_path), "document_quality"))
