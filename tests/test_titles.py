"""Test job title matching against a brute-force pairwise comparison."""

import random

import pytest

from tests.support import make_request, make_salary_record, table
from wagemill.reports.titles import match_titles
from wagemill.schemas import REQUEST_SCHEMA, SALARY


def collect_title_matches(spark, requested_titles, job_counts):
    requests = [
        make_request(request_id, job_title=title)
        for request_id, title in enumerate(requested_titles)
    ]
    salaries = [
        make_salary_record(job_title=title)
        for title, count in job_counts.items()
        for _ in range(count)
    ]
    matches_df = match_titles(
        table(spark, requests, REQUEST_SCHEMA), table(spark, salaries, SALARY)
    )
    return {row.job_title: tuple(row[2:]) for row in matches_df.collect()}


def find_closest_title(title, job_counts):
    words = set(title.split())
    scored_candidates = [
        (
            -len(words & set(candidate.split())) / len(words | set(candidate.split())),
            -count,
            candidate,
        )
        for candidate, count in job_counts.items()
        if count >= 10
    ]
    neg_similarity, count, candidate = min(scored_candidates)
    return (
        (candidate, -neg_similarity, -count)
        if neg_similarity <= -0.5
        else (None, None, None)
    )


def test_finds_closest_match_for_short_and_long_titles(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(22)]
    titles = [" ".join(rng.choices(words, k=rng.randint(1, 20))) for _ in range(900)]
    requested_titles = titles[:600]
    job_counts = {title: rng.randint(9, 11) for title in titles[600:]}
    assert collect_title_matches(spark, requested_titles, job_counts) == {
        title: find_closest_title(title, job_counts) for title in requested_titles
    }


@pytest.mark.parametrize("jobs", [{}, {"--": 10}])
def test_titles_without_words_match_nothing(spark, jobs):
    assert collect_title_matches(spark, ["--", "", None], jobs) == dict.fromkeys(
        ["--", ""], (None, None, None)
    )
