"""Test reports against reference implementations with null keys, duplicates and empty strings."""

import random
from collections import Counter
from itertools import product
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tests.support import (
    assert_same_rows,
    to_multiset,
    make_request,
    make_salary_record,
    table,
)
from wagemill.operators.ordering import SLICE_ROWS_KEY
from wagemill.reports.pay import cube
from wagemill.reports.predictions import compute_peer_medians
from wagemill.schemas import REQUEST_SCHEMA, SALARY

PEER_FIELDS = ("experience_level", "job_title", "company_location")


def test_cube_matches_spark_cube_with_null_keys_and_duplicates(spark):
    rng = random.Random(3)
    records = [
        make_salary_record(
            work_year=rng.choice([2022, 2023, None]),
            experience_level=rng.choice(["SE", "se", "", None]),
            company_size=rng.choice(["M", "", None]),
            company_location=rng.choice(["US", "DE", None]),
            job_title=rng.choice(["Common"] * 3 + ["common", "", None, f"Rare {i}"]),
            salary_in_usd=rng.choice([rng.randrange(200_000), -1, None]),
            remote_ratio=rng.choice([0, 50, None]),
        )
        for i in range(300)
    ]
    salaries_df = table(spark, records + records[:100], SALARY)
    job_count = count("*")
    grouped = salaries_df.cube(
        "work_year", "experience_level", "company_size", "company_location"
    )
    expected_df = grouped.agg(
        (F.sum("salary_in_usd") / job_count).alias("average_salary"),
        (F.sum("remote_ratio") / job_count).alias("remote_ratio_mean"),
        job_count.alias("total_jobs"),
        count_distinct("job_title").alias("distinct_titles"),
    )
    assert_same_rows(cube(salaries_df), expected_df.toArrow())


def test_cube_has_no_grand_total_for_empty_input(spark):
    assert cube(table(spark, [], SALARY)).collect() == []


def find_closest_peers(features, records):
    for basis, num_keys in [("location", 3), ("title", 2), ("level", 1), ("all", 0)]:
        peer_salaries = [
            record["salary_in_usd"]
            for record in records
            if all(
                record[name] == features[name] is not None
                for name in PEER_FIELDS[:num_keys]
            )
        ]
        if len(peer_salaries) >= 10 or basis == "all":
            return basis, len(peer_salaries), median(peer_salaries)


@pytest.mark.parametrize("slice_rows", ["3", "1000000"])
def test_peer_medians_handle_null_keys_duplicates_and_ties_across_groups(
    spark, configure, slice_rows
):
    configure(SLICE_ROWS_KEY, slice_rows)
    rng = random.Random(4)
    levels = ["SENIOR", "", None]
    titles = ["Common", "Rare", "", None]
    locations = ["US", "", None]
    records = [
        make_salary_record(
            experience_level=rng.choice(levels),
            job_title=rng.choices(titles, [20, 1, 10, 10])[0],
            company_location=rng.choice(locations),
            salary_in_usd=rng.choice([-1, 50, 50, 51, rng.randrange(100)]),
        )
        for _ in range(300)
    ]
    records += records[:100]
    feature_combinations = [
        dict(zip(PEER_FIELDS, values, strict=True))
        for values in product([*levels, "INTERN"], titles, [*locations, "DE"])
    ]
    cases = 2 * list(enumerate(feature_combinations))
    requests_df = table(
        spark,
        [make_request(request_id, **features) for request_id, features in cases],
        REQUEST_SCHEMA,
    )
    expected = Counter(
        (request_id, *find_closest_peers(features, records))
        for request_id, features in cases
    )
    assert {basis for _, basis, *_ in expected} == {"location", "title", "level", "all"}
    assert (
        to_multiset(compute_peer_medians(requests_df, table(spark, records, SALARY)))
        == expected
    )


def test_request_has_no_peers_when_salary_table_is_empty(spark):
    result_df = compute_peer_medians(
        table(spark, [make_request(1)], REQUEST_SCHEMA), table(spark, [], SALARY)
    )
    assert to_multiset(result_df) == {(1, "all", 0, None): 1}
