"""Tests for the general-purpose operators, validated against brute-force reference results."""

import json
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from tests.support import to_multiset, get_physical_plan, make_salary_record, table
from wagemill.errors import JobError, TooManyRowsError
from wagemill.operators.cleaning import rename_by_position
from wagemill.operators.conform import conform_to_schema
from wagemill.operators.lookup import BROADCAST_BYTES_KEY, Lookup
from wagemill.operators.ordering import SLICE_ROWS_KEY, with_running_total
from wagemill.operators.percentiles import (
    exact_percentiles,
    percentile,
    summarize_histogram,
)
from wagemill.operators.summary import summarize_pay
from wagemill.plans.snapshots import clean_salaries
from wagemill.schemas import DOUBLE, INT, LONG, SALARY, SALARY_FIELDS, TEXT, schema
from wagemill.session import collect_bounded, create_small_dataframe


@pytest.mark.parametrize("slice_rows", ["5", "1000000"])
def test_running_totals_are_independent_of_slice_size(spark, configure, slice_rows):
    configure(SLICE_ROWS_KEY, slice_rows)
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 5 + [None, "", str(position)]),
            position,
            rng.randint(-2, 5),
        )
        for position in range(600)
    ]
    rows.insert(0, ("hot", None, 7))
    totals, expected = Counter(), []
    for key, position, weight in rows:
        totals[key] += weight
        expected.append((key, position, weight, totals[key]))

    rng.shuffle(rows)
    input_df = create_small_dataframe(
        spark, rows, schema(key=TEXT, place=LONG, weight=LONG)
    )
    actual = to_multiset(with_running_total(input_df, ["key"], ["place"], "weight"))
    assert actual == Counter((*row, totals[row[0]]) for row in expected)


def test_hot_key_with_many_slices_is_evenly_partitioned(spark, as_if_large):
    input_df = spark.range(120_000).select(
        lit("hot").alias("key"), "id", lit(1).alias("weight")
    )
    totals_df = with_running_total(input_df, ["key"], ["id"], "weight")
    is_correct = (col("running_total") == col("id") + 1) & (
        col("group_total") == 120_000
    )
    partition_counts_df = totals_df.groupBy(spark_partition_id()).agg(
        count_if(is_correct).alias("rows")
    )
    partition_sizes = list(to_multiset(partition_counts_df, "rows").elements())
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 20_000


def test_exact_percentiles_match_numpy(spark, as_if_large):
    rng = random.Random(2)
    groups = {
        "narrow": [1 + rng.random() * 1e-9 for _ in range(400)],
        "copies": [5.0] * 300 + [-1.0, 9.0],
        "pair": [1.0, 2.0],
        None: [-7.5],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": 0.0, "p10": 0.1, "median": 0.5, "p99": 0.99, "high": 1.0}
    input_df = create_small_dataframe(spark, rows, schema(key=TEXT, value=DOUBLE))
    results = exact_percentiles(input_df, ["key"], "value", quantiles).collect()
    assert {row.key for row in results} == set(groups)
    for key, size, *values in results:
        assert size == len(groups[key])
        expected = np.quantile(groups[key], list(quantiles.values()))
        assert values == pytest.approx(expected, rel=1e-14)


def test_histogram_value_split_across_rows_is_ranked_in_parallel(spark, as_if_large):
    values = [5] * 1800 + list(range(200))
    rows = [("hot", value, part, 1 + part % 3) for part, value in enumerate(values)]
    histogram_df = create_small_dataframe(
        spark, rows, schema(key=TEXT, value=LONG, part=LONG, count=LONG)
    )
    quantiles = [0.001, 0.5, 0.95]
    agg_exprs = [percentile("value", quantile) for quantile in quantiles]
    summary_df = summarize_histogram(
        histogram_df, ["key"], "value", *agg_exprs, split_by=["part"]
    )
    expected = np.quantile(np.repeat(values, [count for *_, count in rows]), quantiles)
    assert list(summary_df.first()[1:]) == pytest.approx(expected, rel=1e-14)
    assert re.search(
        r"hashpartitioning\(key#\d+, _slice#\d+, 16\)", get_physical_plan(summary_df)
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    configure(BROADCAST_BYTES_KEY, "1000")
    for text, should_fit in [("short", True), ("long" * 300, False)]:
        assert (
            Lookup.of(
                create_small_dataframe(spark, [(text,)], schema(key=TEXT))
            ).fits_in_memory
            is should_fit
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, as_if_large, how
):
    join_key = when(col("id") % 4 > 0, -1).when(col("id") % 40 > 0, col("id"))
    input_df = spark.range(0, 4000, 1, 16).withColumn("key", join_key)
    lookup_df = spark.range(-1, 2000).selectExpr("id AS key", "id * 2 AS figure")
    joined_df = Lookup.of(lookup_df).attach_to(input_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(input_df.join(lookup_df, "key", how))
    hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter("key = -1")
    assert len(to_multiset(hot_key_df, "task")) > 2


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_uses_sort_merge_join_despite_small_size_estimate(
    spark, configure, how
):
    configure(BROADCAST_BYTES_KEY, "1000")
    input_df = spark.range(300)
    lookup_df = spark.range(200).selectExpr("id", "id * 2 AS figure")
    joined_df = Lookup.of(lookup_df).attach_to(input_df, ["id"], how)
    assert to_multiset(joined_df) == to_multiset(input_df.join(lookup_df, "id", how))
    assert "SortMergeJoin" in get_physical_plan(joined_df).partition("Initial Plan")[0]


def test_large_lookup_is_not_broadcast_in_stream_static_join(
    spark, configure, tmp_path
):
    configure(BROADCAST_BYTES_KEY, "1000")
    input_df = spark.range(300)
    lookup_df = spark.range(200).selectExpr("id", "id * 2 AS figure")
    input_df.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/in")
    writer = (
        Lookup.of(lookup_df)
        .attach_to(stream_df, ["id"])
        .writeStream.trigger(availableNow=True)
    )
    query = writer.start(f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress")
    query.awaitTermination()
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(
        input_df.join(lookup_df, "id", "left")
    )
    assert "SortMergeJoin" in query._jsq.explainInternal(False)


def test_conform_to_schema_matches_columns_by_name_and_rejects_invalid_rows(spark):
    input_schema = schema(**{"RATIO": DOUBLE, "a.note": TEXT, "Title": TEXT})
    input_df = create_small_dataframe(
        spark, [(2.5, "x", "kept"), (None, "y", ""), (5e9, "z", "huge")], input_schema
    )
    accepted_df, rejected_df = conform_to_schema(
        input_df, schema(title=TEXT, absent=LONG, ratio=INT)
    )
    assert accepted_df.dtypes == [
        ("title", "string"),
        ("absent", "bigint"),
        ("ratio", "int"),
    ]
    assert to_multiset(accepted_df) == Counter([("kept", None, 3), ("", None, None)])
    [(bad_field, record)] = rejected_df.collect()
    assert bad_field == "ratio"
    assert json.loads(record) == {"RATIO": 5e9, "a.note": "z", "Title": "huge"}


def test_summary_handles_all_string_input_columns(spark):
    analyst_fields = {
        "experience_level": "EN",
        "job_title": "Data Analyst",
        "remote_ratio": 50,
    }
    records = [
        make_salary_record(salary_in_usd=100000, company_size="L"),
        make_salary_record(salary_in_usd=160000, remote_ratio=25),
        make_salary_record(salary_in_usd=160000, remote_ratio=25),
        make_salary_record(**analyst_fields, company_size=None),
        make_salary_record(**analyst_fields, salary_in_usd="abc"),
        make_salary_record(**analyst_fields, salary="NaN"),
        make_salary_record(**analyst_fields, salary_in_usd=50000, company_size="S"),
        make_salary_record(job_title="", salary_in_usd=70000.9),
    ]
    string_rows = [
        [None if value is None else str(value) for value in record.values()]
        for record in records
    ]
    raw_df = create_small_dataframe(
        spark, string_rows, schema(**{f"column_{n}": TEXT for n in range(11)})
    )
    assert set(to_multiset(summarize_pay(clean_salaries(raw_df)))) == {
        ("SE", "Data Scientist", 140000.0, 50.0, 3, "L"),
        ("EN", "Data Analyst", 50000.0, 50.0, 1, "S"),
        ("SE", "", 70000.0, 100.0, 1, "M"),
    }


def test_summary_does_not_overflow_or_sort_input_rows(spark):
    summary_df = summarize_pay(
        table(spark, [make_salary_record(salary_in_usd=2**63 - 1)] * 3, SALARY)
    )
    assert get_physical_plan(summary_df).rindex("Sort") < get_physical_plan(
        summary_df
    ).index("HashAggregate")
    assert summary_df.first().average_salary == pytest.approx(2.0**63)


def test_column_count_mismatch_and_exceeded_row_limit_raise(spark):
    with pytest.raises(JobError, match="expected the columns"):
        rename_by_position(spark.range(1), SALARY_FIELDS)
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), 3, "rows")
