"""Check that sketch estimates are within their error bounds of the exact values."""

import pytest
from pyspark.sql.functions import col, lit, struct, to_json, when

from tests.support import SALARY_RECORD, to_multiset, run_sql_definition
from wagemill.reports import estimates, queries
from wagemill.schemas import REQUEST_FIELDS, SALARY_FIELDS


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request, as_if_large):
    return request.getfixturevalue(request.param)


def create_high_cardinality_titles_df(spark, count):
    """Create rows with far more distinct titles than a sketch can hold; 1% share one title."""
    title = when(col("id") % 100 == 0, "Common").otherwise(col("id").cast("string"))
    fields = {name: lit(value) for name, value in SALARY_RECORD.items()} | {
        "job_title": title
    }
    return spark.range(0, count, 1, 6).withColumns(fields)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    salaries_pdf = run_sql_definition(data_dir, "complete_salaries").to_pandas()
    groups = dict(
        list(salaries_pdf.groupby(["work_year", "company_location"]).salary_in_usd)
    )
    groups |= {
        (year, None): salaries
        for year, salaries in salaries_pdf.groupby("work_year").salary_in_usd
    }
    results = queries.approx_pay_percentiles(spark, data_dir).collect()
    assert len(results) == len(groups)
    for year, location, n_jobs, *percentiles in results:
        salaries = groups[year, location].to_numpy()
        assert (
            n_jobs == len(salaries)
            and percentiles == sorted(percentiles)
            and set(percentiles) <= set(salaries)
        )
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), percentiles, strict=True):
            assert (salaries < value).mean() <= quantile + 0.005
            assert (salaries <= value).mean() >= quantile - 0.005


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    salaries_pdf = run_sql_definition(data_dir, "complete_salaries").to_pandas()
    groups = {None: salaries_pdf, **dict(list(salaries_pdf.groupby("work_year")))}
    results = queries.approx_distinct_records(spark, data_dir).collect()
    assert len(results) == len(groups)
    for year, n_jobs, *approx_counts in results:
        exact_counts = [
            groups[year].job_title.nunique(),
            len(groups[year].drop_duplicates(SALARY_FIELDS)),
        ]
        assert n_jobs == len(groups[year]) and approx_counts == pytest.approx(
            exact_counts, rel=0.05
        )


def test_distinct_counts_are_unaffected_by_duplicates_and_partitioning(spark):
    titles_df = create_high_cardinality_titles_df(spark, 100_000)
    with_duplicates_df = titles_df.unionByName(
        titles_df.where("id < 40000")
    ).repartition(7)
    baseline_df, actual_df = (
        estimates.estimate_distinct_counts(df)
        for df in (titles_df.coalesce(1), with_duplicates_df)
    )
    assert to_multiset(baseline_df.drop("total_jobs")) == to_multiset(
        actual_df.drop("total_jobs")
    )
    assert baseline_df.first().distinct_titles == pytest.approx(99_001, rel=0.05)


def test_frequent_titles(spark, data_dir):
    counts = (
        run_sql_definition(data_dir, "well_formed_requests")
        .to_pandas()
        .job_title.value_counts()
    )
    results = queries.approx_frequent_titles(spark, data_dir).collect()
    frequencies = counts / counts.sum()
    frequent_titles = {row.job_title for row in results}
    assert (
        set(frequencies.index[frequencies >= 0.01])
        <= frequent_titles
        <= set(frequencies.index[frequencies >= 0.005])
    )
    for title, estimate, total in results:
        assert total == counts.sum() and abs(estimate - counts[title]) <= 0.002 * total


def test_detects_title_at_frequency_threshold_in_long_tailed_data(spark):
    body = to_json(struct(*REQUEST_FIELDS)).alias("body")
    requests_df = create_high_cardinality_titles_df(spark, 200_000).select(body)
    [(title, estimate, total)] = estimates.estimate_frequent_titles(
        requests_df
    ).collect()
    assert (title, total) == ("Common", 200_000) and abs(estimate - 2000) <= 400
    assert estimates.estimate_frequent_titles(requests_df.where("body = ''")).isEmpty()
