"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from tests.support import capture_executed_plans, get_physical_plan
from wagemill.registry import discover_queries

QUERIES = discover_queries()
REPORTS = [name for name, query in QUERIES.items() if ".reports." in query.__module__]


@pytest.fixture
def plan(spark, tiny_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    configure("spark.sql.debug.maxToStringFields", "200")
    return lambda name: get_physical_plan(QUERIES[name](spark, tiny_dir))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(plan, name):
    plan_text = plan(name)
    assert not any(
        node in plan_text for node in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )


def test_not_null_filters_are_pushed_down_to_scan(plan):
    assert plan("salary_summary").partition("PushedFilters")[2].count("IsNotNull") == 11


@pytest.mark.parametrize("name", ["salary_snapshot", "prediction_snapshot"])
def test_single_snapshot_write_pushes_down_not_null_filters(
    spark, tiny_dir, configure, name
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    *_, write_plan = capture_executed_plans(
        spark, lambda: QUERIES[name](spark, tiny_dir)
    )
    assert "WriteFiles" in write_plan and "IsNotNull(job_title)" in write_plan


@pytest.mark.parametrize(
    "name", ["split_rejects", "build_features", "prediction_intervals"]
)
def test_json_is_parsed_once_despite_downstream_filters(plan, name):
    assert plan(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["build_features", "rescore_prediction_log", "json_encode"]
)
def test_row_level_transformations_do_not_shuffle(plan, name):
    assert "partitioning(" not in plan(name)


def test_offset_gaps_prunes_payload_column(plan):
    assert "payload" not in plan("offset_gaps")


def test_peer_medians_scan_salaries_once(spark, tiny_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plans = capture_executed_plans(
        spark, lambda: QUERIES["request_benchmarks"](spark, tiny_dir).count()
    )
    assert sum("job_salaries" in plan for plan in plans) == 1


def test_peer_medians_shuffle_by_title_and_salary_once(spark, tiny_dir):
    plans = capture_executed_plans(
        spark, lambda: QUERIES["request_benchmarks"](spark, tiny_dir).count()
    )
    shuffle_pattern = re.compile(r"hashpartitioning\(.*job_title.*salary_in_usd")
    assert sum(bool(shuffle_pattern.search(plan)) for plan in plans) == 1


def test_cube_does_not_shuffle_job_title_after_expansion(plan):
    post_expand_plan, _ = re.split("Expand|Generate", plan("pay_cube"))
    shuffles = re.findall("Exchange .*", post_expand_plan)
    assert len(shuffles) == 1 and "job_title" not in shuffles[0]


def test_top_titles_apply_partial_limit_before_shuffle(plan):
    assert "row_number(), 10, Partial" in plan("top_paying_titles")
