"""Test helpers for building small DataFrames and comparing results."""

import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagemill.definitions import load_sql_definition
from wagemill.schemas import REQUEST_FIELDS, SALARY_FIELDS
from wagemill.session import create_small_dataframe

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

# Synthetic default salary record; tests override the fields they exercise.
SALARY_RECORD = {
    "work_year": 2023,
    "experience_level": "SE",
    "employment_type": "FT",
    "job_title": "Data Scientist",
    "salary": 100000.0,
    "salary_currency": "USD",
    "salary_in_usd": 100000,
    "employee_residence": "US",
    "remote_ratio": 100,
    "company_location": "US",
    "company_size": "M",
}


def make_salary_record(**overrides) -> dict:
    return SALARY_RECORD | overrides


def make_message(
    offset: int, minute: float = 0, partition: int = 0, **overrides
) -> dict:
    """Build a topic message containing a salary record or the given ``payload``."""
    payload = (
        overrides["payload"]
        if "payload" in overrides
        else json.dumps(make_salary_record(**overrides))
    )
    return {
        "topic_partition": partition,
        "msg_offset": offset,
        "sent_at": START_TIME + timedelta(minutes=minute),
        "payload": payload,
    }


def make_request(request_id: int, **overrides) -> dict:
    """Build a prediction request from the default salary record or the given ``body``."""
    fields = {name: SALARY_RECORD[name] for name in REQUEST_FIELDS} | overrides
    body = overrides["body"] if "body" in overrides else json.dumps(fields)
    return {"request_id": request_id, "received_at": START_TIME, "body": body}


def table(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    rows = [[record.get(name) for name in schema.names] for record in records]
    return create_small_dataframe(spark, rows, schema)


def write_csv(path: Path, records: Iterable[Mapping]) -> str:
    """Write salary records to a CSV file with a header row. Values must not require quoting."""
    lines = [SALARY_FIELDS, *(map(str, record.values()) for record in records)]
    path.write_text("".join(",".join(line) + "\r\n" for line in lines))
    return str(path)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of plain values if one column is specified."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


@contextmanager
def crashing_after(owner: object, name: str, calls: int = 1) -> Iterator[None]:
    """Inject a crash after ``calls`` completed calls to ``owner.<name>``; assert the job fails."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_then_crash(*args: object) -> object:
        result = original(*args)
        if next(call_counter) == calls:
            raise SimulatedCrash("crashed on purpose")
        return result

    with patch.object(owner, name, call_then_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run ``action`` and return the physical plans of all queries Spark executes during it."""

    def get_executions() -> dict[int, object]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    prior_executions = get_executions()
    action()
    return [
        execution.physicalPlanDescription()
        for key, execution in get_executions().items()
        if key not in prior_executions
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for entry in os.scandir(data_dir):
            name, extension = os.path.splitext(entry.name)
            if extension == ".parquet":
                files = f"{entry.path}/*.parquet" if entry.is_dir() else entry.path
                connection.read_parquet(files).create_view(name)
        return pa.table(connection.sql(sql))


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, load_sql_definition(name))


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table, json_columns: Sequence[str] = ()
) -> None:
    """Assert equal columns, types and rows, ignoring row order and ``json_columns`` formatting."""
    actual = actual_df.toArrow()
    assert _layout(actual) == _layout(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sort_rows(actual, json_columns),
        _sort_rows(expected, json_columns),
        strict=True,
    ):
        if actual_row != expected_row:
            assert actual_row == [_to_approx(value) for value in expected_row]


def _layout(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


def _to_approx(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value


def _sort_rows(arrow_table: pa.Table, json_columns: Sequence[str]) -> list[list]:
    columns = [
        [json.loads(text) for text in values] if name in json_columns else values
        for name, values in arrow_table.to_pydict().items()
    ]

    def row_sort_key(row: list) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        non_float_keys = [
            "" if isinstance(value, float) else _sort_key(value) for value in row
        ]
        return non_float_keys, [
            (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
        ]

    return sorted(map(list, zip(*columns, strict=True)), key=row_sort_key)


def _sort_key(value: object) -> str:
    return repr(value.timestamp() if isinstance(value, datetime) else value)
