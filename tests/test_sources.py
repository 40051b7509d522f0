"""Tests for tables, topics and JDBC access, with a focus on retries."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from tests.support import to_multiset, get_physical_plan, make_salary_record, table
from wagemill.errors import EmptyInputError, JobError, StaleVersionError
from wagemill.schemas import (
    DELIVERY_SCHEMA,
    LONG,
    PREDICTION_LOG_SCHEMA,
    SALARY,
    TEXT,
    schema,
)
from wagemill.session import create_small_dataframe
from wagemill.sources.files import read_dataset
from wagemill.sources.jdbc import (
    JDBC_CONNECTIONS_KEY,
    Database,
    JdbcTable,
    get_session_database,
)
from wagemill.sources.queries import discover_parts
from wagemill.sources.tables import KeyedTable, ParquetTable

KEY_VALUE_SCHEMA = schema(key=LONG, value=TEXT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA)


def test_parquet_append_is_idempotent_and_atomic(spark, pairs, tmp_path):
    parquet_table = ParquetTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    parquet_table.append(pairs((1, "a"), (1, "a")), "first")
    parquet_table.append(pairs((1, "a"), (1, "a")), "first")
    parquet_table.create_if_absent()
    parquet_table.append(pairs((2, "half written")), "second")
    (tmp_path / "load_id=second" / "_SUCCESS").unlink()
    assert to_multiset(parquet_table.read()) == {(1, "a"): 2}

    parquet_table.append(pairs((2, "b")), "second")
    assert to_multiset(parquet_table.read()) == {(1, "a"): 2, (2, "b"): 1}
    with pytest.raises(ValueError):
        parquet_table.append(pairs(), "../elsewhere")


def test_read_raises_on_incompatible_schema_or_directory_layout(spark, pairs, tmp_path):
    pairs((1, "a")).toDF("key", "renamed").write.parquet(f"{tmp_path}/renamed")
    pairs((1, "a")).write.parquet(f"{tmp_path}/nested/2024")
    for name, expected_error in [
        ("renamed", "lack the columns"),
        ("nested", "cannot tell"),
    ]:
        with pytest.raises(JobError, match=expected_error):
            ParquetTable(spark, f"{tmp_path}/{name}", KEY_VALUE_SCHEMA).read()


def test_upserts_across_rewrites_and_replays(spark, pairs, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], rewrite_after=2
    )
    assert keyed_table.version() is None and keyed_table.read().isEmpty()
    expected = {}
    batches = [{1: "a", 2: "b"}, {2: None}, {3: "c"}, {}, {1: "z"}]
    for version, changes in enumerate(batches, start=8):
        for _ in range(2):
            keyed_table.upsert(pairs(*changes.items()), version)
        expected |= changes
        assert to_multiset(keyed_table.read()) == Counter(expected.items())
    with pytest.raises(StaleVersionError):
        keyed_table.upsert(pairs((1, "old")), 0)


def test_discovers_all_part_files_and_raises_when_none_exist(spark, tmp_path):
    dataset_dir = tmp_path / "staged_salaries.parquet"
    spark.range(0, 100, 1, 4).write.parquet(str(dataset_dir))
    (dataset_dir / "notes.txt").write_text("not a part")
    assert to_multiset(discover_parts(spark, str(tmp_path)), "file_rows") == {25: 4}
    (tmp_path / "empty").mkdir()
    for name in ("empty", "absent"):
        with pytest.raises(EmptyInputError):
            read_dataset(spark, str(tmp_path / name))


def test_retried_jdbc_load_inserts_only_missing_rows(spark):
    jdbc_table = JdbcTable(spark, get_session_database(spark), "salaries", SALARY)
    records = [
        make_salary_record(salary=math.nan),
        make_salary_record(),
        make_salary_record(),
        make_salary_record(job_title=""),
    ]
    for batch in (records[:2], records, records):
        jdbc_table.append(table(spark, batch, SALARY), "monday")
    jdbc_table.append(table(spark, [make_salary_record()], SALARY), "tuesday")
    expected = [make_salary_record(salary=None), *records[1:], make_salary_record()]
    assert to_multiset(jdbc_table.read()) == to_multiset(table(spark, expected, SALARY))


def test_existing_jdbc_table_does_not_require_metadata_columns(spark):
    database = get_session_database(spark)
    database.write(table(spark, [make_salary_record()], SALARY), "salaries", "append")
    table_schema = schema(SALARY, msg_offset=LONG)
    jdbc_table = JdbcTable(spark, database, "salaries", table_schema)
    jdbc_table.append(
        table(spark, [make_salary_record(msg_offset=1)], table_schema), "monday"
    )
    assert to_multiset(jdbc_table.read()) == to_multiset(
        table(spark, [make_salary_record()] * 2, SALARY)
    )


def test_jdbc_partitions_are_balanced_with_sparse_ids(spark, pairs):
    keys = [None, -(2**62), *range(800), 2**62]
    jdbc_table = JdbcTable(
        spark,
        get_session_database(spark),
        "pairs",
        KEY_VALUE_SCHEMA,
        split_column="key",
    )
    jdbc_table.append(pairs(*((key, "x") for key in keys)), "all")
    extracted_df = jdbc_table.read().withColumn("task", spark_partition_id())
    assert to_multiset(extracted_df, "key") == Counter(keys)
    assert max(to_multiset(extracted_df, "task").values()) < 200


def test_jdbc_partitions_are_balanced_for_skewed_table_without_key(spark, configure):
    amounts = [None] * 300 + [5e4] * 500 + [n * 99.5 for n in range(-50, 650)] + [1e300]
    records = [
        make_salary_record(predicted_salary=x, remote_ratio=n % 100)
        for n, x in enumerate(amounts)
    ]
    database = get_session_database(spark)
    log_df = table(spark, records, PREDICTION_LOG_SCHEMA)
    database.write(log_df, "log", "append")
    configure(JDBC_CONNECTIONS_KEY, "12")
    extracted_df = database.read(spark, "log").withColumn("task", spark_partition_id())
    assert to_multiset(extracted_df.drop("task")) == to_multiset(log_df)
    partition_sizes = to_multiset(extracted_df, "task").values()
    assert (
        8 < len(partition_sizes) <= 12 and max(partition_sizes) < 2 * len(records) / 12
    )


def test_new_jdbc_load_does_not_scan_table(spark, pairs, monkeypatch):
    jdbc_table = JdbcTable(
        spark, get_session_database(spark), "pairs", KEY_VALUE_SCHEMA
    )
    jdbc_table.append(pairs((1, "a")), "first")
    original_select = Database.select

    def fail_on_table_scan(database, session, source, conditions=None):
        df = original_select(database, session, source, conditions)
        return df.filter(raise_error("scanned").isNull()) if source == "pairs" else df

    with monkeypatch.context() as patch:
        patch.setattr(Database, "select", fail_on_table_scan)
        jdbc_table.append(pairs((2, "b")), "second")
        with pytest.raises(Exception, match="scanned"):
            jdbc_table.append(pairs((2, "b")), "second")
    assert to_multiset(jdbc_table.read()) == {(1, "a"): 1, (2, "b"): 1}


def test_keyed_read_shuffles_only_after_duplicate_task_commit(spark, pairs):
    database = get_session_database(spark)
    jdbc_table = JdbcTable(
        spark, database, "pairs", KEY_VALUE_SCHEMA, "key", is_key=True
    )
    jdbc_table.append(pairs((1, "a"), (2, "b")), "only")
    assert "Exchange" not in get_physical_plan(jdbc_table.read())
    df = database.select(spark, "pairs")
    database.write(
        create_small_dataframe(spark, df.take(1), df.schema), "pairs", "append"
    )
    assert to_multiset(jdbc_table.read()) == {(1, "a"): 1, (2, "b"): 1}
