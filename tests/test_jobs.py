"""Tests for batch job failure handling, retries and persisted output."""

import math
import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    to_multiset,
    capture_executed_plans,
    make_request,
    make_salary_record,
    table,
    write_csv,
)
from wagemill.errors import EmptyInputError, JobError
from wagemill.models.scoring import Scorer
from wagemill.operators.lookup import Lookup
from wagemill.plans.backfill import backfill_snapshot, merge_csv, find_missing_records
from wagemill.plans.daily import extract_and_load
from wagemill.plans.incremental import RunningSummary, YearlySnapshot
from wagemill.plans.predict import PredictionTables, predict_batch
from wagemill.plans.snapshots import write_snapshots
from wagemill.plans.warehouse import SALARY_TABLE, append_staged, refresh_warehouse
from wagemill.schemas import (
    LONG,
    PREDICTION_LOG_SCHEMA,
    REQUEST_SCHEMA,
    SALARY,
    SALARY_SNAPSHOT_SCHEMA,
    TEXT,
    schema,
)
from wagemill.session import unique_name
from wagemill.sources.jdbc import get_session_database
from wagemill.sources.tables import ParquetTable
from wagemill.sources.warehouses import CatalogWarehouse, FolderWarehouse, JdbcWarehouse

WAREHOUSE_FACTORIES = {
    "folder": FolderWarehouse,
    "catalog": lambda spark, path: CatalogWarehouse.create(
        spark, unique_name("test"), path
    ),
    "database": lambda spark, path: JdbcWarehouse(spark, get_session_database(spark)),
}


class LossyWarehouse(FolderWarehouse):
    def write(self, name, df, mode):
        super().write(name, df.limit(1), mode)


class CrashingWarehouse:
    """Simulates a partial load failure in which only ``written_table`` receives its rows."""

    def __init__(self, warehouse, written_table):
        self.warehouse = warehouse
        self.written = written_table
        self.read_or_empty = warehouse.read_or_empty

    def write(self, name, df, mode):
        if name in (self.written, "salary_data_loads"):
            self.warehouse.write(name, df, mode)
        if name != "salary_data_loads":
            raise ConnectionError("a crash, made up for the test")


@pytest.fixture
def log(spark):
    predictions = [
        make_salary_record(predicted_salary=amount) for amount in (9e4, 9e4, math.nan)
    ]
    return table(spark, predictions, PREDICTION_LOG_SCHEMA)


def test_no_complete_salary_rows_raises_and_preserves_previous_snapshot(
    spark, log, tmp_path
):
    write_snapshots(table(spark, [make_salary_record()], SALARY), log, str(tmp_path))
    with pytest.raises(EmptyInputError):
        write_snapshots(
            table(spark, [make_salary_record(salary=math.nan)], SALARY),
            log,
            str(tmp_path),
        )
    assert spark.read.parquet(str(tmp_path / "all_data")).count() == 1


def test_empty_prediction_log_raises_after_writing_both_salary_snapshots(
    spark, log, tmp_path
):
    with pytest.raises(EmptyInputError):
        write_snapshots(
            table(spark, [make_salary_record()], SALARY), log.limit(0), str(tmp_path)
        )
    assert {path.name for path in tmp_path.iterdir()} == {
        "all_data",
        "transformed_data",
    }
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(EmptyInputError):
        refresh_warehouse(spark, str(tmp_path), str(tmp_path / "stage"), warehouse)
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("kind", WAREHOUSE_FACTORIES)
def test_refresh_overwrites_tables_and_quarantines_invalid_rows(
    spark, log, tmp_path, kind
):
    warehouse = WAREHOUSE_FACTORIES[kind](spark, str(tmp_path / "warehouse"))
    for records in (
        [make_salary_record(job_title="Earlier")],
        [
            make_salary_record(),
            make_salary_record(),
            make_salary_record(work_year=2**31),
        ],
    ):
        report_df = extract_and_load(
            table(spark, records, SALARY), log, str(tmp_path), warehouse
        )
    assert set(to_multiset(report_df)) == {
        ("salary_data", 3, 3, 2, 11, 0, 2e5),
        ("prediction_data", 3, 2, 2, 7, 0, 1.8e5),
        ("transformed_salary_data", 3, 1, 1, 7, 1, 1e5),
    }
    assert to_multiset(warehouse.read("salary_data_quarantine"), "bad_field") == {
        "work_year": 1
    }


def test_refresh_scans_each_snapshot_and_staged_copy_once(
    spark, log, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    snapshots = write_snapshots(
        table(spark, [make_salary_record()], SALARY), log, f"{tmp_path}/snapshots"
    )
    directories = [f"{tmp_path}/snapshots", f"{tmp_path}/stage"]
    warehouse = FolderWarehouse(spark, f"{tmp_path}/warehouse")
    plans = capture_executed_plans(
        spark, lambda: refresh_warehouse(spark, *directories, warehouse)
    )
    scan_counts = Counter(re.findall(r"Location: \w+ \[file:(.*)\]", "\n".join(plans)))
    assert [
        scan_counts[f"{directory}/{name}"]
        for directory in directories
        for name in snapshots
    ] == [1] * 6


def test_refresh_preserves_duplicates_accepts_empty_snapshot_and_clears_quarantine(
    spark, log, tmp_path
):
    work_dir = str(tmp_path)
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))
    extract_and_load(
        table(spark, [make_salary_record(work_year=2**31)] * 2, SALARY),
        log,
        work_dir,
        warehouse,
    )
    assert to_multiset(warehouse.read("salary_data_quarantine"), "bad_field") == {
        "work_year": 2
    }
    records = [
        make_salary_record(),
        make_salary_record(),
        make_salary_record(job_title=""),
        make_salary_record(job_title=None),
    ]
    null_prediction_df = table(
        spark, [make_salary_record(predicted_salary=None)], PREDICTION_LOG_SCHEMA
    )
    report_df = extract_and_load(
        table(spark, records, SALARY), null_prediction_df, work_dir, warehouse
    )
    assert set(to_multiset(report_df)) == {
        ("salary_data", 4, 3, 3, 11, 0, 3e5),
        ("prediction_data", 1, 0, 0, 7, 0, 0.0),
        ("transformed_salary_data", 4, 2, 2, 7, 2, 2e5),
    }
    assert warehouse.read("salary_data_quarantine").isEmpty()


def test_append_staged_is_idempotent_and_loses_no_rows(spark, awkward_dir, tmp_path):
    warehouse = FolderWarehouse(spark, str(tmp_path))
    export_path = f"{awkward_dir}/staged_salaries.parquet"
    for load_id in ("monday", "tuesday", "monday"):
        append_staged(spark, export_path, warehouse, SALARY_TABLE, load_id)
    row_counts = [
        warehouse.read(name).count()
        for name in ("salary_data", "salary_data_quarantine")
    ]
    assert (
        all(row_counts)
        and sum(row_counts) == 2 * spark.read.parquet(export_path).count()
    )


def test_append_staged_handles_column_type_mismatch_across_files(spark, tmp_path):
    staging_dir = str(tmp_path / "old [1] export")
    warehouse = FolderWarehouse(spark, str(tmp_path))
    string_salary_records = [
        make_salary_record(salary="1.5"),
        make_salary_record(salary="n/a"),
    ]
    string_salary_df = table(spark, string_salary_records, schema(SALARY, salary=TEXT))
    for df in (
        string_salary_df,
        table(spark, [make_salary_record(salary=2.5)] * 3, SALARY).drop("job_title"),
    ):
        df.write.parquet(staging_dir, mode="append", partitionBy=["work_year"])
    append_staged(spark, staging_dir, warehouse, SALARY_TABLE, "mixed")
    loaded_rows = to_multiset(
        warehouse.read("salary_data"), "work_year", "salary", "job_title"
    )
    assert loaded_rows == {(2023, 1.5, "Data Scientist"): 1, (2023, 2.5, None): 3}
    assert to_multiset(warehouse.read("salary_data_quarantine"), "bad_field") == {
        "salary": 1
    }


@pytest.mark.parametrize("kind", WAREHOUSE_FACTORIES)
def test_retry_after_partial_load_does_not_duplicate_rows(spark, tmp_path, kind):
    warehouse = WAREHOUSE_FACTORIES[kind](spark, f"{tmp_path}/warehouse")
    staging_dir = f"{tmp_path}/staged"
    table(
        spark,
        [
            make_salary_record(),
            make_salary_record(),
            make_salary_record(work_year=2**31),
        ],
        SALARY,
    ).write.parquet(staging_dir)
    table_names = ("salary_data", "salary_data_quarantine")
    for written_table in table_names:
        crashing_warehouse = CrashingWarehouse(warehouse, written_table)
        with pytest.raises(ConnectionError):
            append_staged(
                spark, staging_dir, crashing_warehouse, SALARY_TABLE, written_table
            )
        with pytest.raises(JobError, match="is unfinished"):
            append_staged(spark, staging_dir, warehouse, SALARY_TABLE, "another")
        append_staged(spark, staging_dir, warehouse, SALARY_TABLE, written_table)
    assert [warehouse.read(name).count() for name in table_names] == [4, 2]


def test_every_request_gets_a_reply_and_is_logged_or_quarantined(
    spark, awkward_dir, tmp_path
):
    requests = [
        make_request(1, remote_ratio=None, employment_type="Full-time"),
        make_request(2, remote_ratio="abc"),
        make_request(3, job_title="x" * 101),
        make_request(4, work_year="next year"),
    ]
    tables = PredictionTables.in_folder(spark, str(tmp_path))
    scorer = Scorer.load(spark, awkward_dir)
    for _ in range(2):
        predict_batch(table(spark, requests, REQUEST_SCHEMA), scorer, tables, "monday")
    assert set(to_multiset(tables.replies.read(), "request_id", "reply", "logged")) == {
        (1, '{"predicted_salary":105500.0}', True),
        (2, '{"predicted_salary":105500.0}', False),
        (3, '{"predicted_salary":110500.0}', False),
        (4, '{"error":"Invalid field: work_year"}', False),
    }
    assert to_multiset(tables.log.read(), "employment_type", "remote_ratio") == {
        ("Full-time", None): 1
    }
    assert to_multiset(tables.quarantine.read(), "reason") == Counter(
        [
            "Not an integer: remote_ratio",
            "Too long: job_title",
            "Invalid field: work_year",
        ]
    )


def test_backfill_without_complete_records_raises(spark, tmp_path):
    export_path = write_csv(tmp_path / "a.csv", [make_salary_record(salary="")])
    with pytest.raises(EmptyInputError):
        backfill_snapshot(spark, export_path, str(tmp_path / "snapshot"))


def test_merge_respects_duplicate_counts_and_is_idempotent(spark, tmp_path):
    existing_record = make_salary_record(job_title="Held")
    new_record = make_salary_record(job_title="New", remote_ratio=33.5)
    salary_table = ParquetTable(
        spark, str(tmp_path / "salaries"), SALARY_SNAPSHOT_SCHEMA
    )
    salary_table.append(
        table(spark, [make_salary_record(), existing_record, existing_record], SALARY),
        "history",
    )
    export_path = write_csv(
        tmp_path / "a.csv",
        [
            make_salary_record(),
            make_salary_record(),
            make_salary_record(),
            existing_record,
            new_record,
        ],
    )
    inserted_df = merge_csv(spark, export_path, salary_table)
    assert to_multiset(inserted_df, "job_title") == {"Data Scientist": 2, "New": 1}
    assert merge_csv(spark, export_path, salary_table).isEmpty()
    assert salary_table.read().count() == 6


def create_salary_records_df(spark, num_rows, salary_expr):
    """Create ``num_rows`` records differing only in ``record_id`` and the USD salary ``salary_expr`` derives from it."""
    ids_df = spark.range(num_rows).toDF("record_id")
    records_df = ids_df.crossJoin(
        table(spark, [make_salary_record()], SALARY_SNAPSHOT_SCHEMA)
    )
    return records_df.withColumn("salary_in_usd", expr(salary_expr))


def test_merge_broadcast_size_is_bounded_for_large_export(spark):
    candidates_df = create_salary_records_df(spark, 2_200_000, "record_id")
    existing_df = create_salary_records_df(spark, 10, "record_id")
    with patch.object(
        Lookup, "attach_to", autospec=True, side_effect=Lookup.attach_to
    ) as attach_spy:
        find_missing_records(candidates_df, existing_df)
    lookup = attach_spy.call_args.args[0]
    assert lookup.table.count() <= 2**19
    assert lookup.fits_in_memory


@pytest.mark.parametrize("blocks", [1, 16, 2**19])
def test_merge_is_exact_regardless_of_filter_saturation(spark, monkeypatch, blocks):
    monkeypatch.setattr("wagemill.plans.backfill._FILTER_BLOCKS", blocks)
    candidates_df = create_salary_records_df(spark, 2000, "record_id % 1000")
    existing_df = create_salary_records_df(spark, 2000, "record_id * 2")
    missing_ids = [
        record_id for record_id in range(2000) if record_id % 2 or record_id >= 1000
    ]
    assert to_multiset(
        find_missing_records(candidates_df, existing_df), "record_id"
    ) == Counter(missing_ids)


def test_merge_rejects_fractional_ratio_for_integer_column(spark, tmp_path):
    salary_table = ParquetTable(spark, str(tmp_path / "salaries"), SALARY)
    export_path = write_csv(
        tmp_path / "a.csv",
        [make_salary_record(), make_salary_record(remote_ratio=33.5)],
    )
    with pytest.raises(JobError, match="cannot hold"):
        merge_csv(spark, export_path, salary_table)
    assert salary_table.read().isEmpty()


def test_running_summary_resumes_from_stored_high_water_mark(spark, tmp_path):
    input_schema = schema(SALARY, row_id=LONG)
    records = [
        make_salary_record(row_id=-4, salary_in_usd=10),
        make_salary_record(row_id=2, job_title="Untouched"),
        make_salary_record(row_id=3, company_size=None),
        make_salary_record(row_id=2**60, salary_in_usd=30),
    ]
    merge_results = [
        RunningSummary(spark, str(tmp_path)).merge(
            table(spark, records[:end], input_schema)
        )
        for end in (1, 3, 3, 4, 2)
    ]
    assert merge_results == [True, True, False, True, False]
    assert set(to_multiset(RunningSummary(spark, str(tmp_path)).read())) == {
        ("SE", "Data Scientist", 20.0, 100.0, 2, 2**60),
        ("SE", "Untouched", 1e5, 100.0, 1, 2),
    }


def test_late_rows_are_appended_idempotently_to_their_year_partition_only(
    spark, tmp_path
):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    snapshot = YearlySnapshot(spark, str(tmp_path))
    snapshot.add(
        table(
            spark,
            [make_salary_record(work_year=2020), make_salary_record(work_year=2021)],
            SALARY,
        ),
        "history",
    )
    initial_mtimes = get_file_mtimes()
    for _ in range(2):
        snapshot.add(
            table(spark, [make_salary_record(work_year=2020, salary_in_usd=0)], SALARY),
            "late",
        )
    assert initial_mtimes.items() <= get_file_mtimes().items()
    assert {
        path.parts[-3] for path in get_file_mtimes().keys() - initial_mtimes.keys()
    } == {"work_year=2020"}
    assert set(to_multiset(snapshot.effect_of("late"))) == {
        (2020, 1, 1, 2, 5e4),
        (2021, 1, 0, 1, 1e5),
    }
