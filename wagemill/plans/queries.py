"""Batch jobs exposed as queries over a data folder.

Each query runs its job in a new folder under ``spark.checkpoint.dir`` and returns the job's
output. The data folder is read-only; a job that appends to a table works on a copy.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from wagemill.models.scoring import Scorer
from wagemill.operators.messages import (
    split_deliveries,
    parse_deliveries,
    extract_valid_salaries,
    with_json_fields,
)
from wagemill.plans import snapshots
from wagemill.plans.backfill import backfill_snapshot, merge_csv
from wagemill.plans.compaction import compact_table
from wagemill.plans.daily import extract_and_load, run_daily_pipeline
from wagemill.plans.history import SummaryHistory
from wagemill.plans.incremental import RunningSummary, YearlySnapshot
from wagemill.plans.predict import PredictionTables, predict_batch
from wagemill.plans.publish import publish_csv
from wagemill.plans.replay import REPLAY_LOAD_ID, replay_quarantine
from wagemill.plans.warehouse import (
    SALARY_TABLE,
    SUMMARY_TABLE,
    append_new_files,
    append_staged,
    combine_staged,
)
from wagemill.schemas import (
    INGESTED_SALARY_SCHEMA,
    REJECTED_DELIVERY_SCHEMA,
    SALARY,
    SALARY_FIELDS,
    SALARY_SNAPSHOT_SCHEMA,
    WAREHOUSE_PREDICTION_SCHEMA,
)
from wagemill.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    unique_name,
)
from wagemill.sources.data_folder import DataFolder
from wagemill.sources.files import ScratchFolder, read_dataset, write_dataset
from wagemill.sources.jdbc import JdbcTable, get_session_database
from wagemill.sources.salary_csv import read_salary_csv
from wagemill.sources.tables import ParquetTable
from wagemill.sources.warehouses import FolderWarehouse


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid salary messages and return them with their rejection reasons."""
    quarantine = ParquetTable(
        spark, new_scratch_path(spark, "quarantine"), REJECTED_DELIVERY_SCHEMA
    )
    parsed_df = parse_deliveries(DataFolder(spark, data_dir).read("salary_messages"))
    quarantine.append(split_deliveries(parsed_df).rejected, "backlog")
    return quarantine.read()


def compact_salary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the salary table after ten appends, retry the last, and return rows with their files."""
    data = DataFolder(spark, data_dir)
    folder = ScratchFolder(spark, "job_salaries")
    write_dataset(data.read("job_salaries").select(*SALARY_FIELDS), folder.path)
    table = ParquetTable(spark, folder.path, SALARY)
    accepted_df = materialize(
        split_deliveries(parse_deliveries(data.read("salary_messages"))).accepted
    )
    append_tasks = [
        partial(table.append, batch_df, f"batch-{batch_id}")
        for batch_id, batch_df in enumerate(
            _split_by_arrival(accepted_df, 10, "msg_offset")
        )
    ]
    run_concurrently(spark, *append_tasks)
    compact_table(table.files)
    folder.keep_only(table.files.live())
    append_tasks[-1]()
    return table.files.read(file_column="data_file")


def salary_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete, typed salary rows to the ``all_data`` snapshot and return them."""
    salary_table = DataFolder(spark, data_dir).read("job_salaries")
    return snapshots.write_salary_snapshot(
        salary_table, new_scratch_path(spark, "snapshots")
    )


def prediction_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete, typed log rows to the ``prediction_data`` snapshot and return them."""
    log_df = DataFolder(spark, data_dir).read("new_predictions")
    return snapshots.write_prediction_snapshot(
        log_df, new_scratch_path(spark, "snapshots")
    )


def snapshot_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three daily snapshots and return the row counts and USD total of each."""
    data = DataFolder(spark, data_dir)
    snapshots_by_name = snapshots.write_snapshots(
        data.read("job_salaries"),
        data.read("new_predictions"),
        new_scratch_path(spark, "snapshots"),
    )
    return snapshots.describe_snapshots(list(snapshots_by_name.values()))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the three warehouse tables from fresh snapshots and return validated counts."""
    data = DataFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "refresh")
    warehouse = FolderWarehouse(spark, f"{work_dir}/warehouse")
    salary_table = data.read("job_salaries")
    log_df = data.read("new_predictions")
    return extract_and_load(salary_table, log_df, work_dir, warehouse)


def load_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged export into an empty warehouse salary table and return the table."""
    warehouse = FolderWarehouse(spark, new_scratch_path(spark, "warehouse"))
    staged_folder = DataFolder(spark, data_dir).path("staged_salaries")
    append_staged(spark, staged_folder, warehouse, SALARY_TABLE, "export")
    return warehouse.read(SALARY_TABLE.name)


def load_mixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load three mixed-schema exports from one folder and return the table."""
    data = DataFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "mixed")
    stage_folder = f"{work_dir}/stage"
    warehouse = FolderWarehouse(spark, f"{work_dir}/warehouse")
    salaries = data.read("job_salaries")
    old_export_df = read_dataset(spark, data.path("staged_salaries"))
    uppercase_columns_df = salaries.toDF(*map(str.upper, salaries.columns))
    string_typed_df = read_salary_csv(spark, data.path("salary_csv_records")).select(
        *SALARY_FIELDS
    )
    for new_exports in ([old_export_df, uppercase_columns_df], [string_typed_df], []):
        for export_df in new_exports:
            export_df.write.parquet(stage_folder, mode="append")
        append_new_files(spark, stage_folder, warehouse, SALARY_TABLE)
    return warehouse.read(SALARY_TABLE.name)


def union_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the three snapshots and the old export, then union them into one table."""
    data = DataFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "union")
    stage_folder = f"{work_dir}/stage"
    warehouse = FolderWarehouse(spark, f"{work_dir}/warehouse")
    salary_table = data.read("job_salaries")
    log_df = data.read("new_predictions")
    export_df = read_dataset(spark, data.path("staged_salaries"))
    run_concurrently(
        spark,
        partial(snapshots.write_snapshots, salary_table, log_df, stage_folder),
        partial(write_dataset, export_df, f"{stage_folder}/staged_salaries"),
    )
    combine_staged(
        spark, stage_folder, warehouse, "staged_rows", WAREHOUSE_PREDICTION_SCHEMA
    )
    return warehouse.read("staged_rows")


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the salary rows to a JDBC table in two batches and read the table back."""
    salaries = DataFolder(spark, data_dir).read("job_salaries")
    table_name = unique_name("job_salaries")
    table = JdbcTable(
        spark,
        get_session_database(spark),
        table_name,
        salaries.schema,
        "row_id",
        is_key=True,
    )
    table.create_if_absent()
    for batch_id, batch_df in enumerate(_split_by_arrival(salaries, parts=2)):
        table.append(batch_df, f"load-{batch_id}")
    return table.read()


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score and log all requests, and return the replies."""
    tables = PredictionTables.in_folder(spark, new_scratch_path(spark, "predictions"))
    _predict_backlog(spark, data_dir, tables)
    return tables.replies.read().select(
        "request_id", "predicted_salary", "error", "reply"
    )


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scored requests to the existing prediction log and return the full log."""
    tables = PredictionTables.in_folder(spark, new_scratch_path(spark, "predictions"))
    tables.log.append(DataFolder(spark, data_dir).read("new_predictions"), "history")
    _predict_backlog(spark, data_dir, tables)
    return tables.log.read()


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score and log all requests, and return the quarantined ones with their reasons."""
    tables = PredictionTables.in_folder(spark, new_scratch_path(spark, "predictions"))
    _predict_backlog(spark, data_dir, tables)
    return tables.quarantine.read()


def csv_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clean, typed snapshot directly from the CSV records and return its rows."""
    csv_path = DataFolder(spark, data_dir).path("salary_csv_records")
    return backfill_snapshot(spark, csv_path, new_scratch_path(spark, "backfill"))


def merge_resent_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV records into the salary table and return the newly inserted rows."""
    data = DataFolder(spark, data_dir)
    salary_table = ParquetTable(
        spark, new_scratch_path(spark, "job_salaries"), SALARY_SNAPSHOT_SCHEMA
    )
    salary_table.append(data.read("job_salaries"), "history")
    return merge_csv(spark, data.path("salary_csv_records"), salary_table)


def incremental_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three increments into the stored summary, retry the last, and return the summary."""
    summary = RunningSummary(spark, new_scratch_path(spark, "summary"))
    increments = _split_by_arrival(
        DataFolder(spark, data_dir).read("job_salaries"), parts=3
    )
    for increment in [*increments, increments[-1]]:
        summary.merge(increment)
    return summary.read()


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three batches, retry the last, and return all dated versions of each role's pay."""
    data = DataFolder(spark, data_dir)
    history = SummaryHistory(spark, new_scratch_path(spark, "pay"))
    history.open(data.read("job_salaries"))
    batches = _split_by_arrival(data.read("salary_messages"), 3, "msg_offset")
    for batch_df in [*batches, batches[-1]]:
        history.add(batch_df)
    return history.read()


def snapshot_append_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic backlog to a year-partitioned snapshot and return before/after stats."""
    data = DataFolder(spark, data_dir)
    snapshot = YearlySnapshot(spark, new_scratch_path(spark, "yearly"))
    snapshot.add(data.read("job_salaries"), "history")
    snapshot.add(extract_valid_salaries(data.read("salary_messages")), "backlog")
    return snapshot.effect_of("backlog")


def _predict_backlog(
    spark: SparkSession, data_dir: str, tables: PredictionTables
) -> None:
    requests = DataFolder(spark, data_dir).read("prediction_requests")
    predict_batch(requests, Scorer.load(spark, data_dir), tables, "backlog")


def _split_by_arrival(
    rows: DataFrame, parts: int, arrival: str = "row_id"
) -> list[DataFrame]:
    """Split ``rows`` into consecutive ranges of ``arrival`` with roughly equal row counts."""
    arrival_col = col(arrival)
    quantiles = [i / parts for i in range(1, parts)]
    boundaries = rows.agg(percentile_approx(arrival_col, quantiles, 100)).first()[
        0
    ] or [0]
    return [
        rows.filter(arrival_col <= boundaries[0]),
        *(
            rows.filter((arrival_col > low) & (arrival_col <= high))
            for low, high in pairwise(boundaries)
        ),
        rows.filter(arrival_col > boundaries[-1]),
    ]
