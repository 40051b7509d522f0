"""End-to-end daily pipeline: CSV exports -> topic -> salary table -> snapshots -> warehouse."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.errors import RowCountError
from wagemill.plans.publish import publish_csv
from wagemill.plans.snapshots import SALARIES, SUMMARY, write_snapshots
from wagemill.plans.warehouse import refresh_warehouse
from wagemill.schemas import DOUBLE, INT, LONG, REJECTED_DELIVERY_SCHEMA, TEXT, schema
from wagemill.session import create_small_dataframe
from wagemill.sources.files import list_completed_datasets, write_dataset
from wagemill.sources.tables import AppendTable, ParquetTable, validate_load_id
from wagemill.sources.topics import Topic
from wagemill.sources.warehouses import Warehouse
from wagemill.streaming.ingest import start_ingest

_LOAD_REPORT_SCHEMA = schema(
    table_name=TEXT,
    source_rows=LONG,
    snapshot_rows=LONG,
    table_rows=LONG,
    column_count=INT,
    null_cells=LONG,
    usd_total=DOUBLE,
)


def run_daily_pipeline(
    spark: SparkSession,
    run_id: str,
    *,
    csv_location: str,
    topic: Topic,
    salary_table: AppendTable,
    prediction_log: DataFrame,
    work_folder: str,
    warehouse: Warehouse,
    multi_line: bool = True,
) -> DataFrame:
    """Run every stage in order and return the report from ``extract_and_load``.

    A failed stage raises, so downstream stages do not run. To retry, call again with the same
    ``run_id`` (e.g. the date): a published export is not resent, ingestion resumes from its
    checkpoint, and later stages overwrite their output. ``work_folder`` holds the publish markers,
    checkpoint, rejected messages, snapshots and staging area, and must stay the same across
    daily runs.
    """
    marker_path = f"{work_folder}/published/{validate_load_id(run_id)}"
    if not list_completed_datasets(spark, marker_path):
        publish_csv(spark, csv_location, topic, multi_line, run_id)
        write_dataset(
            create_small_dataframe(spark, [(csv_location,)], schema(csv_location=TEXT)),
            marker_path,
        )

    quarantine = ParquetTable(
        spark, f"{work_folder}/rejected_messages", REJECTED_DELIVERY_SCHEMA
    )
    start_ingest(
        topic, salary_table, quarantine, f"{work_folder}/progress"
    ).awaitTermination()
    return extract_and_load(salary_table.read(), prediction_log, work_folder, warehouse)


def extract_and_load(
    salary_table: DataFrame,
    prediction_log: DataFrame,
    work_folder: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Write the snapshots, refresh the warehouse from them, and return one report row per table.

    Fails unless three row counts reconcile: rows retained from each source, rows in its snapshot
    files, and rows loaded or quarantined.
    """
    spark = salary_table.sparkSession
    snapshot_folder = f"{work_folder}/snapshots"
    snapshots = write_snapshots(salary_table, prediction_log, snapshot_folder)
    report_rows = []
    for load in refresh_warehouse(
        spark, snapshot_folder, f"{work_folder}/stage", warehouse
    ):
        snapshot = snapshots[load.table.snapshot]
        if snapshot.output_rows != load.snapshot_rows:
            raise RowCountError(
                f"{snapshot.output_rows} rows were written to {snapshot.name},"
                f" but its files hold {load.snapshot_rows}"
            )
        source = snapshots[SALARIES] if snapshot.name == SUMMARY else snapshot
        report_rows.append(
            (
                load.table.name,
                source.input_rows,
                load.snapshot_rows,
                load.table_rows,
                load.column_count,
                load.null_cells,
                load.usd_total,
            )
        )
    return create_small_dataframe(spark, report_rows, _LOAD_REPORT_SCHEMA)
