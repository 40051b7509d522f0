"""Repair and replay quarantined salary messages with blank or malformed numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from wagemill.operators.messages import repair_deliveries
from wagemill.schemas import INGESTED_SALARY_SCHEMA, MESSAGE_ID_SCHEMA
from wagemill.session import unique_name
from wagemill.sources.files import (
    base_name,
    escaped,
    list_completed_datasets,
    write_dataset,
)
from wagemill.sources.tables import AppendTable, TableFiles

# Load ID prefix. Each replay is a single load into the salary table.
REPLAY_LOAD_ID = "replay"


def replay_quarantine(quarantine: TableFiles, salary_table: AppendTable) -> None:
    """Move repairable records from the quarantine to the salary table.

    The original and repaired records first go to a write-ahead log (WAL), which is retained under
    ``_replayed`` in the quarantine. The two subsequent writes read from the WAL and are idempotent,
    so the next call completes an interrupted replay, even if more records were quarantined since.
    """
    spark = quarantine.spark
    wal_folder = f"{quarantine.folder}/_replayed"
    completed_ids = quarantine.rewrite_ids()
    for wal_path in list_completed_datasets(spark, wal_folder, "*"):
        if base_name(wal_path) not in completed_ids:
            _apply_replay(
                spark.read.parquet(escaped(wal_path)),
                base_name(wal_path),
                quarantine,
                salary_table,
            )

    bad_number_df = quarantine.read().filter(col("reason") == "bad_number")
    deliveries = bad_number_df.select(
        *MESSAGE_ID_SCHEMA.names, "payload", struct("*").alias("entry")
    )
    repaired_df = (
        repair_deliveries(deliveries)
        .filter(isnull("reason") & salary_table.refused_field().isNull())
        .select(*INGESTED_SALARY_SCHEMA.names, "entry")
    )
    if not repaired_df.isEmpty():
        load_id = unique_name(REPLAY_LOAD_ID)
        _apply_replay(
            write_dataset(repaired_df, f"{wal_folder}/{load_id}"),
            load_id,
            quarantine,
            salary_table,
        )


def _apply_replay(
    repaired_df: DataFrame,
    load_id: str,
    quarantine: TableFiles,
    salary_table: AppendTable,
) -> None:
    salary_table.append(repaired_df, load_id)
    live_files = quarantine.live()
    quarantined_df = quarantine.read(live_files)
    replayed_df = quarantined_df.limit(0).unionByName(
        repaired_df.select("entry.*"), allowMissingColumns=True
    )
    remaining_count = quarantined_df.count() - replayed_df.count()
    quarantine.rewrite(
        live_files, quarantined_df.exceptAll(replayed_df), remaining_count, load_id
    )
