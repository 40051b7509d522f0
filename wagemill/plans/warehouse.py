"""Load staged Parquet datasets into warehouse tables, matching columns by name.

Rows that do not conform to a table's schema are written to ``<table>_quarantine``.
"""

from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, count, count_if, lit, struct
from pyspark.sql.types import StructType

from wagemill.errors import JobError, RowCountError
from wagemill.operators.conform import (
    SplitResult,
    conform_to_schema,
    first_invalid_field,
)
from wagemill.operators.summary import dollar_total
from wagemill.plans import snapshots
from wagemill.schemas import (
    BOOLEAN,
    LONG,
    TEXT,
    WAREHOUSE_PREDICTION_SCHEMA,
    WAREHOUSE_SALARY_SCHEMA,
    WAREHOUSE_SUMMARY_SCHEMA,
    schema,
)
from wagemill.session import run_concurrently, create_small_dataframe
from wagemill.sources.files import (
    list_dataset_folders,
    list_parquet_files,
    qualify_path,
    read_grouped_by_schema,
    read_dataset,
    count_rows_per_file,
    write_dataset,
)
from wagemill.sources.warehouses import Warehouse, WriteMode


class Table(NamedTuple):
    """A warehouse table and its source snapshot."""

    name: str
    layout: StructType
    snapshot: str


SALARY_TABLE = Table("salary_data", WAREHOUSE_SALARY_SCHEMA, snapshots.SALARIES)
PREDICTION_TABLE = Table(
    "prediction_data", WAREHOUSE_PREDICTION_SCHEMA, snapshots.PREDICTIONS
)
SUMMARY_TABLE = Table(
    "transformed_salary_data", WAREHOUSE_SUMMARY_SCHEMA, snapshots.SUMMARY
)
TABLES = (SALARY_TABLE, PREDICTION_TABLE, SUMMARY_TABLE)

_JOURNAL_SCHEMA = schema(
    entry=LONG, load_name=TEXT, finished=BOOLEAN, loaded=LONG, quarantined=LONG
)
_FILE_CLAIMS_SCHEMA = schema(load_number=LONG, staged_folder=TEXT, file_name=TEXT)


class TableLoadStats(NamedTuple):
    """Load statistics for one table, computed from the table after a refresh."""

    table: Table
    snapshot_rows: int
    table_rows: int
    quarantined_rows: int
    column_count: int
    null_cells: int
    usd_total: float


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the table that stores rows rejected from ``table_name``."""
    return f"{table_name}_quarantine"


def refresh_warehouse(
    spark: SparkSession, snapshot_folder: str, stage_folder: str, warehouse: Warehouse
) -> list[TableLoadStats]:
    """Stage each snapshot in its own folder, recreate its table and reconcile the row counts.

    All snapshots are located first, so a missing one fails the job before any table is replaced.
    """
    snapshot_dfs = [
        read_dataset(spark, f"{snapshot_folder}/{table.snapshot}") for table in TABLES
    ]
    refresh_tasks = [
        partial(_refresh_table, table, snapshot, stage_folder, warehouse)
        for table, snapshot in zip(TABLES, snapshot_dfs, strict=True)
    ]
    return run_concurrently(spark, *refresh_tasks)


def append_staged(
    spark: SparkSession,
    staged_folder: str,
    warehouse: Warehouse,
    table: Table,
    load_id: str,
) -> None:
    """Append all Parquet files in a staged folder to a table, regardless of their schemas.

    The journal table ``<table>_loads`` records each load's starting row counts and its completion.
    A retry with the same ``load_id`` uses them to run only the missing writes, and fails if the
    database partially committed a write. A new load cannot start until the previous one finishes.
    """
    split = _conform_files(spark, staged_folder, table.layout)
    _append_idempotent(
        split, warehouse, table, quarantine_table_name(table.name), load_id
    )


def append_new_files(
    spark: SparkSession, staged_folder: str, warehouse: Warehouse, table: Table
) -> int:
    """Append the Parquet files in a folder that have not been loaded yet, and return their count.

    Each file is identified by path and cast from its own schema. A load claims its files in the
    manifest ``<table>_files`` before writing, so an interrupted load resumes with the same files
    before newer ones are loaded. Rows that cannot be cast, including those with NaN or infinity,
    go to ``<table>_files_quarantine`` with their source file and a reason.
    """
    manifest_table = f"{table.name}_files"

    def load_files(load_number: int, folder: str, file_names: list[str]) -> None:
        source_file = col("_metadata.file_path").alias("staged_file")
        schema_groups = read_grouped_by_schema(
            spark, folder, [f"{folder}/{name}" for name in file_names]
        )
        split = _union_splits(
            [
                conform_to_schema(df, table.layout, source_file, finite_only=True)
                for df in schema_groups
            ]
        )
        reason = concat(lit("Cannot convert: "), "bad_field")
        split = split._replace(rejected=split.rejected.withColumn("reason", reason))
        _append_idempotent(
            split,
            warehouse,
            table,
            quarantine_table_name(manifest_table),
            f"{manifest_table}-{load_number}",
        )

    manifest_df = warehouse.read_or_empty(manifest_table, _FILE_CLAIMS_SCHEMA)
    last_load_number = manifest_df.agg(F.max("load_number")).first()[0] or 0
    journal_df = warehouse.read_or_empty(f"{table.name}_loads", _JOURNAL_SCHEMA)
    if (
        last_load_number
        and not journal_df.agg(
            _is_finished(f"{manifest_table}-{last_load_number}")
        ).first()[0]
    ):
        claims = manifest_df.filter(col("load_number") == last_load_number).collect()
        load_files(
            last_load_number,
            claims[0].staged_folder,
            [claim.file_name for claim in claims],
        )

    folder = unquote(qualify_path(spark, staged_folder))
    discovered_files = [
        (last_load_number + 1, folder, name)
        for name in list_parquet_files(spark, folder)
    ]
    new_files_df = create_small_dataframe(
        spark, discovered_files, _FILE_CLAIMS_SCHEMA
    ).join(manifest_df, ["staged_folder", "file_name"], "anti")
    claims = new_files_df.select(*_FILE_CLAIMS_SCHEMA.names).collect()
    if claims:
        file_names = [claim.file_name for claim in claims]
        # Fail on unreadable files, such as partial copies, before claiming them in the manifest.
        count_rows_per_file(spark, folder, file_names)
        warehouse.write(
            manifest_table,
            create_small_dataframe(spark, claims, _FILE_CLAIMS_SCHEMA).coalesce(1),
            "append",
        )
        load_files(last_load_number + 1, folder, file_names)
    return len(claims)


def _is_finished(load_id: str) -> Column:
    return bool_or((col("load_name") == load_id) & col("finished"))


def _append_idempotent(
    split: SplitResult,
    warehouse: Warehouse,
    table: Table,
    quarantine_table: str,
    load_id: str,
) -> None:
    spark = split.accepted.sparkSession
    dfs_by_table = dict(zip((table.name, quarantine_table), split, strict=True))
    journal_df = warehouse.read_or_empty(f"{table.name}_loads", _JOURNAL_SCHEMA)
    (already_finished, last_entry), *row_counts = run_concurrently(
        spark,
        journal_df.agg(
            _is_finished(load_id), F.max(struct(*_JOURNAL_SCHEMA.names))
        ).first,
        *(
            warehouse.read_or_empty(name, df.schema).count
            for name, df in dfs_by_table.items()
        ),
    )

    def write_journal_entry(*entry: object) -> None:
        warehouse.write(
            f"{table.name}_loads",
            create_small_dataframe(spark, [entry], _JOURNAL_SCHEMA),
            "append",
        )

    if already_finished:
        return
    entry_id = last_entry.entry + 1 if last_entry else 0
    if last_entry is None or last_entry.finished:
        write_journal_entry(entry_id, load_id, False, *row_counts)
        store(split, warehouse, table.name, "append", quarantine_table)
    elif last_entry.load_name != load_id:
        raise JobError(
            f"the load {last_entry.load_name} into {table.name} is unfinished; retry it first"
        )
    else:
        row_deltas = (
            row_counts[0] - last_entry.loaded,
            row_counts[1] - last_entry.quarantined,
        )
        for (name, df), row_delta in zip(dfs_by_table.items(), row_deltas, strict=True):
            if not row_delta:
                warehouse.write(name, df, "append")
            elif row_delta != df.count():
                raise RowCountError(
                    f"{name} has changed by {row_delta} rows since {load_id} began;"
                    f" put it right and drop {table.name}_loads"
                )
    write_journal_entry(entry_id + 1, load_id, True, None, None)


def combine_staged(
    spark: SparkSession,
    stage_folder: str,
    warehouse: Warehouse,
    table_name: str,
    target_schema: StructType,
) -> None:
    """Overwrite a table with the union of all staged datasets, adding a ``dataset_name`` column."""
    splits = []
    for dataset, folder in list_dataset_folders(spark, stage_folder).items():
        dataset_col = lit(dataset).alias("dataset_name")
        accepted_df, rejected_df = _conform_files(spark, folder, target_schema)
        splits.append(
            SplitResult(
                accepted_df.select(dataset_col, "*"),
                rejected_df.select(dataset_col, "*"),
            )
        )
    store(_union_splits(splits), warehouse, table_name, "overwrite")


def store(
    split: SplitResult,
    warehouse: Warehouse,
    table_name: str,
    mode: WriteMode,
    quarantine_table: str | None = None,
) -> None:
    """Write accepted rows to a table and rejected rows to its default or given quarantine table."""

    def write_rejected() -> None:
        # Checking for rejects scans only the cast columns; writing them would scan every column.
        rejected_df = (
            split.rejected.limit(0) if split.rejected.isEmpty() else split.rejected
        )
        warehouse.write(
            quarantine_table or quarantine_table_name(table_name), rejected_df, mode
        )

    write_accepted = partial(warehouse.write, table_name, split.accepted, mode)
    run_concurrently(split.accepted.sparkSession, write_accepted, write_rejected)


def _conform_files(
    spark: SparkSession, folder: str, target_schema: StructType
) -> SplitResult:
    return _union_splits(
        [
            conform_to_schema(df, target_schema)
            for df in read_grouped_by_schema(spark, folder)
        ]
    )


def _union_splits(splits: list[SplitResult]) -> SplitResult:
    return SplitResult(
        *(reduce(DataFrame.unionByName, dfs) for dfs in zip(*splits, strict=True))
    )


def _refresh_table(
    table: Table, snapshot: DataFrame, stage_folder: str, warehouse: Warehouse
) -> TableLoadStats:
    # Staging already reads every snapshot row, so observe both counts instead of rescanning.
    input_metrics = Observation()
    invalid_count = count(first_invalid_field(snapshot.schema, table.layout))
    observed_df = snapshot.observe(
        input_metrics, count("*").alias("rows"), invalid_count.alias("misfits")
    )
    staged_df = write_dataset(observed_df, f"{stage_folder}/{table.snapshot}")
    snapshot_rows = input_metrics.get["rows"]

    split = conform_to_schema(staged_df, table.layout)
    if not input_metrics.get["misfits"]:
        split = split._replace(rejected=split.rejected.limit(0))
    store(split, warehouse, table.name, "overwrite")

    loaded_df = warehouse.read(table.name)
    null_cells = sum(count_if(col(name).isNull()) for name in loaded_df.columns)
    usd_total = dollar_total(snapshots.DOLLAR_COLUMNS[table.snapshot])
    quarantined_rows, (table_rows, *table_metrics) = run_concurrently(
        snapshot.sparkSession,
        warehouse.read(quarantine_table_name(table.name)).count,
        loaded_df.agg(count("*"), null_cells, usd_total).first,
    )
    if table_rows + quarantined_rows != snapshot_rows:
        raise RowCountError(
            f"{table.name} has {table_rows} loaded and {quarantined_rows} quarantined rows,"
            f" but its snapshot has {snapshot_rows}"
        )
    return TableLoadStats(
        table,
        snapshot_rows,
        table_rows,
        quarantined_rows,
        len(loaded_df.columns),
        *table_metrics,
    )
