"""Daily extract: write three Parquet snapshots from the salary table and the prediction log."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from wagemill.operators.cleaning import (
    cast_to_schema,
    drop_incomplete,
    rename_by_position,
    require_non_empty,
)
from wagemill.operators.summary import dollar_total, summarize_pay
from wagemill.schemas import (
    LONG,
    PREDICTION_LOG_SCHEMA,
    PREDICTION_SNAPSHOT_SCHEMA,
    SALARY_FIELDS,
    SALARY_SNAPSHOT_SCHEMA,
)
from wagemill.session import run_concurrently
from wagemill.sources.files import write_dataset

SALARIES = "all_data"
PREDICTIONS = "prediction_data"
SUMMARY = "transformed_data"

# The column of each snapshot that is summed as a control total for reconciliation between stages.
DOLLAR_COLUMNS = {
    SALARIES: "salary_in_usd",
    PREDICTIONS: "predicted_salary",
    SUMMARY: "average_salary",
}


@dataclass(frozen=True)
class Snapshot:
    """A written snapshot, with the input and output row counts observed during the write."""

    name: str
    rows: DataFrame
    input_rows: int
    output_rows: int


def clean_salaries(salary_table: DataFrame) -> DataFrame:
    """Rename salary columns by position, cast to the snapshot schema and drop incomplete rows."""
    return drop_incomplete(
        cast_to_schema(
            rename_by_position(salary_table, SALARY_FIELDS), SALARY_SNAPSHOT_SCHEMA
        )
    )


def clean_predictions(prediction_log: DataFrame) -> DataFrame:
    """Rename log columns by position, cast to the snapshot schema and drop incomplete rows."""
    renamed_df = rename_by_position(prediction_log, PREDICTION_LOG_SCHEMA.names)
    return drop_incomplete(cast_to_schema(renamed_df, PREDICTION_SNAPSHOT_SCHEMA))


def write_salary_snapshot(salary_table: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``all_data``. If no row is complete, raise and keep the existing snapshot."""
    _require_salaries(salary_table)
    return write_dataset(clean_salaries(salary_table), f"{folder}/{SALARIES}")


def write_prediction_snapshot(prediction_log: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``prediction_data``. If the log is empty, raise and keep the existing snapshot."""
    _require_predictions(prediction_log)
    return write_dataset(clean_predictions(prediction_log), f"{folder}/{PREDICTIONS}")


def write_snapshots(
    salary_table: DataFrame, prediction_log: DataFrame, folder: str
) -> dict[str, Snapshot]:
    """Overwrite all three snapshots under ``folder``.

    The summary is computed from the written ``all_data``, so the two stay consistent while the
    salary table grows. An empty prediction log fails the job, but only after both are written.

    Input counts include incomplete rows, so unlike the single-snapshot writers, this cannot push
    the completeness filter down to the source.
    """

    def write_salaries_and_summary() -> list[Snapshot]:
        _require_salaries(salary_table)
        salary_snapshot = _write_cleaned_snapshot(
            SALARIES, salary_table, clean_salaries, folder
        )
        return [salary_snapshot, _write_summary(salary_snapshot, folder)]

    def write_predictions() -> list[Snapshot]:
        _require_predictions(prediction_log)
        return [
            _write_cleaned_snapshot(
                PREDICTIONS, prediction_log, clean_predictions, folder
            )
        ]

    results = run_concurrently(
        salary_table.sparkSession, write_salaries_and_summary, write_predictions
    )
    return {snapshot.name: snapshot for snapshots in results for snapshot in snapshots}


def describe_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return one row per snapshot, with the row count and control total of its written files."""
    stats_dfs = [
        snapshot.rows.agg(
            lit(snapshot.name).alias("snapshot_name"),
            lit(snapshot.input_rows).cast(LONG).alias("input_rows"),
            count("*").alias("written_rows"),
            dollar_total(DOLLAR_COLUMNS[snapshot.name]),
        )
        for snapshot in snapshots
    ]
    return reduce(DataFrame.unionByName, stats_dfs)


def _require_salaries(salary_table: DataFrame) -> None:
    require_non_empty(clean_salaries(salary_table), "complete salary rows")


def _require_predictions(prediction_log: DataFrame) -> None:
    require_non_empty(prediction_log, "logged predictions")


def _write_cleaned_snapshot(
    name: str,
    source: DataFrame,
    clean_fn: Callable[[DataFrame], DataFrame],
    folder: str,
) -> Snapshot:
    """Write a cleaned snapshot, observing counts to avoid a rescan that could see different rows."""
    input_metrics = Observation()
    output_metrics = Observation()
    written_df = write_dataset(
        _observe_row_count(
            clean_fn(_observe_row_count(source, input_metrics)), output_metrics
        ),
        f"{folder}/{name}",
    )
    return Snapshot(
        name, written_df, input_metrics.get["rows"], output_metrics.get["rows"]
    )


def _write_summary(salary_snapshot: Snapshot, folder: str) -> Snapshot:
    output_metrics = Observation()
    written_df = write_dataset(
        _observe_row_count(summarize_pay(salary_snapshot.rows), output_metrics),
        f"{folder}/{SUMMARY}",
    )
    return Snapshot(
        SUMMARY, written_df, salary_snapshot.output_rows, output_metrics.get["rows"]
    )


def _observe_row_count(df: DataFrame, observation: Observation) -> DataFrame:
    return df.observe(observation, count("*").alias("rows"))
