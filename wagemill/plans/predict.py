"""Prediction job: reply to every request and log the scored ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from wagemill.functions.labels import first_matching_label
from wagemill.functions.numbers import parse_integer
from wagemill.models.scoring import RequestScorer, build_reply_json
from wagemill.schemas import (
    INT,
    PREDICTION_LOG_SCHEMA,
    PREDICTION_LOG_TEXT_LENGTH,
    REJECTED_REQUEST_SCHEMA,
    REPLY_SCHEMA,
    REQUEST_FIELDS,
)
from wagemill.session import materialize, run_concurrently
from wagemill.sources.tables import AppendTable, ParquetTable


@dataclass(frozen=True)
class PredictionTables:
    """Output tables. Every request gets a reply and a row in either the log or the quarantine."""

    replies: AppendTable
    log: AppendTable
    quarantine: AppendTable

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, reply_schema: StructType = REPLY_SCHEMA
    ) -> "PredictionTables":
        """Return the three output tables as Parquet tables under ``folder``."""
        return cls(
            replies=ParquetTable(spark, f"{folder}/replies", reply_schema),
            log=ParquetTable(spark, f"{folder}/prediction_log", PREDICTION_LOG_SCHEMA),
            quarantine=ParquetTable(
                spark, f"{folder}/rejected_requests", REJECTED_REQUEST_SCHEMA
            ),
        )


def conform_to_log_schema(scored_df: DataFrame) -> DataFrame:
    """Cast raw request values to the log schema and add a ``reason`` for rows that can't be logged.

    The log is stricter than the model: a ratio of ``abc`` is scored as 0 but is not an integer.
    """
    int_columns, error_conditions = {}, {}
    for name in REQUEST_FIELDS:
        raw_value = col(name)
        if PREDICTION_LOG_SCHEMA[name].dataType == INT:
            int_columns[name] = parse_integer(raw_value, INT)
            error_conditions[f"Not an integer: {name}"] = (
                raw_value.isNotNull() & int_columns[name].isNull()
            )
        else:
            error_conditions[f"Too long: {name}"] = (
                length(raw_value) > PREDICTION_LOG_TEXT_LENGTH
            )
    reason = coalesce("error", first_matching_label(error_conditions))
    return scored_df.withColumns({**int_columns, "reason": reason})


def score_and_log(
    requests: DataFrame, scorer: RequestScorer, tables: PredictionTables, load_id: str
) -> None:
    """Score a micro-batch once and write all three tables. Invalid requests never raise."""
    outcomes = _compute_outcomes(requests, scorer, tables.log).persist()
    try:
        _write_outcomes(outcomes, tables, load_id)
    finally:
        outcomes.unpersist()


def predict_batch(
    requests: DataFrame, scorer: RequestScorer, tables: PredictionTables, run_id: str
) -> None:
    """Score a table of requests, creating the log if absent. Retries must reuse ``run_id``.

    Unlike a micro-batch, a table may be too large to cache, so its outcomes are checkpointed.
    """
    tables.log.create_if_absent()
    _write_outcomes(
        materialize(_compute_outcomes(requests, scorer, tables.log)), tables, run_id
    )


def _compute_outcomes(
    requests: DataFrame, scorer: RequestScorer, log: AppendTable
) -> DataFrame:
    rejection_reason = concat(lit("Does not fit: "), log.refused_field())
    return (
        conform_to_log_schema(scorer.answer(requests))
        .withColumn("reason", coalesce("reason", rejection_reason))
        .select(
            "request_id",
            "received_at",
            *PREDICTION_LOG_SCHEMA.names,
            "error",
            "reason",
            when(isnull("error"), scorer.kind).alias("model_kind"),
            when(isnotnull("reason"), col("body")).alias("body"),
        )
    )


def _write_outcomes(
    outcomes: DataFrame, tables: PredictionTables, load_id: str
) -> None:
    is_loggable = isnull("reason")
    replies = outcomes.withColumns({"reply": build_reply_json(), "logged": is_loggable})
    # Write the log first so that no reply is marked as logged before its log entry exists.
    tables.log.append(outcomes.filter(is_loggable), load_id)
    run_concurrently(
        outcomes.sparkSession,
        lambda: tables.replies.append(replies, load_id),
        lambda: tables.quarantine.append(outcomes.filter(~is_loggable), load_id),
    )
