"""Aggregations over the salary topic and the request stream, written with ``start_upserts``.

None uses a watermark, since late data must always be counted. State is one small row per group,
the same size as the stored table. Each aggregation also works on a batch DataFrame.
"""

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, window

from wagemill.functions.labels import map_company_region
from wagemill.models.encoders import UNKNOWN_LABEL
from wagemill.models.features import INPUT_PREFIX
from wagemill.models.scoring import Scorer
from wagemill.operators.cleaning import is_complete
from wagemill.operators.messages import parse_deliveries, extract_valid_salaries
from wagemill.operators.summary import PAY_TOTALS_SCHEMA, merge_pay_totals, pay_totals
from wagemill.schemas import (
    DOUBLE,
    ENCODED_FEATURES,
    LONG,
    ROLE_COLUMNS,
    SALARY,
    SUMMARY_SNAPSHOT_SCHEMA,
    TEXT,
    TIMESTAMP,
    select_fields,
    schema,
)
from wagemill.session import run_concurrently
from wagemill.sources.tables import KeyedTable

_ROLE_AND_SIZE_KEYS = (*ROLE_COLUMNS, "company_size")


def aggregate_topic_totals(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate pay totals over valid deliveries, including duplicates, for a ``TopicSummary``.

    Company size is a grouping key because aggregating it would require sorting all deliveries.
    """
    return (
        extract_valid_salaries(deliveries_df)
        .groupBy(*_ROLE_AND_SIZE_KEYS)
        .agg(*pay_totals())
    )


class TopicSummary:
    """The pay summary table and the partial aggregates it is derived from."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        totals_schema = schema(
            select_fields(SALARY, *_ROLE_AND_SIZE_KEYS), PAY_TOTALS_SCHEMA
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totals", totals_schema, _ROLE_AND_SIZE_KEYS
        )
        self._summary = KeyedTable(
            spark, f"{folder}/roles", SUMMARY_SNAPSHOT_SCHEMA, ROLE_COLUMNS
        )

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert changed ``aggregate_topic_totals`` rows and update the affected role summaries."""
        changes_df.persist()
        unchanged_totals_df = (
            self._totals.read(before=version)
            .join(changes_df, list(ROLE_COLUMNS), "left_semi")
            .join(changes_df, list(_ROLE_AND_SIZE_KEYS), "left_anti")
        )
        summary_df = (
            changes_df.unionByName(unchanged_totals_df)
            .groupBy(*ROLE_COLUMNS)
            .agg(*merge_pay_totals(), F.min("company_size").alias("company_size"))
        )
        try:
            run_concurrently(
                changes_df.sparkSession,
                partial(self._totals.upsert, changes_df, version),
                partial(self._summary.upsert, summary_df, version),
            )
        finally:
            changes_df.unpersist()

    def read(self) -> DataFrame:
        """Return one summary row per experience level and job title."""
        return self._summary.read()


def compute_hourly_health(deliveries_df: DataFrame) -> DataFrame:
    """Count total, rejected, incomplete and usable deliveries per UTC hour of ``sent_at``."""
    accepted = col("reason").isNull()
    complete = is_complete(SALARY)
    return (
        parse_deliveries(deliveries_df)
        .groupBy(window("sent_at", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            count_if(~accepted).alias("rejected"),
            count_if(accepted & ~complete).alias("incomplete"),
            count_if(accepted & complete).alias("usable"),
        )
    )


def get_hourly_health_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table for ``compute_hourly_health``."""
    table_schema = schema(
        hour_start=TIMESTAMP,
        deliveries=LONG,
        rejected=LONG,
        incomplete=LONG,
        usable=LONG,
    )
    return KeyedTable(spark, folder, table_schema, ["hour_start"])


def aggregate_prediction_windows(requests_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute prediction counts and statistics per region over 24-hour windows sliding by 6 hours."""
    unknown_conditions = [
        col(INPUT_PREFIX + name) == UNKNOWN_LABEL for name in ENCODED_FEATURES
    ]
    return (
        scorer.scored_requests(requests_df)
        .select(
            "received_at",
            "predicted_salary",
            map_company_region(col("company_location")).alias("company_region"),
            reduce(operator.or_, unknown_conditions).alias("has_unknown_label"),
        )
        .groupBy(window("received_at", "24 hours", "6 hours"), "company_region")
        .agg(
            count("*").alias("predictions"),
            avg("predicted_salary").alias("average_prediction"),
            F.min("predicted_salary").alias("min_prediction"),
            F.max("predicted_salary").alias("max_prediction"),
            count_if("has_unknown_label").alias("with_unknown_label"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


def get_prediction_windows_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table for ``aggregate_prediction_windows``."""
    table_schema = schema(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        company_region=TEXT,
        predictions=LONG,
        average_prediction=DOUBLE,
        min_prediction=DOUBLE,
        max_prediction=DOUBLE,
        with_unknown_label=LONG,
    )
    return KeyedTable(spark, folder, table_schema, ["window_start", "company_region"])
