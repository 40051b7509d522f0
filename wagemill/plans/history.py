"""SCD Type 2 history of each role's pay metrics, for point-in-time queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    isnull,
    lead,
    lit,
)

from wagemill.errors import JobError
from wagemill.functions.times import to_utc_date
from wagemill.operators.cleaning import complete_salaries
from wagemill.operators.lookup import Lookup
from wagemill.operators.messages import extract_valid_salaries
from wagemill.operators.summary import PAY_TOTALS_SCHEMA, pay_totals
from wagemill.schemas import (
    DATE,
    DOUBLE,
    LONG,
    ROLE_COLUMNS,
    SALARY,
    select_fields,
    schema,
)
from wagemill.session import materialize_and_observe, create_small_dataframe
from wagemill.sources.tables import KeyedTable

_VERSION_SCHEMA = schema(
    select_fields(SALARY, *ROLE_COLUMNS),
    valid_from=DATE,
    valid_to=DATE,
    average_salary=DOUBLE,
    remote_ratio_mean=DOUBLE,
    total_jobs=LONG,
)
_VERSION_KEY = (*ROLE_COLUMNS, "valid_from")
_DAILY_TOTALS_SCHEMA = schema(
    **{f"day_{field.name}": field.dataType for field in PAY_TOTALS_SCHEMA}
)
_OFFSETS_SCHEMA = schema(topic_partition=LONG, last_offset=LONG)


class SummaryHistory:
    """Pay history with one version per role and UTC delivery date, valid until the role's next version.

    Each version also stores its daily totals, so late-arriving data can restate later versions
    without rescanning old rows. A load is committed by its final write, which saves its offsets.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        table_schema = schema(_VERSION_SCHEMA, _DAILY_TOTALS_SCHEMA)
        self._versions = KeyedTable(
            spark, f"{folder}/versions", table_schema, _VERSION_KEY
        )
        self._progress = KeyedTable(
            spark, f"{folder}/progress", _OFFSETS_SCHEMA, ["topic_partition"]
        )

    def open(self, salaries: DataFrame) -> None:
        """Create a baseline version with a null ``valid_from`` for each role. Later calls are no-ops."""
        if self._progress.version() is None:
            baseline_df = complete_salaries(salaries).withColumn(
                "valid_from", lit(None).cast(DATE)
            )
            self._restate(baseline_df.groupBy(*_VERSION_KEY).agg(*pay_totals()), load=0)
            self._progress.upsert(
                create_small_dataframe(salaries.sparkSession, [], _OFFSETS_SCHEMA), 0
            )

    def add(self, deliveries: DataFrame) -> None:
        """Add the valid deliveries after each partition's committed offset, without deduplicating.

        Offsets must increase between loads, but dates may be out of order. Replaying a load is a no-op.
        """
        load = self._next_load()
        joined_df = Lookup.of(self._progress.read()).attach_to(
            deliveries, ["topic_partition"]
        )
        new_df = joined_df.filter(
            isnull("last_offset") | (col("msg_offset") > col("last_offset"))
        )
        new_totals_df, group_count = materialize_and_observe(
            extract_valid_salaries(new_df)
            .groupBy(
                *ROLE_COLUMNS,
                to_utc_date(col("sent_at")).alias("valid_from"),
                "topic_partition",
            )
            .agg(*pay_totals(), F.max("msg_offset").alias("msg_offset")),
            count("*"),
        )
        if group_count:
            self._restate(new_totals_df, load)
            offsets_df = new_totals_df.groupBy("topic_partition").agg(
                F.max("msg_offset").alias("last_offset")
            )
            self._progress.upsert(offsets_df, load)

    def read(self) -> DataFrame:
        """Return all committed versions. ``valid_to`` is exclusive, and null for current versions."""
        return self._versions.read(before=self._next_load()).select(
            *_VERSION_SCHEMA.names
        )

    def as_of(self, day: date) -> DataFrame:
        """Return the summary as of the end of a UTC day, with one row per role known by then."""
        has_started = isnull("valid_from") | (col("valid_from") <= day)
        not_expired = isnull("valid_to") | (col("valid_to") > day)
        return (
            self.read().filter(has_started & not_expired).drop("valid_from", "valid_to")
        )

    def _next_load(self) -> int:
        last_load = self._progress.version()
        if last_load is None:
            raise JobError(f"no history has been opened in {self._versions.folder}")
        return last_load + 1

    def _restate(self, new_totals_df: DataFrame, load: int) -> None:
        """Upsert the versions that ``new_totals_df`` creates, closes or updates."""
        stored_df = (
            self._versions.read(before=load)
            .join(
                new_totals_df.select(*ROLE_COLUMNS).distinct(),
                list(ROLE_COLUMNS),
                "left_semi",
            )
            .select(
                *_VERSION_KEY,
                *(col(f"day_{name}").alias(name) for name in PAY_TOTALS_SCHEMA.names),
            )
        )
        daily_totals_df = (
            stored_df.withColumn("is_new", lit(False))
            .unionByName(
                new_totals_df.select(*stored_df.columns, lit(True).alias("is_new"))
            )
            .groupBy(*_VERSION_KEY)
            .agg(
                *(F.sum(name).alias(f"day_{name}") for name in PAY_TOTALS_SCHEMA.names),
                bool_or("is_new").alias("is_new"),
            )
        )
        # Window partitions stay small even for skewed roles: each has at most one version per day.
        role_window = Window.partitionBy(*ROLE_COLUMNS).orderBy(
            asc_nulls_first("valid_from")
        )
        total_jobs, usd_sum, remote_sum = (
            F.sum(name).over(role_window) for name in _DAILY_TOTALS_SCHEMA.names
        )
        lookahead_window = role_window.rowsBetween(Window.unboundedPreceding, 1)
        versions_df = daily_totals_df.withColumns(
            {
                "valid_to": lead("valid_from").over(role_window),
                "average_salary": usd_sum / total_jobs,
                "remote_ratio_mean": remote_sum / total_jobs,
                "total_jobs": total_jobs,
                "has_changed": bool_or("is_new").over(lookahead_window),
            }
        )
        self._versions.upsert(versions_df.filter("has_changed"), load)
