"""Update the summary and snapshot incrementally, processing only new rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from wagemill.operators.cleaning import complete_salaries
from wagemill.operators.summary import PAY_TOTALS_SCHEMA, pay_totals
from wagemill.schemas import (
    LONG,
    ROLE_COLUMNS,
    SALARY,
    SALARY_SNAPSHOT_SCHEMA,
    select_fields,
    schema,
)
from wagemill.sources.tables import KeyedTable, PartitionedTable


class RunningSummary:
    """Pay totals per level and title, stored in ``folder``.

    The table version is the high-water mark: the highest ``row_id`` processed. Totals and progress
    are therefore committed in a single write and cannot get out of sync.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        table_schema = schema(
            select_fields(SALARY, *ROLE_COLUMNS), PAY_TOTALS_SCHEMA, last_row_id=LONG
        )
        self._totals = KeyedTable(spark, folder, table_schema, ROLE_COLUMNS)

    def merge(self, salaries: DataFrame) -> bool:
        """Merge rows above the high-water mark into the totals and return whether there were any.

        ``salaries`` may be an increment or the full table, since the ``row_id`` predicate is
        pushed down to the scan. Rows must become visible in ``row_id`` order.
        """
        high_water_mark = self._totals.version()
        new_df = (
            salaries
            if high_water_mark is None
            else salaries.filter(col("row_id") > high_water_mark)
        )
        max_row_id = new_df.agg(F.max("row_id")).first()[0]
        if max_row_id is None:
            return False

        new_totals_df = (
            complete_salaries(new_df.filter(col("row_id") <= max_row_id))
            .groupBy(*ROLE_COLUMNS)
            .agg(*pay_totals(), F.max("row_id").alias("last_row_id"))
        )
        stored_df = self._totals.read()
        updates_df = new_totals_df.join(stored_df, list(ROLE_COLUMNS), "left").select(
            *ROLE_COLUMNS,
            *(
                (new_totals_df[name] + coalesce(stored_df[name], lit(0))).alias(name)
                for name in PAY_TOTALS_SCHEMA.names
            ),
            new_totals_df["last_row_id"],
        )
        self._totals.upsert(updates_df, max_row_id)
        return True

    def read(self) -> DataFrame:
        """Return each group's means, job count and last merged row ID."""
        return self._totals.read().select(
            *ROLE_COLUMNS,
            (col("usd_sum") / col("total_jobs")).alias("average_salary"),
            (col("remote_sum") / col("total_jobs")).alias("remote_ratio_mean"),
            "total_jobs",
            "last_row_id",
        )


class YearlySnapshot:
    """Salary snapshot partitioned by ``work_year``, so late-arriving rows are cheap to append."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = PartitionedTable(
            spark, folder, SALARY_SNAPSHOT_SCHEMA, "work_year"
        )

    def add(self, salaries: DataFrame, load_id: str) -> None:
        """Append complete rows to their year partitions. Idempotent per ``load_id``."""
        self._table.append(complete_salaries(salaries), load_id)

    def read(self) -> DataFrame:
        """Return all rows in the snapshot."""
        return self._table.read().drop("load_id")

    def effect_of(self, load_id: str) -> DataFrame:
        """Return each year's stored row counts with and without the given load, and its mean salary."""
        is_from_load = col("load_id") == load_id
        return (
            self._table.read()
            .groupBy("work_year")
            .agg(
                count_if(~is_from_load).alias("rows_before"),
                count_if(is_from_load).alias("rows_added"),
                count("*").alias("rows_after"),
                avg("salary_in_usd").alias("average_salary"),
            )
        )
