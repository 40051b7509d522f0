"""Relational database tables, read and written by the executors over JDBC."""

import hashlib
import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, length, lit
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from wagemill.errors import JobError
from wagemill.functions.labels import first_matching_label
from wagemill.functions.numbers import finite_or_null
from wagemill.operators.columns import column_named
from wagemill.schemas import METADATA_COLUMNS, DOUBLE, LONG, schema
from wagemill.session import (
    materialize,
    is_local_mode,
    new_scratch_path,
    create_small_dataframe,
)

JDBC_URL_KEY = "spark.wagemill.jdbc.url"
JDBC_CONNECTIONS_KEY = "spark.wagemill.jdbc.connections"

_DEFAULT_CONNECTIONS = 8
_JDBC_BATCH_SIZE = 10_000
_BINS_PER_CONNECTION = 256
_MAX_BINNED_VALUE = 2**63 - 1
_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_LOADS_SCHEMA = schema(load_id=LONG, load_rows=LONG)


class _ValueRange(NamedTuple):
    low: int
    high: int
    rows: int


class _ReadPartition(NamedTuple):
    rows: int
    condition: str


@dataclass(frozen=True)
class Database:
    """Database connection settings. ``properties`` holds credentials and other JDBC options.

    A read or write uses as many connections as ``spark.wagemill.jdbc.connections`` allows.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    identifier_quote: str = '"'

    def select(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table or subquery over a single connection, or one per predicate if given."""
        options = {"fetchsize": str(_JDBC_BATCH_SIZE), **self.properties}
        return spark.read.jdbc(
            self.url, source, predicates=predicates, properties=options
        )

    def read(
        self, spark: SparkSession, table: str, split_column: str | None = None
    ) -> DataFrame:
        """Read a full table in partitions of roughly equal row count.

        The read is partitioned by the numeric ``split_column``. By default, the numeric column
        with the highest cardinality is used, and skewed values are split by the next highest.
        """
        table_df = self.select(spark, table)
        columns = (
            [_resolve_column_name(table_df, split_column)]
            if split_column
            else _numeric_columns_by_cardinality(table_df)
        )
        quoted_columns = [
            f"{self.identifier_quote}{name}{self.identifier_quote}" for name in columns
        ]
        full_table = _ReadPartition(self.count(spark, table), "1 = 1")
        num_connections = get_connection_limit(spark)
        partitions = self._divide(
            spark,
            table,
            full_table,
            quoted_columns,
            full_table.rows / num_connections / 2,
        )
        return self.select(
            spark, table, _build_balanced_predicates(partitions, num_connections)
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        return self.select(
            spark, f"(SELECT COUNT(*) AS row_total FROM {table}) counted"
        ).first()[0]

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        """Write ``df`` to ``table`` in batches."""
        options = {
            "batchsize": str(_JDBC_BATCH_SIZE),
            "numPartitions": str(get_connection_limit(df.sparkSession)),
            **self.properties,
        }
        nullify_non_finite(df).write.jdbc(self.url, table, mode, options)

    def connect(self, spark: SparkSession) -> AbstractContextManager[JavaObject]:
        """Open an auto-commit ``java.sql.Connection`` on the Spark driver."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Run a statement that Spark cannot express, such as one that declares a constraint."""
        with self.connect(spark) as connection:
            connection.createStatement().execute(statement)

    def _divide(
        self,
        spark: SparkSession,
        table: str,
        partition: _ReadPartition,
        columns: Sequence[str],
        max_rows: float,
    ) -> list[_ReadPartition]:
        """Split ``partition`` into partitions of at most ``max_rows`` rows, where the columns allow.

        Spark's built-in partitioning uses equal-width ranges, so one large gap in the values would
        send nearly all rows through a single connection. Instead, the database counts rows per bin,
        and oversized bins are split again.
        """
        if partition.rows <= max(max_rows, 1) or not columns:
            return [partition]
        column, *remaining_columns = columns
        num_bins = _BINS_PER_CONNECTION * get_connection_limit(spark)

        def count_per_bin(low: int, end: int, bin_expr: str) -> list[_ValueRange]:
            query = (
                "(SELECT MIN(v) AS low_value, MAX(v) AS high_value, COUNT(*) AS row_total FROM"
                f" (SELECT {column} AS v, {bin_expr} AS b FROM {table} WHERE {partition.condition}"
                f" AND {column} >= {low} AND {column} < {end}) binned GROUP BY b) spans"
            )
            rows = self.select(spark, query).collect()
            return sorted(_ValueRange(*map(math.floor, row)) for row in rows)

        pending = count_per_bin(-_MAX_BINNED_VALUE, _MAX_BINNED_VALUE, "0")
        ranges = []
        while pending:
            value_range = pending.pop(0)
            if value_range.rows > max_rows and value_range.low < value_range.high:
                bin_width = math.ceil((value_range.high - value_range.low) / num_bins)
                subranges = count_per_bin(
                    value_range.low,
                    value_range.high + 1,
                    f"FLOOR({column} / {bin_width})",
                )
                if len(subranges) > 1:
                    pending[:0] = subranges
                    continue
            if ranges and ranges[-1].rows + value_range.rows <= max_rows:
                ranges[-1] = _ValueRange(
                    ranges[-1].low, value_range.high, ranges[-1].rows + value_range.rows
                )
            else:
                ranges.append(value_range)

        # The first and last ranges are unbounded to cover every value, even concurrent inserts.
        splits = [
            _ReadPartition(
                partition.rows - sum(value_range.rows for value_range in ranges),
                f"{column} IS NULL",
            )
        ]
        for index, value_range in enumerate(ranges or [_ValueRange(0, 0, 0)]):
            lower_bound = (
                f"{column} >= {value_range.low}" if index else f"{column} IS NOT NULL"
            )
            upper_bound = [
                f"{column} < {next_range.low}"
                for next_range in ranges[index + 1 : index + 2]
            ]
            splits.append(
                _ReadPartition(
                    value_range.rows, " AND ".join([lower_bound, *upper_bound])
                )
            )
        subpartitions = [
            _ReadPartition(row_count, f"{partition.condition} AND {predicate}")
            for row_count, predicate in splits
        ]
        nested_partitions = (
            self._divide(spark, table, subpartition, remaining_columns, max_rows)
            for subpartition in subpartitions
        )
        return list(chain.from_iterable(nested_partitions))


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.wagemill.jdbc.url``.

    If that is unset, a local-mode session gets a new embedded Derby database. It needs no server,
    but no other process can open it, so it cannot be used on a cluster.
    """
    url = spark.conf.get(JDBC_URL_KEY, None)
    if url is not None:
        return Database(url)
    scratch_uri = urlparse(new_scratch_path(spark, "database"))
    if not is_local_mode(spark) or scratch_uri.scheme not in ("", "file"):
        raise JobError(f"set {JDBC_URL_KEY} to a database that all executors can reach")
    return Database(f"jdbc:derby:{scratch_uri.path};create=true")


@dataclass(frozen=True)
class JdbcTable:
    """An ``AppendTable`` backed by a database table.

    Each task commits independently, so a failed append may leave a partial write. A table created
    by this class has a bigint ``load_id``, and each load is first recorded in the small table
    ``<name>_loads``. Only a load already recorded there checks for its existing rows and appends
    the missing ones. An existing table may lack ``load_id`` or any other metadata column; without
    ``load_id``, a retry appends every row again.

    If ``is_key`` marks ``split_column`` as a key, reads remove the duplicates left by a task that
    was retried because its executor was lost right after the commit. Deduplication needs a shuffle,
    so it is skipped when the table's row count matches its recorded loads. Without a key, such
    duplicates cannot be distinguished from legitimately identical rows.
    """

    spark: SparkSession
    database: Database
    name: str
    layout: StructType
    split_column: str | None = None
    is_key: bool = False

    def create_if_absent(self) -> None:
        self._existing(self.name, schema(self.layout, load_id=LONG))

    def append(self, df: DataFrame, load_id: str) -> None:
        table_df = self._existing(self.name, schema(self.layout, load_id=LONG))
        pending_df = nullify_non_finite(df.select(*self._columns_of(table_df)))
        if _has_load_ids(table_df):
            # A number can be compared and indexed in every database; unbounded text cannot.
            load_hash = int.from_bytes(
                hashlib.sha256(load_id.encode()).digest()[:8], signed=True
            )
            pending_df = self._begin_load(load_hash, pending_df).withColumn(
                "load_id", lit(load_hash)
            )
        self.database.write(pending_df, self.name, "append")

    def read(self) -> DataFrame:
        table_df = self.database.read(self.spark, self.name, self.split_column)
        df = table_df.select(*self._columns_of(table_df))
        return df.distinct() if self.is_key and self._may_hold_copies(table_df) else df

    def keys_near(
        self, df: DataFrame, group_column: str, position_column: str
    ) -> DataFrame:
        """Read the stored (group, position) integer keys within each group's range in ``df``."""
        columns = self.require_columns()
        quote = self.database.identifier_quote
        quoted_group, quoted_position = (
            f"{quote}{columns[name].name}{quote}"
            for name in (group_column, position_column)
        )
        ranges = (
            df.groupBy(group_column)
            .agg(F.min(position_column), F.max(position_column), F.count("*"))
            .collect()
        )
        partitions = [
            _ReadPartition(
                count,
                f"{quoted_group} = {value} AND {quoted_position} BETWEEN {low} AND {high}",
            )
            for value, low, high, count in ranges
        ]
        predicates = _build_balanced_predicates(
            partitions, get_connection_limit(self.spark)
        ) or ["1 = 0"]
        return self.database.select(self.spark, self.name, predicates).select(
            group_column, position_column
        )

    def refused_field(self) -> Column:
        """Return an expression naming the first field whose value the table would reject.

        Checks string lengths and integer ranges, but not constraints.
        """
        violations = {}
        for column in self._existing(
            self.name, schema(self.layout, load_id=LONG)
        ).schema:
            name = column.name.lower()
            varchar_type = column.metadata.get(_VARCHAR_METADATA_KEY)
            if name not in self.layout.names:
                continue
            if varchar_type:
                violations[name] = length(name) > int(
                    varchar_type.partition("(")[2].rstrip(")")
                )
            elif isinstance(column.dataType, IntegralType):
                violations[name] = (
                    isnotnull(name) & col(name).try_cast(column.dataType).isNull()
                )
        return first_matching_label(violations)

    def needs_single_insert(self) -> Column:
        """Return a predicate that matches rows certain to fail a bulk write.

        These rows have a value that does not fit its column or, on Derby, a null in a CHAR or
        VARCHAR column, which Spark sends as a CLOB.
        """
        fails_bulk_write = self.refused_field().isNotNull()
        if self.database.url.startswith("jdbc:derby:"):
            for name, column in self.require_columns().items():
                if _VARCHAR_METADATA_KEY in column.metadata:
                    fails_bulk_write |= isnull(name)
        return fails_bulk_write

    def require_columns(self) -> dict[str, StructField]:
        """Map each declared column to its field in the table. Raise if any column is missing."""
        table_schema = self.database.select(self.spark, self.name).schema
        fields_by_name = {column.name.lower(): column for column in table_schema}
        if missing_columns := [
            name for name in self.layout.names if name not in fields_by_name
        ]:
            raise JobError(f"the table {self.name} lacks the columns {missing_columns}")
        return {name: fields_by_name[name] for name in self.layout.names}

    def insert_statement(self) -> str:
        """Build a single-row ``INSERT`` with one placeholder per declared column, in order."""
        quote = self.database.identifier_quote
        quoted_columns = [
            f"{quote}{column.name}{quote}" for column in self.require_columns().values()
        ]
        placeholders = ", ".join("?" for _ in quoted_columns)
        return f"INSERT INTO {self.name} ({', '.join(quoted_columns)}) VALUES ({placeholders})"

    def _begin_load(self, load_hash: int, df: DataFrame) -> DataFrame:
        """Record a load and return the rows that no earlier attempt has written."""
        is_current_load = col("load_id") == load_hash
        if (
            self._existing(f"{self.name}_loads", _LOADS_SCHEMA)
            .filter(is_current_load)
            .isEmpty()
        ):
            load_record_df = create_small_dataframe(
                self.spark, [(load_hash, df.count())], _LOADS_SCHEMA
            )
            self.database.write(load_record_df, f"{self.name}_loads", "append")
            return df
        table_df = self.database.read(self.spark, self.name, self.split_column)
        return materialize(
            df.exceptAll(
                table_df.filter(is_current_load).select(*self._columns_of(table_df))
            )
        )

    def _may_hold_copies(self, table_df: DataFrame) -> bool:
        if not _has_load_ids(table_df):
            return True
        expected_count = (
            self._existing(f"{self.name}_loads", _LOADS_SCHEMA)
            .agg(F.sum("load_rows"))
            .first()[0]
        )
        return self.database.count(self.spark, self.name) != (expected_count or 0)

    def _existing(self, name: str, table_schema: StructType) -> DataFrame:
        self.database.write(
            create_small_dataframe(self.spark, [], table_schema), name, "ignore"
        )
        return self.database.select(self.spark, name)

    def _columns_of(self, table_df: DataFrame) -> list[Column]:
        missing_metadata = set(METADATA_COLUMNS) - set(map(str.lower, table_df.columns))
        selected_columns = [
            column for column in self.layout if column.name not in missing_metadata
        ]
        return [col(column.name).cast(column.dataType) for column in selected_columns]


def get_connection_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(JDBC_CONNECTIONS_KEY, str(_DEFAULT_CONNECTIONS)))


def _has_load_ids(table_df: DataFrame) -> bool:
    return "load_id" in map(str.lower, table_df.columns)


def _resolve_column_name(df: DataFrame, name: str) -> str:
    """Resolve a column name to the casing used by the database."""
    columns_by_lowercase = {column.lower(): column for column in df.columns}
    return name if name in df.columns else columns_by_lowercase.get(name.lower(), name)


def _numeric_columns_by_cardinality(df: DataFrame) -> list[str]:
    """Return the numeric columns by descending cardinality, estimated from the first rows."""
    names = [
        column.name for column in df.schema if isinstance(column.dataType, NumericType)
    ]
    sample_rows = df.select(*map(column_named, names)).take(_JDBC_BATCH_SIZE)
    return sorted(names, key=lambda name: -len({row[name] for row in sample_rows}))


def _build_balanced_predicates(
    partitions: list[_ReadPartition], num_connections: int
) -> list[str]:
    """Build one predicate per connection.

    Partitions are assigned, largest first, to the least loaded connection.
    """
    buckets: list[list[_ReadPartition]] = [[] for _ in range(num_connections)]
    for partition in sorted(partitions, reverse=True):
        min(
            buckets, key=lambda bucket: sum(assigned.rows for assigned in bucket)
        ).append(partition)
    return [
        " OR ".join(f"({partition.condition})" for partition in bucket)
        for bucket in buckets
        if bucket
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, since not every database can store them."""
    double_columns = [column.name for column in df.schema if column.dataType == DOUBLE]
    return df.withColumns({name: finite_or_null(col(name)) for name in double_columns})
