"""Open topics, tables and warehouses from location strings passed on the command line."""

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagemill.errors import JobError
from wagemill.sources.jdbc import Database, JdbcTable
from wagemill.sources.tables import AppendTable, ParquetTable, read_parquet_table
from wagemill.sources.topics import FolderTopic, KafkaTopic, Topic
from wagemill.sources.warehouses import (
    CatalogWarehouse,
    FolderWarehouse,
    JdbcWarehouse,
    Warehouse,
)

# Credentials come from the environment to keep them out of process lists and shell history.
_CREDENTIAL_ENV_VARS = {"user": "WAGEMILL_DB_USER", "password": "WAGEMILL_DB_PASSWORD"}


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic from ``kafka://HOST:PORT[,HOST:PORT]/TOPIC`` or a folder path."""
    uri = urlparse(location)
    if uri.scheme == "kafka":
        return KafkaTopic(spark, uri.netloc, uri.path.strip("/"))
    return FolderTopic(spark, location)


def open_table(
    spark: SparkSession, location: str, table_schema: StructType
) -> AppendTable:
    """Open a table from ``jdbc:...#TABLE[:SPLIT_COLUMN]`` or a folder path."""
    if not location.startswith("jdbc:"):
        return ParquetTable(spark, location, table_schema)
    database, table_name, split_column = _parse_jdbc_location(location)
    return JdbcTable(spark, database, table_name, table_schema, split_column)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a table with its stored schema. Accepts the same locations as ``open_table``."""
    if not location.startswith("jdbc:"):
        return read_parquet_table(spark, location)
    database, table_name, split_column = _parse_jdbc_location(location)
    return database.read(spark, table_name, split_column)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open a warehouse from ``jdbc:...``, ``catalog:NAMESPACE`` or a folder path."""
    if location.startswith("jdbc:"):
        return JdbcWarehouse(spark, _database_from_url(location))
    if location.startswith("catalog:"):
        return CatalogWarehouse(spark, location.removeprefix("catalog:"))
    return FolderWarehouse(spark, location)


def _parse_jdbc_location(location: str) -> tuple[Database, str, str | None]:
    url, separator, table_spec = location.rpartition("#")
    if not separator:
        raise JobError("a database table is written as jdbc:...#TABLE")
    table_name, _, split_column = table_spec.partition(":")
    return _database_from_url(url), table_name, split_column or None


def _database_from_url(url: str) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(url, credentials)
