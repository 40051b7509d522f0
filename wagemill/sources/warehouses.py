"""Sinks for the warehouse load: a Spark catalog, a JDBC database or plain Parquet directories."""

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagemill.session import create_small_dataframe
from wagemill.sources.files import escaped, glob_paths
from wagemill.sources.jdbc import Database

WriteMode = Literal["overwrite", "append"]


class Warehouse(Protocol):
    """A set of named tables."""

    def write(self, name: str, df: DataFrame, mode: WriteMode) -> None:
        """Overwrite the table with ``df`` or append to it, creating the table if needed."""

    def read(self, name: str) -> DataFrame:
        """Read the table with the schema reported by the warehouse."""

    def read_or_empty(self, name: str, table_schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``table_schema`` if it is missing."""


@dataclass(frozen=True)
class FolderWarehouse:
    """A warehouse with one Parquet directory per table."""

    spark: SparkSession
    folder: str

    def write(self, name: str, df: DataFrame, mode: WriteMode) -> None:
        df.write.parquet(f"{self.folder}/{name}", mode=mode)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(escaped(f"{self.folder}/{name}"))

    def read_or_empty(self, name: str, table_schema: StructType) -> DataFrame:
        paths = glob_paths(self.spark, f"{self.folder}/{name}")
        return self.spark.read.schema(table_schema).parquet(*map(escaped, paths))


@dataclass(frozen=True)
class CatalogWarehouse:
    """A warehouse backed by a session catalog namespace, using the default table format."""

    spark: SparkSession
    namespace: str

    @classmethod
    def create(
        cls, spark: SparkSession, namespace: str, folder: str
    ) -> "CatalogWarehouse":
        """Return a warehouse for ``namespace``, creating the namespace at ``folder`` if needed."""
        statement = f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {{folder}}"
        spark.sql(statement, folder=folder)
        return cls(spark, namespace)

    def write(self, name: str, df: DataFrame, mode: WriteMode) -> None:
        df.write.saveAsTable(f"{self.namespace}.{name}", mode=mode)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def read_or_empty(self, name: str, table_schema: StructType) -> DataFrame:
        exists = self.spark.catalog.tableExists(f"{self.namespace}.{name}")
        return (
            self.read(name)
            if exists
            else create_small_dataframe(self.spark, [], table_schema)
        )


@dataclass(frozen=True)
class JdbcWarehouse:
    """A warehouse backed by a JDBC database."""

    spark: SparkSession
    database: Database

    def write(self, name: str, df: DataFrame, mode: WriteMode) -> None:
        self.database.write(df, name, mode)

    def read(self, name: str) -> DataFrame:
        return self.database.read(self.spark, name)

    def read_or_empty(self, name: str, table_schema: StructType) -> DataFrame:
        self.database.write(
            create_small_dataframe(self.spark, [], table_schema), name, "ignore"
        )
        return self.read(name)
