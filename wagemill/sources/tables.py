"""Parquet tables with idempotent writes.

A failed job or micro-batch is retried, possibly after writing partial output. Each write
therefore targets a directory named after its load ID or version, so a retry overwrites the
previous attempt instead of creating duplicates.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from wagemill.errors import EmptyInputError, JobError, RowCountError, StaleVersionError
from wagemill.schemas import METADATA_COLUMNS, LONG, TEXT, schema
from wagemill.session import create_small_dataframe
from wagemill.sources.files import (
    base_name,
    escaped,
    list_parquet_files,
    list_completed_datasets,
    glob_paths,
    read_grouped_by_schema,
    read_dataset,
    write_dataset,
)

_REPLACED_FILES_SCHEMA = schema(file_name=TEXT)


class AppendTable(Protocol):
    """An append-only table, such as the salary table, the prediction log or a quarantine table."""

    def create_if_absent(self) -> None:
        """Create the table with its declared schema if needed, preserving any existing rows."""

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append the table's columns from ``rows``. ``load_id`` must be stable across retries."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def refused_field(self) -> Column:
        """Return an expression naming the first column too narrow for its value, or null.

        The expression applies to rows in the declared schema.
        """


@dataclass(frozen=True)
class ParquetTable:
    """An ``AppendTable`` with one directory per load. Readers see only completed loads.

    Pre-existing Parquet files in the table directory stay in place and count as the initial load.
    """

    spark: SparkSession
    folder: str
    layout: StructType

    def create_if_absent(self) -> None:
        if not _loads(self.spark, self.folder) and not _list_unmanaged_parts(
            self.spark, self.folder
        ):
            self.append(create_small_dataframe(self.spark, [], self.layout), "created")

    def append(self, rows: DataFrame, load_id: str) -> None:
        if not _loads(self.spark, self.folder, validate_load_id(load_id)):
            write_dataset(
                _cast_to_table_schema(rows, self.layout),
                f"{self.folder}/load_id={load_id}",
            )

    def read(self) -> DataFrame:
        """Return all rows, preserving any wider column types from the initial load."""
        if (
            not _list_unmanaged_parts(self.spark, self.folder)
            and not self.files.rewrite_ids()
        ):
            return self.read_loads("*")
        stored_df = self.files.read()
        empty_df = create_small_dataframe(self.spark, [], self.layout)
        return _union_records(empty_df, stored_df, self.folder).select(
            *self.layout.names
        )

    def read_loads(self, pattern: str) -> DataFrame:
        """Read the files of the loads whose IDs match a glob pattern."""
        load_paths = _loads(self.spark, self.folder, pattern)
        return self.spark.read.schema(self.layout).parquet(*map(escaped, load_paths))

    def refused_field(self) -> Column:
        return lit(None).cast(TEXT)

    @property
    def files(self) -> "TableFiles":
        """The table's data files, for jobs that rewrite them."""
        return TableFiles(self.spark, self.folder)


@dataclass(frozen=True)
class TableFiles:
    """The data files of a plain Parquet dataset or ``ParquetTable``, as paths relative to its root.

    A rewrite is a load that replaces older files. It commits by writing a manifest of all replaced
    files and is invisible until then, so readers always see each row exactly once. Files are never
    deleted. Only one rewrite may run on a table at a time, alongside any number of appends.
    """

    spark: SparkSession
    folder: str

    def live(self) -> list[str]:
        """List the active data files."""
        existing_files, replaced_files = self._state()
        return sorted(existing_files - replaced_files)

    def replaced(self) -> list[str]:
        """List the replaced files, which are safe to delete. Their directories must be kept."""
        existing_files, replaced_files = self._state()
        return sorted(existing_files & replaced_files)

    def read(
        self, file_names: list[str] | None = None, file_column: str | None = None
    ) -> DataFrame:
        """Read the given files, or all active ones, optionally adding paths as ``file_column``."""
        managed_paths, unmanaged_paths = [], []
        for name in self.live() if file_names is None else file_names:
            (managed_paths if name.startswith("load_id=") else unmanaged_paths).append(
                f"{self.folder}/{name}"
            )
        path_columns = (
            [col("_metadata.file_path").alias(file_column)] if file_column else []
        )
        dfs = [
            df.select("*", *path_columns).drop("load_id")
            for paths in filter(None, [managed_paths, unmanaged_paths])
            for df in read_grouped_by_schema(self.spark, self.folder, paths)
        ]
        if not dfs:
            raise EmptyInputError(f"there is no finished load in {self.folder}")
        return reduce(partial(_union_records, folder=self.folder), dfs)

    def rewrite(
        self,
        file_names: list[str],
        rows: DataFrame,
        expected_count: int,
        rewrite_id: str,
    ) -> None:
        """Replace the given files with ``rows``, committing only if the row count is as expected."""
        sequence_number = len(self._rewrites())
        load_path = f"{self.folder}/load_id=_{sequence_number:08}-{validate_load_id(rewrite_id)}"
        written_count = write_dataset(rows, load_path).count()
        if written_count != expected_count:
            raise RowCountError(
                f"{load_path} has {written_count} rows instead of {expected_count}"
            )
        manifest = [(name,) for name in [*self.replaced(), *file_names]]
        write_dataset(
            create_small_dataframe(
                self.spark, manifest, _REPLACED_FILES_SCHEMA
            ).coalesce(1),
            f"{load_path}/_replaces",
        )

    def rewrite_ids(self) -> set[str]:
        """Return the IDs of the committed rewrites."""
        return {base_name(path).partition("-")[2] for path in self._rewrites()}

    def _rewrites(self) -> list[str]:
        manifest_paths = list_completed_datasets(
            self.spark, self.folder, "load_id=_*/_replaces"
        )
        return [path.removesuffix("/_replaces") for path in manifest_paths]

    def _state(self) -> tuple[set[str], set[str]]:
        """Return the existing files and the replaced files, both as of the same rewrite."""
        rewrite_paths = self._rewrites()
        data_paths = (
            rewrite_paths
            + _loads(self.spark, self.folder)
            + _list_unmanaged_parts(self.spark, self.folder)
        )
        existing_files = set(list_parquet_files(self.spark, self.folder, data_paths))
        if not rewrite_paths:
            return existing_files, set()
        manifest_glob = f"{escaped(rewrite_paths[-1])}/_replaces/*.parquet"
        manifest_df = self.spark.read.schema(_REPLACED_FILES_SCHEMA).parquet(
            manifest_glob
        )
        return existing_files, {row.file_name for row in manifest_df.collect()}


def read_parquet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a plain Parquet dataset, a ``ParquetTable`` or a mix of both, inferring the schema.

    Spark's built-in reader would include incomplete loads and replaced files, and skip plain files
    next to load directories.
    """
    if not glob_paths(spark, folder, "load_id=*"):
        return read_dataset(spark, folder)
    return TableFiles(spark, folder).read()


@dataclass(frozen=True)
class PartitionedTable:
    """An append-only table partitioned by ``partition_by`` and then by load ID."""

    spark: SparkSession
    folder: str
    layout: StructType
    partition_by: str

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append ``rows``, overwriting only the files from an earlier attempt at the same load.

        The rows are not repartitioned by the partition column first, since it may be skewed.
        """
        (
            _cast_to_table_schema(rows, self.layout)
            .withColumn("load_id", lit(validate_load_id(load_id)))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.folder,
                mode="overwrite",
                partitionBy=[self.partition_by, "load_id"],
            )
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read rows with their ``load_id``, pruning to any given ``partitions`` before file listing."""
        paths = glob_paths(self.spark, self.folder, f"{self.partition_by}=*")
        if partitions is not None:
            partition_names = {f"{self.partition_by}={value}" for value in partitions}
            paths = [path for path in paths if base_name(path) in partition_names]
        return _read_partitions(
            self.spark, self.folder, paths, schema(self.layout, load_id=TEXT)
        )


class _Version(NamedTuple):
    number: int
    is_whole: bool
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per ``key`` and increasing version numbers.

    An upsert writes only the changed rows, and a read returns the latest row for each key.
    A full snapshot is written after ``rewrite_after`` upserts to keep reads fast. Versions
    older than the latest snapshot are no longer read and can be expired.
    """

    spark: SparkSession
    folder: str
    layout: StructType
    key: Sequence[str]
    rewrite_after: int = 24

    def version(self) -> int | None:
        """Return the latest committed version number, or None for a new table."""
        return max((version.number for version in self._versions()), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table's state just prior to version ``before``."""
        return self._latest_rows(self._live_versions(before))

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or update one row per key. Retrying the latest version overwrites it."""
        self._refuse_stale(version)
        active_versions = self._live_versions(before=version)
        if len(active_versions) < self.rewrite_after:
            self._write(changes_df, version, is_whole=False)
            return
        history_df = self._history(active_versions).unionByName(
            _cast_to_table_schema(changes_df, self.layout).withColumn(
                "version", lit(version)
            )
        )
        self._write(self._latest_per_key(history_df), version, is_whole=True)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as a full snapshot, for changes that also delete keys."""
        self._refuse_stale(version)
        self._write(rows, version, is_whole=True)

    def _refuse_stale(self, version: int) -> None:
        latest = self.version()
        if latest is not None and version < latest:
            raise StaleVersionError(
                f"{self.folder} is at version {latest}, beyond {version}"
            )

    def _write(self, rows: DataFrame, version: int, is_whole: bool) -> None:
        scope = "whole" if is_whole else "changes"
        path = f"{self.folder}/version={version}/scope={scope}"
        write_dataset(_cast_to_table_schema(rows, self.layout), path)

    def _versions(self) -> list[_Version]:
        versions = []
        for path in list_completed_datasets(
            self.spark, self.folder, "version=*/scope=*"
        ):
            number, scope = re.search(r"/version=(-?\d+)/scope=(\w+)$", path).groups()
            versions.append(_Version(int(number), scope == "whole", path))
        return sorted(versions)

    def _live_versions(self, before: int | None) -> list[_Version]:
        versions = [v for v in self._versions() if before is None or v.number < before]
        snapshot_index = max(
            (i for i, v in enumerate(versions) if v.is_whole), default=0
        )
        return versions[snapshot_index:]

    def _history(self, versions: list[_Version]) -> DataFrame:
        paths = [version.folder for version in versions]
        return _read_partitions(
            self.spark, self.folder, paths, schema(self.layout, version=LONG)
        )

    def _latest_rows(self, versions: list[_Version]) -> DataFrame:
        history_df = self._history(versions)
        return (
            self._latest_per_key(history_df)
            if len(versions) > 1
            else history_df.drop("version")
        )

    def _latest_per_key(self, history: DataFrame) -> DataFrame:
        value_columns = [name for name in self.layout.names if name not in self.key]
        latest_values = [max_by(name, "version").alias(name) for name in value_columns]
        return history.groupBy(*self.key).agg(*latest_values).select(*self.layout.names)


def validate_load_id(load_id: str) -> str:
    """Return ``load_id`` if it is a safe directory name, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
        raise ValueError(
            f"a load id consists of letters, digits and _.- but got {load_id!r}"
        )
    return load_id


def _loads(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the paths of completed loads, excluding rewrites."""
    completed_paths = list_completed_datasets(spark, folder, f"load_id={pattern}")
    return [
        path for path in completed_paths if not base_name(path).startswith("load_id=_")
    ]


def _list_unmanaged_parts(spark: SparkSession, folder: str) -> list[str]:
    """List the Parquet files and partition directories that were not written by a load.

    Other subdirectories and files without an extension raise ``JobError``, as they may hold data.
    """
    data_paths = []
    for path in glob_paths(spark, folder, "[^._]*"):
        name = base_name(path)
        if "=" not in name and "." not in name:
            raise JobError(f"cannot tell whether {path} belongs to the table")
        if name.endswith(".parquet") or "=" in name:
            data_paths.append(path)
    return [
        entry for entry in data_paths if not base_name(entry).startswith("load_id=")
    ]


def _union_records(rows: DataFrame, more: DataFrame, folder: str) -> DataFrame:
    missing_columns = (
        set(rows.columns) - set(map(str.lower, more.columns)) - set(METADATA_COLUMNS)
    )
    if missing_columns:
        raise JobError(f"files in {folder} lack the columns {sorted(missing_columns)}")
    return rows.unionByName(more, allowMissingColumns=True)


def _cast_to_table_schema(rows: DataFrame, layout: StructType) -> DataFrame:
    """Select and cast the table's columns so that all of its files share one schema."""
    return rows.select(*layout.names).to(layout)


def _read_partitions(
    spark: SparkSession, root: str, folders: list[str], layout: StructType
) -> DataFrame:
    if not folders:
        return create_small_dataframe(spark, [], layout)
    reader = spark.read.schema(layout).option("basePath", root)
    return reader.parquet(*map(escaped, folders)).select(*layout.names)
