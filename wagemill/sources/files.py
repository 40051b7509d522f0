"""Read, write and list Parquet datasets on any file system that Spark supports."""

import posixpath
import re
from collections.abc import Collection
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wagemill.errors import EmptyInputError
from wagemill.session import new_scratch_path

_SUCCESS_MARKER = "_SUCCESS"
_NO_DATA_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def escaped(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str = "") -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob, or ``folder`` if none is given.

    The folder name is treated literally. The result is empty if the folder does not exist.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{escaped(folder)}/{pattern}")
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or [])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def list_completed_datasets(
    spark: SparkSession, folder: str, pattern: str = ""
) -> list[str]:
    """List the folders matched by ``glob_paths`` that contain a ``_SUCCESS`` marker."""
    markers = glob_paths(spark, folder, posixpath.join(pattern, _SUCCESS_MARKER))
    return [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]


def write_dataset(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the dataset in ``folder`` with ``rows`` and read it back."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(folder, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(escaped(folder))


def write_if_absent(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` unless ``folder`` already holds a completed dataset, then read it back."""
    if not list_completed_datasets(rows.sparkSession, folder):
        write_dataset(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escaped(folder))


def read_dataset(
    spark: SparkSession, folder: str, paths: list[str] | None = None
) -> DataFrame:
    """Read all ``*.parquet`` files of a dataset, merging their schemas.

    If ``paths`` is given, only those files and subfolders are read. Raises ``EmptyInputError`` if
    there are no Parquet files.
    """
    reader = spark.read.options(pathGlobFilter="*.parquet", mergeSchema=True)
    try:
        if paths is None:
            return reader.parquet(escaped(folder))
        return reader.option("basePath", folder).parquet(*map(escaped, paths))
    except AnalysisException as error:
        if error.getCondition() in _NO_DATA_ERRORS:
            raise EmptyInputError(f"there are no Parquet files in {folder}") from error
        raise


def read_grouped_by_schema(
    spark: SparkSession, folder: str, paths: list[str] | None = None
) -> list[DataFrame]:
    """Read a dataset as one DataFrame, or as several if its files have conflicting column types."""
    merged_df = _read_if_mergeable(spark, folder, paths)
    if merged_df is not None:
        return [merged_df]
    # Ignoring task numbers sorts the files of each write together, so bisection quickly
    # separates the writes.
    names = sorted(
        list_parquet_files(spark, folder, paths),
        key=lambda name: re.sub(r"part-\d+", "", name),
    )
    pending = [[f"{folder}/{name}" for name in names]]
    files_by_schema: dict[str, list[str]] = {}
    while pending:
        files = pending.pop()
        df = _read_if_mergeable(spark, folder, files)
        if df is None:
            pending += [files[: len(files) // 2], files[len(files) // 2 :]]
        else:
            files_by_schema.setdefault(df.schema.simpleString(), []).extend(files)
    return [read_dataset(spark, folder, files) for files in files_by_schema.values()]


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Normalize a path to a fully qualified URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}"


def list_parquet_files(
    spark: SparkSession, folder: str, paths: list[str] | None = None
) -> list[str]:
    """Recursively list the ``*.parquet`` files in ``folder``, or only in ``paths`` if given.

    The returned paths are relative to ``folder``.
    """
    root = qualify_path(spark, folder)
    file_uris = _read_without_columns(
        spark, [folder] if paths is None else paths
    ).inputFiles()
    return sorted(_relative_path(uri, root) for uri in file_uris)


def count_rows_per_file(
    spark: SparkSession, folder: str, names: list[str]
) -> dict[str, int]:
    """Count the rows in each named file, including empty files, without reading any columns."""
    root = qualify_path(spark, folder)
    stats_df = describe_part_files(
        _read_without_columns(spark, [f"{folder}/{name}" for name in names])
    )
    counts = {
        _relative_path(row.file_path, root): row.file_rows for row in stats_df.collect()
    }
    return {name: counts.get(name, 0) for name in names}


class ScratchFolder:
    """A new scratch folder. Only this run writes to it, so its contents are safe to delete."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self.path = new_scratch_path(spark, purpose)

    def keep_only(self, names: Collection[str]) -> None:
        """Delete all Parquet files in the folder except those in ``names``."""
        for name in set(list_parquet_files(self._spark, self.path)).difference(names):
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, False
            )


def list_dataset_folders(spark: SparkSession, parent: str) -> dict[str, str]:
    """Map the name of each dataset directly under ``parent`` to its path.

    Raises ``EmptyInputError`` if there are no datasets.
    """
    folders = {base_name(path): path for path in glob_paths(spark, parent, "[^._]*")}
    if not folders:
        raise EmptyInputError(f"there are no datasets in {parent}")
    return folders


def describe_part_files(df: DataFrame) -> DataFrame:
    """Return the path, size and row count of each non-empty file of a file-backed DataFrame."""
    return df.groupBy(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_size").alias("file_bytes"),
    ).agg(count("*").alias("file_rows"))


def _read_without_columns(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.options(pathGlobFilter="*.parquet", recursiveFileLookup=True)
    return reader.schema("unread int").parquet(*map(escaped, paths))


def _relative_path(uri: str, root: str) -> str:
    return (
        unquote(urlparse(uri).path)
        .removeprefix(unquote(urlparse(root).path))
        .lstrip("/")
    )


def _read_if_mergeable(
    spark: SparkSession, folder: str, paths: list[str] | None = None
) -> DataFrame | None:
    try:
        return read_dataset(spark, folder, paths)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None
