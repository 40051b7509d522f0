"""Intermediate tables persisted to shared storage so that they survive executor loss.

Materializing a table also lets adaptive query execution (AQE) split skewed partitions when joining
with it. Spark cannot do that while one side is an unmaterialized aggregate over the join key.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wagemill.session import new_scratch_path, unique_name

# Shuffle file cleanup is safe: a step's shuffle files are never reused once its table is written.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back. The files are left in place."""
    return _materialize_to_parquet(df, new_scratch_path(df.sparkSession, name))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that grows with the corpus is never broadcast.

    Spark would otherwise choose a join strategy from the compressed file size, which is
    unreliable: such a table can be 30 times larger in memory.
    """
    return df.hint("merge")


class Workspace:
    """Context manager for the temporary tables of one operator call, which are deleted on exit."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, name)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        sc = self._spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a Parquet table in this workspace and read it back."""
        return _materialize_to_parquet(df, f"{self._folder}/{unique_name(name)}")


def _materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    with _override_spark_conf(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SPARK_CONF}
    try:
        for key, value in _STEP_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
