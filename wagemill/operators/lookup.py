"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from wagemill.operators.columns import column_named, unique_column_name
from wagemill.session import materialize, materialize_and_observe

BROADCAST_BYTES_KEY = "spark.wagemill.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16
_STREAM_SALT_BUCKETS = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of measured size, with one or a few rows per key.

    Per-title aggregates grow with the data, so whether they can be broadcast is only known
    after they are computed.
    """

    table: DataFrame
    fits_in_memory: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize a table of strings, numbers and numeric arrays, estimating its size in the same pass."""
        materialized_df, size_bytes = materialize_and_observe(
            df, F.sum(_estimate_row_bytes(df.schema))
        )
        return cls(
            materialized_df,
            (size_bytes or 0) <= get_broadcast_threshold(df.sparkSession),
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a filter or projection to the lookup without re-estimating its size."""
        return Lookup(transform(self.table), self.fits_in_memory)

    def attach_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the lookup to ``df``, using a broadcast join if it is small and a salted join otherwise.

        ``how`` is ``left`` or ``inner``. Hot keys in a stream cannot be detected in advance, so
        streaming joins salt every key into a fixed number of buckets.
        """
        if self.fits_in_memory:
            return df.join(broadcast(self.table), list(keys), how)
        if df.isStreaming:
            return _hash_salted_join(df, self.table, list(keys), how)
        return _salted_join(df, self.table, list(keys), how)


def _estimate_row_bytes(schema: StructType) -> Column:
    row_bytes = lit(_BYTES_PER_FIELD * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += _BYTES_PER_FIELD * coalesce(array_size(field.name), lit(0))
    return row_bytes


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join by salting the hot keys of ``df`` and replicating their lookup rows to each bucket.

    The salt comes from the input partition ID rather than a random number, so a task retried
    after executor loss sends every row to the same shuffle partition as before.
    """
    key_hash, bucket_count, salt = (
        unique_column_name(df, name) for name in ("_key_hash", "_pieces", "_salt")
    )
    hot_keys = broadcast(_find_hot_keys(df, keys).toDF(key_hash, bucket_count))
    salt_buckets = coalesce(bucket_count, lit(1))

    def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = side_df.withColumn(key_hash, xxhash64(*keys)).join(
            hot_keys, key_hash, "left"
        )
        return joined_df.select(
            *map(column_named, side_df.columns), salt_expr.alias(salt)
        )

    salted_df = add_salt(df, spark_partition_id() % salt_buckets)
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), salt_buckets - 1)))
    return _shuffle_join(salted_df, replicated_df, [*keys, salt], how).drop(salt)


def _hash_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join using a full-row hash as the salt, which is deterministic across micro-batch replays."""
    salt = unique_column_name(df, "_salt")
    salted_df = df.withColumn(salt, pmod(F.hash("*"), lit(_STREAM_SALT_BUCKETS)))
    replicated_df = lookup_df.withColumn(
        salt, explode(lit(list(range(_STREAM_SALT_BUCKETS))))
    )
    return _shuffle_join(salted_df, replicated_df, [*keys, salt], how).drop(salt)


def _shuffle_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Force a sort-merge join to prevent an automatic broadcast.

    Spark estimates the size of a materialized table from its compressed files. That can be far
    too low, so without the hint it could broadcast a table already measured as too large.
    """
    return df.join(lookup_df.hint("merge"), keys, how)


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hash and salt bucket count of keys with more rows than an average shuffle partition.

    There are always fewer such keys than shuffle partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    rows_per_partition = key_counts.agg(F.sum("count") / num_partitions).scalar()
    salt_buckets = ceil(col("count") / rows_per_partition).cast("int")
    return materialize(
        key_counts.select("_key_hash", salt_buckets.alias("_pieces")).filter(
            "_pieces > 1"
        )
    )
