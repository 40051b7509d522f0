"""Partition a corpus into size-bounded shards using extendible hashing.

A shard holds the documents whose hash starts with its prefix. Only oversized buckets are split, on
the next hash bit, so the other shards keep their ids and documents as the corpus grows.
Uses only built-in Spark functions.

A bucket id is encoded as a 1 bit followed by the prefix bits. The root is bucket 1, and bucket b
splits into 2b and 2b + 1. A row's *shard key* is its bucket id at the maximum depth.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from wagemill.llm.storage import Workspace, store
from wagemill.operators.columns import unique_column_name
from wagemill.operators.lookup import Lookup
from wagemill.sources.files import escaped

MAX_SHARD_BYTES = 64 * 1024 * 1024

_HASH_BITS = 62
_BITS_PER_PASS = 8
# Wider shuffles strain Spark. The cap does not affect results: above it, each task writes more shards.
_MAX_TASKS = 100_000


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` (the UTF-8 size of ``text``), ``shard_id`` and ``shard_depth``.

    Each shard holds at most ``max_bytes`` of text, except that a larger document gets its own
    shard. The hash covers both id and text, so rows that share only one of them, or contain nulls,
    are distributed like any others. Rows with the same id and text stay together if they fit in one
    shard, and are salted across several otherwise. A shard exactly at the limit is not split, null
    text counts as 0 bytes, and empty input produces no shards. Existing columns with these three
    names are overwritten.
    """
    return _assign_and_count_shards(docs, max_bytes)[0]


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file in ``folder/shard_id=N``, and return the written rows.

    The folder must not already exist. Write parallelism scales with the shard count, so each task
    writes only a few shards even if the session's shuffle partitions were tuned for less data.
    """
    spark = docs.sparkSession
    assigned, n_shards = _assign_and_count_shards(docs, max_bytes)
    n_partitions = max(
        min(n_shards, _MAX_TASKS), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assigned.repartition(n_partitions, "shard_id").write.partitionBy(
        "shard_id"
    ).parquet(folder)
    return spark.read.schema(assigned.schema).parquet(escaped(folder))


def shard_prefix(shard_id: Column | str) -> Column:
    """Return a shard's hash prefix as a bit string, which is empty if there is only one shard."""
    return substring(F.bin(shard_id), 2, _HASH_BITS)


def _assign_and_count_shards(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return the ``assign_shards`` result and the number of shards."""
    if max_bytes < 1:
        raise ValueError("a shard needs room for a byte")
    key_col = unique_column_name(docs, "address")
    keyed_docs = docs.drop("shard_id", "shard_depth").withColumns(
        {
            "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
            key_col: _compute_shard_key(col("doc_id"), col("text")),
        }
    )
    with Workspace(docs.sparkSession, "sharding") as workspace:
        bucket_sizes = workspace.store(
            _compute_bucket_sizes(keyed_docs, key_col), "loads"
        )
        skewed_keys = bucket_sizes.filter(_is_oversized(max_bytes))
        if not skewed_keys.isEmpty():
            keyed_docs = _salt_duplicate_rows(keyed_docs, key_col, skewed_keys)
            bucket_sizes = workspace.store(
                _compute_bucket_sizes(keyed_docs, key_col), "loads"
            )
        shards = _split_oversized_buckets(bucket_sizes, max_bytes, workspace)
        min_depth = coalesce(F.min(_bucket_depth(col("bucket"))), lit(0))
        n_shards, index_depth = shards.agg(count("*"), min_depth).first()
        slot_col = unique_column_name(keyed_docs, "slot")
        shard_lookup = Lookup.of(
            shards.groupBy(
                _ancestor_bucket(col("bucket"), lit(index_depth)).alias(slot_col)
            ).agg(collect_list("bucket").alias("shard_id"))
        )

    indexed = keyed_docs.withColumn(
        slot_col, shiftright(key_col, _HASH_BITS - index_depth)
    )
    matching_shards = F.filter(
        "shard_id",
        lambda shard: _ancestor_bucket(col(key_col), _bucket_depth(shard)) == shard,
    )
    assigned = (
        shard_lookup.attach_to(indexed, [slot_col])
        .withColumn("shard_id", get(matching_shards, 0))
        .withColumn("shard_depth", _bucket_depth(col("shard_id")))
        .drop(key_col, slot_col)
    )
    return assigned, n_shards


def _split_oversized_buckets(
    bucket_sizes: DataFrame, max_bytes: int, workspace: Workspace
) -> DataFrame:
    """Split oversized buckets until they fit, and return the leaf buckets.

    Each pass aggregates several tree levels at once. The first goes slightly deeper than a uniform
    distribution would require; later passes process only buckets that are still oversized.
    """
    total_bytes = bucket_sizes.agg(F.sum("bytes")).first()[0] or 0
    start_depth, end_depth = 0, min(
        (total_bytes // max_bytes).bit_length() + 2, _HASH_BITS
    )
    shards = []
    while True:
        deepest_bucket = shiftright("bucket", _HASH_BITS - end_depth)
        ancestors = array(
            *(
                shiftright("bucket", shift)
                for shift in range(end_depth - start_depth + 1)
            )
        )
        levels = _roll_up_bucket_sizes(bucket_sizes, deepest_bucket).withColumn(
            "bucket", explode(ancestors)
        )
        tree = workspace.store(_roll_up_bucket_sizes(levels, col("bucket")), "buckets")

        oversized = tree.filter(_is_oversized(max_bytes)).select(
            col("bucket").alias("parent")
        )
        within_limit = tree.filter(~_is_oversized(max_bytes)).select("bucket")
        shards.append(within_limit.filter("bucket = 1"))
        shards.append(
            within_limit.join(
                oversized, shiftright("bucket", 1) == col("parent"), "semi"
            )
        )
        pending = oversized.filter(col("parent") >= 2**end_depth)
        if end_depth == _HASH_BITS:
            # Rows whose full shard keys collide have no bits left to split on.
            shards.append(pending.toDF("bucket"))
        if end_depth == _HASH_BITS or pending.isEmpty():
            return reduce(DataFrame.unionByName, shards)
        bucket_sizes = workspace.store(
            bucket_sizes.join(pending, deepest_bucket == col("parent"), "semi"), "loads"
        )
        start_depth, end_depth = end_depth, min(end_depth + _BITS_PER_PASS, _HASH_BITS)


def _salt_duplicate_rows(
    docs: DataFrame, key_col: str, skewed_keys: DataFrame
) -> DataFrame:
    """Salt skewed shard keys per row. Salted rows are materialized to stay stable across retries."""
    is_skewed_col = unique_column_name(docs, "is_piled")
    skew_lookup = Lookup.of(
        skewed_keys.select(col("bucket").alias(key_col), lit(True).alias(is_skewed_col))
    )
    flagged = skew_lookup.attach_to(docs, [key_col])
    salted = flagged.filter(col(is_skewed_col)).withColumn(
        key_col, _compute_shard_key(col(key_col), monotonically_increasing_id())
    )
    unsalted = flagged.filter(isnull(is_skewed_col))
    return unsalted.unionByName(store(salted, "scattered_rows")).drop(is_skewed_col)


def _compute_bucket_sizes(docs: DataFrame, key_col: str) -> DataFrame:
    return docs.groupBy(col(key_col).alias("bucket")).agg(
        F.sum("n_bytes").alias("bytes"), count("*").alias("rows")
    )


def _roll_up_bucket_sizes(bucket_sizes: DataFrame, bucket: Column) -> DataFrame:
    return bucket_sizes.groupBy(bucket.alias("bucket")).agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )


def _is_oversized(max_bytes: int) -> Column:
    return (col("bytes") > max_bytes) & (col("rows") > 1)


def _compute_shard_key(*cols: Column) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 64 - _HASH_BITS) + 2**_HASH_BITS


def _bucket_depth(bucket: Column) -> Column:
    return length(F.bin(bucket)) - 1


def _ancestor_bucket(bucket: Column, depth: Column) -> Column:
    return call_function("shiftright", bucket, _bucket_depth(bucket) - depth)
