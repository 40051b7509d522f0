"""Backfill from CSV exports, bypassing the topic: rebuild the snapshot or insert missing records."""

import operator
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, count, expr, lit, xxhash64

from wagemill.errors import JobError
from wagemill.functions.numbers import FractionPolicy, convert
from wagemill.operators.cleaning import (
    cast_to_schema,
    complete_salaries,
    lenient_casts,
    require_non_empty,
)
from wagemill.operators.columns import with_columns_no_pushdown
from wagemill.operators.lookup import Lookup
from wagemill.operators.ordering import with_running_total
from wagemill.plans.snapshots import SALARIES
from wagemill.schemas import DOUBLE, LONG, SALARY_FIELDS, SALARY_SNAPSHOT_SCHEMA
from wagemill.session import materialize
from wagemill.sources.files import write_dataset
from wagemill.sources.salary_csv import read_salary_csv
from wagemill.sources.tables import AppendTable

# Must be a power of two. A full Bloom filter is 56 MiB, within the default broadcast threshold.
_FILTER_BLOCKS = 2**19
_MASKS_PER_BLOCK = 6


def clean_csv_records(records: DataFrame) -> DataFrame:
    """Cast raw records to the snapshot schema, dropping those with missing fields or invalid numbers."""
    typed_df = with_columns_no_pushdown(
        records, lenient_casts(records.schema, SALARY_SNAPSHOT_SCHEMA)
    )
    return complete_salaries(typed_df)


def backfill_snapshot(
    spark: SparkSession, csv_location: str, folder: str, multi_line: bool = True
) -> DataFrame:
    """Overwrite ``all_data`` under ``folder`` with an export's clean records. Fails if there are none."""
    records = clean_csv_records(read_salary_csv(spark, csv_location, multi_line))
    return write_dataset(
        require_non_empty(records, "complete CSV records"), f"{folder}/{SALARIES}"
    )


def find_missing_records(candidates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the candidates that are not yet in ``stored_df`` (a multiset difference).

    Identical records may be different people, so duplicates are counted: given ``c`` candidates
    for a record stored ``s`` times, the ``c - s`` with the highest ``record_id`` are missing.
    Each record's running total starts at ``-s`` and every candidate adds one; candidates with a
    positive running total are returned.
    """
    normalized_df = cast_to_schema(complete_salaries(stored_df), SALARY_SNAPSHOT_SCHEMA)
    stored_deltas_df = materialize(
        _prefilter_stored_rows(normalized_df, candidates_df)
        .groupBy(*SALARY_FIELDS)
        .agg(lit(None).cast(LONG).alias("record_id"), (-count("*")).alias("change"))
    )
    deltas_df = candidates_df.withColumn("change", lit(1)).unionByName(stored_deltas_df)
    return (
        with_running_total(deltas_df, SALARY_FIELDS, ["record_id"], "change")
        .filter(col("running_total") > 0)
        .select(*candidates_df.columns)
    )


def _prefilter_stored_rows(stored_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Keep the stored rows that may match a candidate, to avoid shuffling the rest.

    A list of candidate hashes would grow with the export, so this uses a blocked Bloom filter of
    bounded size: each hash selects a block and sets one bit in each of its 64-bit masks. There are
    no false negatives; a larger export only sends more false positives to the full comparison.
    """
    hash_cols = {"fingerprint": xxhash64(*SALARY_FIELDS)}
    block = col("fingerprint").bitwiseAND(_FILTER_BLOCKS - 1).alias("block")
    bits = {
        f"mask_{index}": expr(
            f"shiftleft(1L, int((fingerprint >> {58 - 6 * index}) & 63))"
        )
        for index in range(_MASKS_PER_BLOCK)
    }
    masks = [bit_or(bit).alias(mask) for mask, bit in bits.items()]
    bloom_filter = Lookup.of(
        candidates_df.withColumns(hash_cols).groupBy(block).agg(*masks)
    )
    joined_df = bloom_filter.attach_to(
        stored_df.withColumns(hash_cols).select("*", block), ["block"], "inner"
    )
    bit_checks = [col(mask).bitwiseAND(bit) != 0 for mask, bit in bits.items()]
    return joined_df.filter(reduce(operator.and_, bit_checks)).select(
        *stored_df.columns
    )


def merge_csv(
    spark: SparkSession,
    csv_location: str,
    salary_table: AppendTable,
    multi_line: bool = True,
) -> DataFrame:
    """Insert and return the records of a resent export that are missing from the table.

    Each run compares against the table's current contents, so reruns and retries are idempotent.
    This requires records to be stored losslessly: if the table's ``remote_ratio`` is an integer
    and a missing record's is not, the job fails before inserting anything.
    """
    stored_df = salary_table.read()
    candidates_df = materialize(
        clean_csv_records(read_salary_csv(spark, csv_location, multi_line))
    )
    missing_df = materialize(find_missing_records(candidates_df, stored_df))

    ratio_type = stored_df.schema["remote_ratio"].dataType
    ratio = convert(col("remote_ratio"), DOUBLE, ratio_type, FractionPolicy.REFUSE)
    if ratio_type != DOUBLE and not missing_df.filter(ratio.isNull()).isEmpty():
        raise JobError("the export has remote ratios that the salary table cannot hold")
    salary_table.append(
        missing_df.withColumn("remote_ratio", ratio), f"merge-{uuid.uuid4().hex}"
    )
    return missing_df
