"""Read salary CSV exports from files or from an archive table with one record per row.

Both are parsed into the same eleven string columns, untrimmed. Quoted fields may contain commas
and line breaks, quotes are escaped by doubling, and backslashes are literal. Empty fields become
empty strings, fields missing from a short record become null, and extra fields are dropped. The
distinction matters downstream: cleaning keeps empty strings and drops nulls.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    when,
)

from wagemill.errors import JobError
from wagemill.operators.columns import with_columns_no_pushdown
from wagemill.schemas import CSV_RECORD_SCHEMA, SALARY_FIELDS, TEXT, schema
from wagemill.sources.csv_records import read_csv_records

_RAW_SALARY_SCHEMA = schema(**dict.fromkeys(SALARY_FIELDS, TEXT))
_CSV_OPTIONS = {"escape": '"'}


def read_salary_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read ``record_id`` and the string fields from an archive (``*.parquet``) or CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return parse_csv_records(spark.read.schema(CSV_RECORD_SCHEMA).parquet(path))
    return read_csv_files(spark, path, multi_line)


def read_csv_files(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with headers, assigning a ``record_id`` that increases within each file.

    The job fails if a header does not list the salary fields in order. Large files are split
    across tasks. For exports without line breaks inside quotes, pass ``multi_line=False`` to skip
    the scan for multiline records.
    """
    if multi_line:
        records_df = read_csv_records(spark, path)
        _validate_headers(records_df)
        return parse_csv_records(records_df)

    records_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema(_RAW_SALARY_SCHEMA, _uneven_record=TEXT),
        header=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="_uneven_record",
    )
    # Prevent column pruning: Spark only detects a short record when all fields are requested.
    all_fields_df = with_columns_no_pushdown(
        records_df, {"_fields": struct(*records_df.columns)}
    )
    return all_fields_df.select(
        monotonically_increasing_id().alias("record_id"),
        *_restore_empty_strings(col("_fields"), col("_fields._uneven_record")),
    )


def parse_csv_records(records_df: DataFrame) -> DataFrame:
    """Parse each archived ``record_text`` into fields, skipping headers and empty records."""
    text = col("record_text")
    data_df = records_df.filter((col("record_no") != 0) & (text != ""))
    fields = from_csv(text, _RAW_SALARY_SCHEMA.simpleString(), _CSV_OPTIONS)
    return with_columns_no_pushdown(data_df, {"_fields": fields}).select(
        "record_id", *_restore_empty_strings(col("_fields"), text)
    )


def _validate_headers(records_df: DataFrame) -> None:
    normalized_header = lower(replace(col("record_text"), lit('"')))
    invalid_row = records_df.filter(
        (col("record_no") == 0) & (normalized_header != ",".join(SALARY_FIELDS))
    ).first()
    if invalid_row is not None:
        raise JobError(
            f"the header does not conform to the salary fields in {invalid_row.file_name}"
        )


def _restore_empty_strings(fields: Column, raw_record: Column) -> list[Column]:
    """Restore empty fields to empty strings, leaving missing fields null.

    Spark parses both as null, so the record's delimiter count is used to distinguish them. A null
    ``raw_record`` means the record has the expected number of fields.
    """
    delimiter_count = length(regexp_replace(raw_record, '"[^"]*+"|[^,]', ""))
    return [
        coalesce(
            fields[name], when(raw_record.isNull() | (delimiter_count >= index), "")
        ).alias(name)
        for index, name in enumerate(SALARY_FIELDS)
    ]
