"""Schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns``.

    A repeated name overrides the field's type and keeps its original position.
    """
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(base: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``base``, in the order given."""
    return StructType([base[name] for name in names])


# Reported salaries.

SALARY = schema(
    work_year=LONG,
    experience_level=TEXT,
    employment_type=TEXT,
    job_title=TEXT,
    salary=DOUBLE,
    salary_currency=TEXT,
    salary_in_usd=LONG,
    employee_residence=TEXT,
    remote_ratio=INT,
    company_location=TEXT,
    company_size=TEXT,
)
SALARY_FIELDS = tuple(SALARY.names)
ROLE_COLUMNS = ("experience_level", "job_title")
# Lineage columns, which are not part of the record itself.
METADATA_COLUMNS = ("row_id", "record_id", "topic_partition", "msg_offset", "load_id")

CSV_RECORD_SCHEMA = schema(
    record_id=LONG, file_name=TEXT, record_no=LONG, record_text=TEXT
)

MESSAGE_ID_SCHEMA = schema(topic_partition=LONG, msg_offset=LONG)
DELIVERY_SCHEMA = schema(MESSAGE_ID_SCHEMA, sent_at=TIMESTAMP, payload=TEXT)
INGESTED_SALARY_SCHEMA = schema(MESSAGE_ID_SCHEMA, SALARY)
REJECTED_DELIVERY_SCHEMA = schema(
    MESSAGE_ID_SCHEMA, payload=TEXT, reason=TEXT, bad_field=TEXT
)
DB_REJECTED_DELIVERY_SCHEMA = schema(REJECTED_DELIVERY_SCHEMA, database_message=TEXT)

# Prediction requests and responses.

REQUEST_SCHEMA = schema(request_id=LONG, received_at=TIMESTAMP, body=TEXT)
REQUEST_FIELDS = tuple(name for name in SALARY_FIELDS if not name.startswith("salary"))
REPLY_SCHEMA = schema(
    request_id=LONG,
    received_at=TIMESTAMP,
    predicted_salary=DOUBLE,
    error=TEXT,
    reply=TEXT,
    logged=BOOLEAN,
)
SERVED_REPLY_SCHEMA = schema(REPLY_SCHEMA, model_kind=TEXT)
REJECTED_REQUEST_SCHEMA = schema(REQUEST_SCHEMA, reason=TEXT)
PREDICTION_LOG_SCHEMA = schema(
    select_fields(SALARY, *REQUEST_FIELDS), work_year=INT, predicted_salary=DOUBLE
)
PREDICTION_LOG_TEXT_LENGTH = 100

# Model artifacts and reference data.

MODEL_FEATURES = (
    "work_year",
    "experience_level",
    "employment_type",
    "remote_ratio",
    "company_location",
    "company_size",
)
ENCODED_FEATURES = tuple(
    name for name in MODEL_FEATURES if SALARY[name].dataType == TEXT
)
LABEL_ENCODER_SCHEMA = schema(feature=TEXT, label_text=TEXT, label_code=INT)
LINEAR_MODEL_SCHEMA = schema(
    model_id=LONG, intercept=DOUBLE, **{f"w_{name}": DOUBLE for name in MODEL_FEATURES}
)
COUNTRY_CODE_SCHEMA = schema(alpha_2=TEXT, alpha_3=TEXT)

# Daily Parquet snapshots.

SALARY_SNAPSHOT_SCHEMA = schema(SALARY, remote_ratio=DOUBLE)
PREDICTION_SNAPSHOT_SCHEMA = schema(
    work_year=LONG,
    experience_level=TEXT,
    employment_type=TEXT,
    job_title=TEXT,
    remote_ratio=DOUBLE,
    employee_residence=TEXT,
    company_location=TEXT,
    company_size=TEXT,
    predicted_salary=DOUBLE,
)
SUMMARY_SNAPSHOT_SCHEMA = schema(
    select_fields(SALARY, *ROLE_COLUMNS),
    average_salary=DOUBLE,
    remote_ratio_mean=DOUBLE,
    total_jobs=LONG,
    company_size=TEXT,
)

# Warehouse tables.

WAREHOUSE_SALARY_SCHEMA = schema(SALARY, work_year=INT, salary_in_usd=DOUBLE)
WAREHOUSE_PREDICTION_SCHEMA = schema(
    work_year=INT,
    experience_level=TEXT,
    employment_type=TEXT,
    job_title=TEXT,
    employee_residence=TEXT,
    company_location=TEXT,
    predicted_salary=DOUBLE,
)
WAREHOUSE_SUMMARY_SCHEMA = schema(
    experience_level=TEXT,
    employment_type=TEXT,
    job_title=TEXT,
    average_salary=DOUBLE,
    remote_ratio_mean=DOUBLE,
    total_jobs=INT,
    company_size=TEXT,
)
