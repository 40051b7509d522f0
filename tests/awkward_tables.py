"""Generate a small, skewed dataset of edge cases that still satisfies the table constraints.

All data is synthetic, including the deliberately malformed JSON and CSV. A third of the records
are duplicates of one record, ids have large gaps, and about one value in twelve is an edge case.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wagemill.schemas import (
    DOUBLE,
    REQUEST_FIELDS,
    SALARY,
    SALARY_FIELDS,
    TEXT,
    select_fields,
    schema,
)
from wagemill.sources.data_folder import TABLE_SCHEMAS

ENCODED_LABELS = {
    "experience_level": ["ENTRY", "EXECUTIVE", "MID", "SENIOR"],
    "employment_type": ["CT", "FL", "FT", "PT"],
    "company_size": ["L", "M", "S"],
    "company_location": "AU BR CA CN DE ES FR GB IN IT JP US".split(),
}
ENCODER_ROWS = [
    {"feature": feature, "label_text": label, "label_code": code}
    for feature, labels in ENCODED_LABELS.items()
    for code, label in enumerate(labels)
]
MODELS = [
    (7, -3990000.0, 2000.0, 15000.0, 1000.0, 50.0, 500.0, -3000.0),
    (-2, 50000.0, 0.0, 9000.0, 0.0, 0.0, 0.0, 0.0),
    (3, 50000.0, 0.0, 9000.0, 0.0, 0.0, 0.0, 0.0),
]
COUNTRIES = {
    "US": "USA",
    "GB": "GBR",
    "IN": "IND",
    "DE": "DEU",
    "NA": "NAM",
    "CA": "CAN",
}
COUNTRY_ROWS = [
    {"alpha_2": alpha_2, "alpha_3": alpha_3} for alpha_2, alpha_3 in COUNTRIES.items()
]

_TYPICAL_VALUES = {
    "work_year": [2020, 2021, 2023, 2024, 2025],
    "experience_level": ["EN", "MI", "SE", "SE", "EX"],
    "employment_type": ["FT", "FT", "PT", "Full-time", "Contract"],
    "job_title": ["Data Engineer"] * 6 + [f"Analyst {number}" for number in range(12)],
    "salary_currency": ["USD", "EUR"],
    "employee_residence": ["US", "US", "GB", "NA", "IN"],
    "remote_ratio": [0, 0, 50, 100],
    "company_location": ["US", "US", "DE", "IN", "AU", "BR", "NA"],
    "company_size": ["S", "M", "M", "L"],
}
_EDGE_CASE_VALUES = {
    "work_year": [None, 1999, 2026],
    "experience_level": [None, "", "se", "SE ", "Senior", "Intern"],
    "employment_type": [None, "", "full-time", "ft", "Freelance"],
    "job_title": [
        None,
        "",
        " ",
        "data  ENGINEER",
        "Data\N{NO-BREAK SPACE}Engineer\t",
        'Lead, "Data"\r\nNight Shift',
        "BI\\ETL\\",
        "Ing\N{LATIN SMALL LETTER E WITH ACUTE}nieur",
        "Inge\N{COMBINING ACUTE ACCENT}nieur",
        "\N{BAR CHART}" * 100,
        "x" * 101,
        "long " * 8000,
    ],
    "salary": [None, math.nan, math.inf, 0.0, -1.0],
    "salary_currency": [None, "", "usd"],
    "salary_in_usd": [None, 0, -5, 90_000_000],
    "employee_residence": [None, "", "us", "ZZ", "US "],
    "remote_ratio": [None, -1, 1, 51, 101, 500],
    "company_location": [
        None,
        "",
        "us",
        "\N{FULLWIDTH LATIN CAPITAL LETTER U}",
        "\N{BAR CHART}",
    ],
    "company_size": [None, "", "m", "XL"],
}
_EDGE_CASE_NUMERIC_STRINGS = [
    *[
        "",
        " ",
        "abc",
        "NaN",
        " NaN ",
        "nan",
        "Infinity",
        "1e999",
        "50d",
        "0x10",
        "1_000",
        "85,000",
    ],
    *[" 42 ", "\t42", "42\n", "+42", "-0", "007", "--1", "33.5", "50.", ".5", "-0.5"],
    *[
        "1e2",
        "1E+2",
        "2147483648",
        "9223372036854775808",
        "\N{ARABIC-INDIC DIGIT FIVE}",
    ],
]
_EDGE_CASE_JSON_VALUES = [True, 12, 1.5, [1, "a"], {"work_year": 1}]
_NUMERIC_FIELDS = [field.name for field in SALARY if field.dataType != TEXT]
_START_TIME = datetime(2025, 3, 1, 22, tzinfo=UTC)


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    """Write all nine tables to ``folder`` as Parquet."""
    rng = random.Random(seed)
    records = _generate_salary_records(rng, 1500)
    tables = {
        "job_salaries": [
            {"row_id": index - 5 + 10**15 * (index > 1400), **record}
            for index, record in enumerate(records)
        ],
        "salary_csv_records": _generate_csv_records(
            rng, records[:300] + _generate_salary_records(rng, 1300)
        ),
        "salary_messages": _generate_messages(rng, _generate_salary_records(rng, 900)),
        "prediction_requests": _generate_requests(
            rng, _generate_salary_records(rng, 900)
        ),
        "new_predictions": [
            record
            | {"predicted_salary": rng.choice([None, math.nan, -3.5, *[9e4, 12e4] * 9])}
            for record in _generate_salary_records(rng, 300)
        ],
        "staged_salaries": [
            _to_staging_record(rng, record)
            for record in _generate_salary_records(rng, 400)
        ],
        "label_encoders": ENCODER_ROWS,
        "salary_models": [
            dict(zip(TABLE_SCHEMAS["salary_models"].names, model)) for model in MODELS
        ],
        "country_codes": COUNTRY_ROWS,
    }
    staged_fields = sorted(set(SALARY_FIELDS) - {"employment_type"})
    staged_schema = schema(
        select_fields(SALARY, *staged_fields),
        salary=TEXT,
        remote_ratio=DOUBLE,
        note=TEXT,
    )
    for name, rows in tables.items():
        arrow_schema = to_arrow_schema(TABLE_SCHEMAS.get(name, staged_schema))
        shuffled = pa.Table.from_pylist(rng.sample(rows, len(rows)), arrow_schema)
        pq.write_table(shuffled, folder / f"{name}.parquet", row_group_size=200)


def _generate_salary_records(rng: random.Random, count: int) -> list[dict]:
    duplicate_record = {name: values[0] for name, values in _TYPICAL_VALUES.items()}
    duplicate_record |= {"salary": 57500.0, "salary_in_usd": 57500}
    records = []
    for _ in range(count):
        record = {name: rng.choice(values) for name, values in _TYPICAL_VALUES.items()}
        salary_usd = 500 * rng.randrange(60, 400)
        exchange_rate = rng.choice([1, 1, 1, 0.95, 2.0])
        record |= {"salary_in_usd": salary_usd, "salary": salary_usd * exchange_rate}
        record |= {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.08
        }
        records.append(duplicate_record if rng.random() < 1 / 3 else record)
    return [{name: record[name] for name in SALARY_FIELDS} for record in records]


def _to_raw_record(rng: random.Random, record: dict) -> dict:
    """Return a copy with some numbers cast to strings and a few replaced by edge-case strings."""
    raw_record = dict(record)
    for name in _NUMERIC_FIELDS:
        if rng.random() < 0.06:
            raw_record[name] = rng.choice(_EDGE_CASE_NUMERIC_STRINGS)
        elif raw_record[name] is not None and rng.random() < 0.7:
            raw_record[name] = str(raw_record[name])
    return raw_record


def _generate_json_payload(rng: random.Random, fields: dict) -> str | None:
    name = rng.choice(list(fields))
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.75:
        return text
    other_fields = {key: value for key, value in fields.items() if key != name}
    return rng.choice(
        [
            *[
                None,
                "",
                " ",
                "{}",
                "null",
                "42",
                '"text"',
                "[]",
                f"[{text}]",
                f" \n{text}\t\r\n",
            ],
            *[
                text[:-1],
                text[:40],
                text + "}",
                text + " x",
                text + text,
                f"{text},{text}",
            ],
            *[text + "] }", text + ',"a":{}', text[:-1] + ",}", text.replace('"', "'")],
            text[:-1] + f', "{name}": null}}',
            text[:-1] + f', "{name}": "7"}}',
            text[:-1] + ', "extra": NaN}',
            text[:-1] + ', "extra": "a\tb"}',
            text[:-1] + ', "extra": {"job_title": "nested}"}, "": 1, "_unparsed": "x"}',
            text.replace('"work_year"', '"\\u0077ork_year"'),
            json.dumps(other_fields),
            json.dumps(other_fields | {name.upper(): fields[name]}),
            json.dumps(fields | {name: rng.choice(_EDGE_CASE_JSON_VALUES)}),
        ]
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp within a microsecond of a five-minute mark to cover boundary cases."""
    return _START_TIME + timedelta(
        minutes=5 * rng.randrange(700), microseconds=rng.randint(-1, 1)
    )


def _generate_messages(rng: random.Random, records: list[dict]) -> list[dict]:
    offsets = {0: -70, 1: 0, 2**40: 2**24 - 50}
    messages = []
    for record in records:
        partition = rng.choice([0, 0, 0, 1, 2**40])
        offsets[partition] += (
            1 if rng.random() < 0.97 else rng.choice([2, 64, 2**25, 2**45])
        )
        message = {
            "topic_partition": partition,
            "msg_offset": offsets[partition],
            "sent_at": _random_timestamp(rng),
            "payload": _generate_json_payload(rng, _to_raw_record(rng, record)),
        }
        messages += [message] * rng.choice([1, 1, 1, 1, 2, 3])
    return messages


def _generate_requests(rng: random.Random, records: list[dict]) -> list[dict]:
    requests = []
    for index, record in enumerate(records):
        raw_record = _to_raw_record(rng, record)
        body = _generate_json_payload(
            rng, {name: raw_record[name] for name in REQUEST_FIELDS}
        )
        received_at = _random_timestamp(rng)
        requests.append(
            {"request_id": 3 * index - 9, "received_at": received_at, "body": body}
        )
    return requests


def _generate_csv_records(rng: random.Random, records: list[dict]) -> list[dict]:
    header = ",".join(SALARY_FIELDS)
    rows = []
    for index, record in enumerate(records):
        fields = list(_to_raw_record(rng, record).values())
        fields = rng.choice(
            [fields] * 20 + [fields[:4], fields[:10], [*fields, "surplus"]]
        )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        text = rng.choice(
            [buffer.getvalue()[:-2]] * 60 + ["", " ", ",,", "," * 10, header]
        )
        file_number, record_no = divmod(index, 700)
        rows.append(
            {
                "record_id": 2 * index,
                "file_name": f"export_{file_number}.csv",
                "record_no": record_no,
                "record_text": text if record_no else header,
            }
        )
    return rows


def _to_staging_record(rng: random.Random, record: dict) -> dict:
    ratios = [
        0.5,
        -0.5,
        2.5,
        0.49999999999999994,
        99.9,
        math.nan,
        math.inf,
        2147483647.5,
        5e9,
    ]
    return record | {
        "salary": rng.choice(
            [str(record["salary"])] * 60 + [None, *_EDGE_CASE_NUMERIC_STRINGS]
        ),
        "remote_ratio": rng.choice([record["remote_ratio"]] * 20 + ratios),
        "work_year": rng.choice([record["work_year"]] * 30 + [2**31]),
    }
