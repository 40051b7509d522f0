"""Tests for number, JSON and CSV parsing, validated against Python's parsers and handwritten cases.

The malformed inputs are synthetic.
"""

import csv
import io
import json
import math
import random
import re
from collections import Counter
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from tests.support import to_multiset, make_message, make_request, table
from wagemill.functions.labels import remote_category
from wagemill.functions.numbers import (
    FractionPolicy,
    convert,
    parse_decimal,
    parse_integer,
)
from wagemill.operators.messages import (
    encode_salaries,
    parse_deliveries,
    with_json_fields,
)
from wagemill.operators.requests import parse_requests
from wagemill.schemas import (
    CSV_RECORD_SCHEMA,
    DELIVERY_SCHEMA,
    DOUBLE,
    INT,
    REQUEST_SCHEMA,
    SALARY_FIELDS,
    TEXT,
    schema,
)
from wagemill.session import create_small_dataframe
from wagemill.sources.salary_csv import read_csv_files, parse_csv_records

HEADER = ",".join(SALARY_FIELDS)
batch_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
JSON_FRAGMENT_STRATEGY = st.sampled_from(
    ['{"a":"x"}', '{"a":', '"y"', "}", "]", ",", " ", "{", "'"]
)
CSV_RECORDS_STRATEGY = st.lists(
    st.lists(st.text('a ,"\r\n\\#é', max_size=4), min_size=2, max_size=13),
    min_size=20,
    max_size=40,
)


def evaluate_expression(spark, values, data_type, build_expr):
    input_df = create_small_dataframe(
        spark, [(value,) for value in values], schema(value=data_type)
    )
    return [row[0] for row in input_df.select(build_expr(col("value"))).collect()]


def csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def eleven(fields):
    return tuple((fields + [None] * 11)[:11])


@batch_test_settings
@given(st.lists(st.text("0123456789+-.eEd ", max_size=6), min_size=100, max_size=200))
def test_number_parsing_matches_python(spark, strings):
    def parse_or_none(parse, text):
        try:
            return parse(text) if math.isfinite(parse(text)) else None
        except ValueError:
            return None

    assert evaluate_expression(spark, strings, TEXT, parse_decimal) == [
        parse_or_none(float, s) for s in strings
    ]
    assert evaluate_expression(spark, strings, TEXT, parse_integer) == [
        parse_or_none(int, s) for s in strings
    ]


@pytest.mark.parametrize(
    ("fractions", "expected"),
    [
        (FractionPolicy.REFUSE, [7, None, None, None, None, None]),
        (FractionPolicy.CUT_OFF, [7, 2, 0, 99, None, None]),
        (FractionPolicy.NEAREST, [7, 3, -1, 100, None, None]),
    ],
)
def test_integer_conversion_applies_fraction_policy(spark, fractions, expected):
    strings = ["7", "2.5", "-0.5", "99.9", "NaN", "2147483648"]
    for source_type, values in [
        (TEXT, strings),
        (DOUBLE, [float(text) for text in strings]),
    ]:
        to_integer = partial(
            convert, source=source_type, target=INT, fractions=fractions
        )
        assert evaluate_expression(spark, values, source_type, to_integer) == expected


def test_remote_category_upper_bounds_are_inclusive(spark):
    ratios = [-1.0, -0.5, 0.0, 0.1, 50.0, 50.5, 100.0, 100.5, math.nan]
    expected = [
        None,
        "Onsite",
        "Onsite",
        "Hybrid",
        "Hybrid",
        "Remote",
        "Remote",
        None,
        None,
    ]
    assert evaluate_expression(spark, ratios, DOUBLE, remote_category) == expected


@batch_test_settings
@given(
    st.lists(st.lists(JSON_FRAGMENT_STRATEGY, max_size=5), min_size=100, max_size=200)
)
def test_is_object_requires_single_valid_json_object(spark, fragment_lists):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    payloads = ["".join(fragments) for fragments in fragment_lists]
    input_df = create_small_dataframe(
        spark, [(text,) for text in payloads], schema(text=TEXT)
    )
    actual = to_multiset(with_json_fields(input_df, "text", ["a"]), "text", "is_object")
    assert actual == Counter((text, is_json_object(text)) for text in payloads)


def test_parse_deliveries_returns_typed_fields_or_rejection_reason(spark):
    cases = {
        "{}": (None, None, None),
        '{"work_year": " +2023 ", "other": [1]}': (2023, None, None),
        '{"work_year": "x", "work_year": 2024}': (2024, None, None),
        '{"Work_Year": "x", "salary": "NaN"}': (None, None, None),
        '{"remote_ratio": 3000000000, "salary": ""}': (None, "bad_number", "salary"),
        '{"work_year": 2023.0}': (None, "bad_number", "work_year"),
        '{"work_year": 2023} trailer': (None, "not_json_object", None),
        '{"salary": NaN}': (None, "not_json_object", None),
        "[{}]": (None, "not_json_object", None),
        None: (None, "not_json_object", None),
    }
    parsed_df = parse_deliveries(
        table(spark, [make_message(0, payload=text) for text in cases], DELIVERY_SCHEMA)
    )
    actual = {
        row.payload: (row.work_year, row.reason, row.bad_field)
        for row in parsed_df.collect()
    }
    assert actual == cases


def test_unquoted_numbers_in_string_fields_are_preserved_verbatim(spark):
    literals = ["1.50", "12345678.5", "1e999", "-0", "2E+3", "7", "9" * 1001]
    cases = {
        f'{{"salary": 1.50, "job_title" : {literal} }}': literal for literal in literals
    }
    cases |= {
        f'{{"other": [{"9" * 1001}], "job_title": "{"8" * 1001}"}}': "8" * 1001,
        json.dumps({"job_title": '{"job_title": 1.50}'}): '{"job_title": 1.50}',
        '{"job_title": 01.5}': None,
        '{"job_title": 1.}': None,
    }
    parsed_df = parse_deliveries(
        table(spark, [make_message(0, payload=text) for text in cases], DELIVERY_SCHEMA)
    )
    assert {row.payload: row.job_title for row in parsed_df.collect()} == cases


def test_parse_requests_accepts_null_value_and_reports_first_missing_field(spark):
    incomplete_body = json.loads(make_request(0)["body"])
    del incomplete_body["company_size"], incomplete_body["job_title"]
    requests = [
        make_request(1, remote_ratio=None),
        make_request(2, body="{}"),
        make_request(3, body=json.dumps(incomplete_body)),
        make_request(4, body="ping"),
    ]
    errors_df = parse_requests(table(spark, requests, REQUEST_SCHEMA)).select(
        "request_id", "error"
    )
    assert dict(errors_df.collect()) == {
        1: None,
        2: "Missing field: work_year",
        3: "Missing field: job_title",
        4: "Malformed request",
    }


@batch_test_settings
@given(CSV_RECORDS_STRATEGY)
def test_archived_csv_values_are_preserved_in_json_payloads(spark, records):
    lines = [HEADER, "", *map(csv_line, records)]
    rows = [(position, "a.csv", position, line) for position, line in enumerate(lines)]
    archive_df = create_small_dataframe(spark, rows, CSV_RECORD_SCHEMA)
    payloads = to_multiset(
        encode_salaries(parse_csv_records(archive_df)), "payload"
    ).elements()
    messages = [json.loads(payload) for payload in payloads]
    assert {tuple(message) for message in messages} == {SALARY_FIELDS}
    assert Counter(tuple(message.values()) for message in messages) == Counter(
        map(eleven, records)
    )


@pytest.mark.parametrize("multi_line", [True, False])
@batch_test_settings
@given(CSV_RECORDS_STRATEGY)
def test_read_csv_files_round_trips_python_csv_output(
    spark, tmp_path_factory, multi_line, records
):
    if not multi_line:
        records = [
            [re.sub("[\r\n]", "", field) for field in fields] for fields in records
        ]
    path = tmp_path_factory.mktemp("csv") / "export.csv"
    path.write_text(
        "\n".join([HEADER, "", *map(csv_line, records)]) + "\n", encoding="utf-8"
    )
    parsed_df = read_csv_files(spark, str(path), multi_line)
    assert to_multiset(parsed_df, *SALARY_FIELDS) == Counter(map(eleven, records))
    assert to_multiset(parsed_df, "company_size") == Counter(
        eleven(fields)[10] for fields in records
    )


def test_single_multiline_csv_is_split_across_partitions(spark, tmp_path, configure):
    rng = random.Random(0)
    values = ["x", "", "a\r\nb", "\n", '"', ",", '",\n', "\n\n,\r"]
    records = [[str(n), *rng.choices(values, k=10)] for n in range(1500)]
    records[700][3] = "longer than a split\n" * 1000
    text = "".join(f"{line}\r\n" for line in [HEADER, *map(csv_line, records)])
    (tmp_path / "export.csv").write_bytes(text.encode("utf-8-sig"))
    configure("spark.sql.files.maxPartitionBytes", "4096")
    rows = (
        read_csv_files(spark, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [list(row[1:-1]) for row in sorted(rows)] == records
    assert len({row.task for row in rows}) > 1


def test_unclosed_quote_does_not_corrupt_other_records(spark, tmp_path):
    titles = ["Plain", "With, comma", ", leading comma", 'A "quote"', "Two\nlines"]
    valid_records = [
        [str(n), "SE", "FT", titles[n % 5], *"1234567"] for n in range(100)
    ]
    lines = [csv_line(record) for record in valid_records]
    for position in range(99, 0, -11):
        lines.insert(position, 'broken,SE,FT,"Unclosed,1,2,3,4,5,6,7')
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines, 'broken,"at the end']))
    (tmp_path / "b.csv").write_text(f'{HEADER}\nbroken,5",x')
    parsed_df = read_csv_files(spark, str(tmp_path))
    assert to_multiset(
        parsed_df.filter("work_year != 'broken'"), *SALARY_FIELDS
    ) == Counter(map(tuple, valid_records))
    assert to_multiset(parsed_df, "work_year")["broken"] == 11


def test_header_mismatch_raises_instead_of_misaligning_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        ",".join(reversed(SALARY_FIELDS)) + "\n" + "x," * 10 + "x"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_files(spark, str(tmp_path)).collect()
