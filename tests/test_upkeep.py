"""Tests for compaction, replay, file loads and pay history, with a focus on crash recovery."""

import pytest

from tests.support import (
    to_multiset,
    crashing_after,
    make_message,
    make_salary_record,
    table,
)
from wagemill.cli import main
from wagemill.errors import RowCountError
from wagemill.operators.messages import (
    repair_deliveries,
    split_deliveries,
    parse_deliveries,
)
from wagemill.plans.compaction import compact_table
from wagemill.plans.queries import compact_salary_table
from wagemill.plans.replay import replay_quarantine
from wagemill.plans.warehouse import SALARY_TABLE, append_new_files
from wagemill.schemas import (
    DELIVERY_SCHEMA,
    INGESTED_SALARY_SCHEMA,
    REJECTED_DELIVERY_SCHEMA,
    SALARY,
    TEXT,
    schema,
)
from wagemill.sources import tables
from wagemill.sources.locations import read_table
from wagemill.sources.tables import ParquetTable
from wagemill.sources.warehouses import FolderWarehouse

MINUTES_PER_DAY = 24 * 60


def create_salaries_df(spark, *amounts):
    return table(
        spark, [make_salary_record(salary_in_usd=amount) for amount in amounts], SALARY
    ).coalesce(1)


def test_compaction_never_drops_or_duplicates_rows(spark, tmp_path, capsys):
    table_dir = tmp_path / "salary table"
    create_salaries_df(spark, 1, 1, 1).write.parquet(str(table_dir))
    salaries = ParquetTable(spark, str(table_dir), SALARY)
    (large_file,) = salaries.files.live()
    for load_id in "ab":
        salaries.append(create_salaries_df(spark, 2), load_id)

    with crashing_after(tables, "write_dataset"):
        compact_table(salaries.files, small_rows=3)
    assert to_multiset(salaries.read(), "salary_in_usd") == {1: 3, 2: 2}

    assert main(["compact", "--table", str(table_dir), "--small-rows", "3"]) == 0
    assert to_multiset(read_table(spark, str(table_dir)), "salary_in_usd") == {
        1: 3,
        2: 2,
    }
    live_files = salaries.files.live()
    replaced_files = capsys.readouterr().out.splitlines()
    assert large_file in live_files and len(live_files) == len(replaced_files) == 2

    (table_dir / replaced_files[0]).unlink()
    for load_id in "abc":
        salaries.append(create_salaries_df(spark, 3), load_id)
    compact_table(salaries.files)
    assert len(salaries.files.live()) == 1
    assert to_multiset(salaries.read(), "salary_in_usd") == {1: 3, 2: 2, 3: 1}


def test_rewrite_aborts_on_row_count_mismatch(spark, tmp_path):
    salaries = ParquetTable(spark, str(tmp_path), SALARY)
    salaries.append(create_salaries_df(spark, 1, 2), "a")
    with pytest.raises(RowCountError):
        salaries.files.rewrite(
            salaries.files.live(), create_salaries_df(spark, 1), 2, "short"
        )
    assert to_multiset(salaries.files.read(), "salary_in_usd") == {1: 1, 2: 1}


def test_repair_fixes_only_number_formatting(spark):
    expected_repairs = {" $1,234,567.9 ": 1234567, "50%": 50, 70000.9: 70000, " ": None}
    invalid_values = ["120k", "$", "$$5", "1,23", "1,2345", ",123", "5.", "1.5e3"]
    messages = [
        make_message(offset, salary_in_usd=value)
        for offset, value in enumerate([*expected_repairs, *invalid_values])
    ]
    parsed_rows = (
        repair_deliveries(table(spark, messages, DELIVERY_SCHEMA))
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.reason or row.salary_in_usd for row in parsed_rows] == [
        *expected_repairs.values(),
        *["bad_number"] * len(invalid_values),
    ]


def test_interrupted_replay_completes_after_quarantine_changes(spark, tmp_path):
    salaries = ParquetTable(spark, f"{tmp_path}/salaries", INGESTED_SALARY_SCHEMA)
    quarantine = ParquetTable(spark, f"{tmp_path}/quarantine", REJECTED_DELIVERY_SCHEMA)

    def quarantine_messages(load_id, *messages):
        parsed_df = parse_deliveries(table(spark, messages, DELIVERY_SCHEMA))
        quarantine.append(split_deliveries(parsed_df).rejected, load_id)

    repairable = make_message(0, salary="85,000")
    unrepairable = make_message(1, salary="120k")
    quarantine_messages("first", repairable, repairable, unrepairable)
    with crashing_after(ParquetTable, "append"):
        replay_quarantine(quarantine.files, salaries)
    quarantine_messages("second", repairable)
    compact_table(quarantine.files)
    replay_args = [
        "replay",
        "--quarantine",
        quarantine.folder,
        "--salaries",
        salaries.folder,
    ]
    for _ in range(2):
        assert main(replay_args) == 0
        assert to_multiset(salaries.read(), "salary") == {85000: 3}
        assert to_multiset(quarantine.read(), "payload") == {unrepairable["payload"]: 1}


@pytest.mark.parametrize("writes", [1, 3])
def test_interrupted_file_load_completes_before_loading_new_files(
    spark, tmp_path, writes
):
    staging_dir = f"{tmp_path}/stage"
    warehouse = FolderWarehouse(spark, f"{tmp_path}/warehouse")
    raw_df = table(spark, [{"SALARY": "1e3"}, {"SALARY": "much"}], schema(SALARY=TEXT))
    raw_df.coalesce(1).write.parquet(f"{staging_dir}/monday")
    with crashing_after(FolderWarehouse, "write", writes):
        append_new_files(spark, staging_dir, warehouse, SALARY_TABLE)
    create_salaries_df(spark, 1).write.parquet(staging_dir, mode="append")

    assert (
        main(["load-new", "--stage", staging_dir, "--warehouse", warehouse.folder]) == 0
    )
    assert append_new_files(spark, f"file:{staging_dir}/", warehouse, SALARY_TABLE) == 0
    assert to_multiset(warehouse.read("salary_data"), "salary") == {1000: 1, 100000: 1}
    (rejected,) = warehouse.read("salary_data_files_quarantine").collect()
    assert (
        "/monday/" in rejected.staged_file
        and rejected.reason == "Cannot convert: salary"
    )
