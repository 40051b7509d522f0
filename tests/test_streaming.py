"""Test that restarts, replays and late-arriving data do not change streaming output."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest

from tests.support import (
    get_physical_plan,
    table,
)
from wagemill.schemas import (
    DELIVERY_SCHEMA,
    INGESTED_SALARY_SCHEMA,
    REJECTED_DELIVERY_SCHEMA,
    REQUEST_SCHEMA,
    SALARY,
)
from wagemill.sources.data_folder import DataFolder
from wagemill.sources.tables import ParquetTable
from wagemill.streaming import monitors
from wagemill.streaming.archive import get_new_messages


class UnreachableTable(ParquetTable):
    def append(self, df, load_id):
        raise ConnectionError("an outage, made up for the test")


def run_two_batches_and_replay(source, folder, output_dir, run_stream):
    """Process the rows in two randomly ordered batches, then replay the last batch.

    Deleting a batch's commit log entry makes Spark treat it as having crashed just after writing.
    """
    source_table = pq.read_table(source)
    shuffled_indices = random.Random(0).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    folder.mkdir()
    for part in (0, 1):
        pq.write_table(
            source_table.take(shuffled_indices[part::2]), folder / f"{part}.parquet"
        )
        run_stream()
    commit_files = list(output_dir.glob("progress/*/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    run_stream()


@pytest.fixture
def ingest_tables(spark, tmp_path):
    return (
        ParquetTable(spark, str(tmp_path / "salaries"), INGESTED_SALARY_SCHEMA),
        ParquetTable(spark, str(tmp_path / "rejects"), REJECTED_DELIVERY_SCHEMA),
    )


def test_running_summary_does_not_sort_deliveries(spark, tiny_dir):
    deliveries_df = DataFolder(spark, tiny_dir).read("salary_messages")
    assert "Sort" not in get_physical_plan(
        monitors.aggregate_topic_totals(deliveries_df)
    )


def test_archiving_shuffles_each_payload_once(
    spark, tiny_dir, awkward_dir, as_if_large
):
    incoming_df, archived_df = (
        DataFolder(spark, path).read("salary_messages")
        for path in (tiny_dir, awkward_dir)
    )
    expected_shuffles = 2  # One for the payloads and one for the archived IDs.
    plan = get_physical_plan(get_new_messages(incoming_df, archived_df))
    assert plan.count("Exchange") == expected_shuffles
