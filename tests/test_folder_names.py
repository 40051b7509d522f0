"""Check that glob characters in folder names are treated literally and never match siblings."""

import pytest

from tests.support import to_multiset
from wagemill.schemas import LONG, TEXT, schema
from wagemill.session import create_small_dataframe
from wagemill.sources.files import list_dataset_folders
from wagemill.sources.tables import (
    KeyedTable,
    ParquetTable,
    PartitionedTable,
    read_parquet_table,
)
from wagemill.sources.warehouses import FolderWarehouse

KEY_PAYLOAD_SCHEMA = schema(key=LONG, payload=TEXT)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "pay [2024] {eu}")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, KEY_PAYLOAD_SCHEMA)


def test_parquet_table_read_append_and_compaction(spark, pairs, folder):
    pairs((1, "plain")).write.parquet(folder)
    pairs((9, "neighbour")).write.parquet(folder.replace("[2024] {eu}", "2 eu"))
    table = ParquetTable(spark, folder, KEY_PAYLOAD_SCHEMA)
    assert to_multiset(table.read(), "key") == {1: 1}

    for _ in range(2):
        table.append(pairs((2, "loaded")), "first")
    table.files.rewrite(table.files.live(), table.read(), 2, "compaction")
    assert to_multiset(read_parquet_table(spark, folder), "key") == {1: 1, 2: 1}


def test_partitioned_and_keyed_tables(spark, pairs, folder):
    partitioned_table = PartitionedTable(
        spark, f"{folder}/partitioned", KEY_PAYLOAD_SCHEMA, "key"
    )
    partitioned_table.append(pairs((1, "a")), "first")
    assert to_multiset(partitioned_table.read(), "payload") == {"a": 1}

    keyed_table = KeyedTable(spark, f"{folder}/keyed", KEY_PAYLOAD_SCHEMA, ["key"])
    keyed_table.upsert(pairs((1, "b")), version=7)
    assert keyed_table.version() == 7 and to_multiset(
        keyed_table.read(), "payload"
    ) == {"b": 1}
    assert set(list_dataset_folders(spark, folder)) == {"partitioned", "keyed"}


def test_warehouse_resolves_table_paths(spark, pairs, folder):
    warehouse = FolderWarehouse(spark, folder)
    warehouse.write("pay", pairs((1, "a")), "append")
    assert to_multiset(warehouse.read_or_empty("pay", KEY_PAYLOAD_SCHEMA), "key") == {
        1: 1
    }
    assert to_multiset(warehouse.read("pay"), "key") == {1: 1}
