import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, generate_text, read_rows
from tests.support import to_multiset, get_physical_plan
from wagemill.llm import queries
from wagemill.llm.sharding import assign_shards, shard_prefix, write_shards

ROWS = [(n, generate_text(5 + n % 40 if n % 25 else 330, seed=n)) for n in range(600)]


def reference_shard_assignments(rows, limit, prefix=""):
    if len(rows) <= 1 or sum(row.n_bytes for row in rows) <= limit:
        return {row.doc_id: prefix for row in rows}
    assignments = {}
    for child_prefix in (prefix + "0", prefix + "1"):
        child_rows = [
            row for row in rows if f"{row.hash % 2**64:064b}".startswith(child_prefix)
        ]
        assignments |= reference_shard_assignments(child_rows, limit, child_prefix)
    return assignments


def assert_shards_within_limit(sharded_df, limit):
    doc_sizes_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        doc_sizes_by_shard[row.shard_id].append(len((row.text or "").encode()))
    assert None not in doc_sizes_by_shard
    assert all(
        sum(sizes) <= limit or len(sizes) == 1 for sizes in doc_sizes_by_shard.values()
    )


@pytest.mark.parametrize("limit", [2000, 30_000])
def test_only_oversized_buckets_split(spark, limit):
    sharded_df = assign_shards(create_corpus_df(spark, ROWS), limit)
    rows = sharded_df.withColumns(
        {"hash": xxhash64("doc_id", "text"), "prefix": shard_prefix("shard_id")}
    ).collect()
    assert len(rows) == len(ROWS)
    assert {row.doc_id: row.prefix for row in rows} == reference_shard_assignments(
        rows, limit
    )
    assert all(row.shard_depth == len(row.prefix) for row in rows)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded_df))


def test_shard_limit_holds_for_edge_cases_and_duplicates(spark, as_if_large):
    rows = (
        EDGE_CASE_ROWS
        + [(77, "the same row")] * 900
        + [(None, f"no id {n}") for n in range(900)]
    )
    sharded_df = assign_shards(create_corpus_df(spark, rows), 3000)
    assert to_multiset(sharded_df, "doc_id", "text") == Counter(rows)
    assert_shards_within_limit(sharded_df, 3000)


def test_writes_one_file_per_shard_and_rejects_existing_path(spark, tmp_path):
    output_dir = tmp_path / "shards"
    written_df = write_shards(create_corpus_df(spark, ROWS), str(output_dir), 30_000)
    assert to_multiset(written_df, "doc_id", "text") == Counter(ROWS)
    assert_shards_within_limit(written_df, 30_000)
    file_counts = Counter(path.parent.name for path in output_dir.rglob("*.parquet"))
    assert file_counts == {
        f"shard_id={shard}": 1 for shard in to_multiset(written_df, "shard_id")
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(create_corpus_df(spark, ROWS), str(output_dir))


def test_write_parallelism_scales_with_shard_count(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    write_shards(create_corpus_df(spark, ROWS), str(tmp_path / "shards [1]"), 6000)
    files_per_task = Counter(
        path.name.split("-")[1] for path in tmp_path.rglob("*.parquet")
    )
    assert files_per_task.total() > 20 and max(files_per_task.values()) <= 5


def test_query_lists_every_document(spark, tiny_dir):
    expected = Counter(
        (row["doc_id"], len(row["text"].encode())) for row in read_rows(tiny_dir)
    )
    assert (
        to_multiset(queries.sharded_documents(spark, tiny_dir), "doc_id", "n_bytes")
        == expected
    )
