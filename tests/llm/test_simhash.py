import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.types import StructType

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import to_multiset, get_physical_plan
from wagemill.llm import queries
from wagemill.llm.anchors import find_near_duplicate_edges
from wagemill.llm.components import connected_components, reduce_to_star_edges
from wagemill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from wagemill.llm.storage import Workspace
from wagemill.session import create_small_dataframe

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_near_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    canonical_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        canonical_ids.setdefault(components[fingerprint], doc_id)
    return Counter(
        (doc_id, fingerprint, canonical_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def flip_bits(value, bits):
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def collect_near_duplicate_edges(spark, fingerprints, max_distance, **options):
    fingerprints_df = create_small_dataframe(
        spark, [[v] for v in fingerprints], StructType.fromDDL("fingerprint long")
    )
    return [
        tuple(edge)
        for edge in find_near_duplicate_edges(
            fingerprints_df, max_distance, **options
        ).collect()
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
    actual = queries.simhash_groups(spark, sample_dir).collect()
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in actual)
    assert Counter(
        (a, int(b, 16), c) for a, b, c in actual
    ) == reference_near_duplicate_groups(rows)


def test_edge_cases_match_brute_force(spark):
    actual = find_near_duplicate_groups(
        create_corpus_df(spark, EDGE_CASE_ROWS)
    ).collect()
    assert Counter(
        (a, b % 2**64, c) for a, b, c in actual
    ) == reference_near_duplicate_groups(EDGE_CASE_ROWS)


def test_dedup_keeps_exactly_one_row_per_group(spark):
    near_duplicate = (20, generate_text(60_000, seed=7).upper() + " tail")
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, [*EDGE_CASE_ROWS, near_duplicate])
    )
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        [1, 4, 5, 6, 7, 8, 9, 9, -(2**63)]
    )


def test_dedup_shuffles_text_once(spark, tiny_dir):
    deduplicated_df = drop_near_duplicates(queries.read_documents(spark, tiny_dir))
    text_and_canonical_id_exchanges = 2
    assert (
        get_physical_plan(deduplicated_df).count("Exchange")
        == text_and_canonical_id_exchanges
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_anchors_find_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    fingerprints, expected = set(), set()
    for _ in range(1500):
        fingerprint = flip_bits(rng.getrandbits(64), [])
        n_flips = rng.randint(1, distance + 1)
        variant = flip_bits(fingerprint, rng.sample(range(64), n_flips))
        fingerprints |= {fingerprint, variant}
        if n_flips <= distance:
            expected.add((max(fingerprint, variant), min(fingerprint, variant)))
    assert set(collect_near_duplicate_edges(spark, fingerprints, distance)) == expected


def test_splitting_skewed_anchor_preserves_connectivity(spark, as_if_large, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rng = random.Random(1)
    fingerprints = {flip_bits(0, rng.sample(range(32, 64), 6)) for _ in range(500)}
    expected = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert 1 < len(set(expected.values())) < 250
    edges = collect_near_duplicate_edges(spark, fingerprints, 4, residents_per_cell=16)
    assert reference_connected_components(fingerprints, edges) == expected


def test_dense_cluster_produces_sparse_connected_graph(spark):
    cluster = [flip_bits(0, bits) for bits in combinations(range(64), 2)]
    edges = collect_near_duplicate_edges(spark, cluster, 4)
    assert set(reference_connected_components(cluster, edges).values()) == {
        min(cluster)
    }
    assert len(edges) < 20 * len(cluster)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (-1, -2),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    root_by_leaf = {node: root for node, root in expected.items() if node != root}
    assert dict(zip(*reduce_to_star_edges(*np.array(edges).T))) == root_by_leaf

    oriented_edges = [sorted(edge, reverse=True) for edge in edges]
    edges_df = create_small_dataframe(
        spark, oriented_edges, StructType.fromDDL("high long, low long")
    )
    with Workspace(spark, "test") as workspace:
        assert to_multiset(connected_components(edges_df, workspace)) == Counter(
            root_by_leaf.items()
        )
