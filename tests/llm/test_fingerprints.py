import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_words,
    generate_text,
)
from tests.support import to_multiset
from wagemill.llm.batches import mix64
from wagemill.llm.fingerprints import (
    _EMPTY_BIN,
    MinHasher,
    _densify,
    fingerprint_to_hex,
    with_fingerprints,
)


def jaccard(*texts):
    left_shingles, right_shingles = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(str.split, texts)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimate_similarities(spark, pairs, hasher=MinHasher()):
    docs = create_corpus_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "other string"
    )
    similarity = hasher.similarity(
        hasher.fingerprint("text"), hasher.fingerprint("other")
    )
    return np.array(
        [value for _, value in sorted(docs.select("doc_id", similarity).collect())]
    )


@pytest.mark.parametrize("words, bits", [(20, 4), (1000, 4), (1000, 1), (60, 16)])
def test_jaccard_estimates_are_unbiased_with_low_variance(spark, words, bits):
    pairs = []
    for seed in range(200):
        base_words = generate_words(words, seed)
        n_shared = words * (5 + seed % 5) // 10
        pairs.append(
            (
                " ".join(base_words),
                " ".join(
                    [
                        *base_words[:n_shared],
                        generate_text(words - n_shared, 999 + seed),
                    ]
                ),
            )
        )
    errors = estimate_similarities(spark, pairs, MinHasher(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.06


def test_similarity_of_equal_unrelated_and_empty_texts(spark):
    equal_pairs = [
        ("Some  Words\n", "some words"),
        (None, " "),
        (generate_text(500, 1), generate_text(500, 1)),
    ]
    unrelated_pairs = [
        ("", "word"),
        *(
            (generate_text(3, seed), generate_text(3, seed + 999))
            for seed in range(200)
        ),
    ]
    similarities = estimate_similarities(spark, equal_pairs + unrelated_pairs)
    assert similarities[:3].tolist() == [1, 1, 1]
    assert similarities[3:].min() >= 0 and similarities[3:].max() < 0.1


def test_fingerprints_are_independent_of_partitioning(spark):
    def collect_fingerprints(docs):
        return to_multiset(
            with_fingerprints(docs).select("text", fingerprint_to_hex("fingerprint"))
        )

    baseline = collect_fingerprints(create_corpus_df(spark, EDGE_CASE_ROWS).coalesce(1))
    assert baseline == collect_fingerprints(
        create_corpus_df(spark, EDGE_CASE_ROWS).repartition(7)
    )
    assert baseline.total() == len(EDGE_CASE_ROWS)
    assert {len(fingerprint_hex) for _, fingerprint_hex in baseline} == {256}


def test_densify_fills_empty_bins_from_first_non_empty_probe():
    rng = np.random.default_rng(0)
    min_hashes = rng.integers(0, 2**63, (40, 64), dtype=np.uint64)
    min_hashes[:, 1:][
        rng.random((40, 63)) < np.linspace(0, 1, 40)[:, None]
    ] = _EMPTY_BIN
    for sparse, dense in zip(min_hashes, _densify(min_hashes)):
        for bin_index in range(64):
            probes = [bin_index, *mix64((bin_index << 32) + np.arange(2000)) % 64]
            assert dense[bin_index] == next(
                sparse[i] for i in probes if sparse[i] != _EMPTY_BIN
            )


def test_similarity_is_null_for_null_fingerprint(spark):
    null_fingerprint = lit(None).cast("array<long>")
    fingerprints_df = with_fingerprints(create_corpus_df(spark, [(1, "word")]))
    assert (
        fingerprints_df.select(
            MinHasher().similarity("fingerprint", null_fingerprint)
        ).first()[0]
        is None
    )
