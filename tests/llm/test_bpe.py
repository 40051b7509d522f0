import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, read_rows
from tests.support import to_multiset
from wagemill.llm import queries
from wagemill.llm.bpe import BpeCodec

# Fragments that trigger lookahead or lookbehind in the pre-tokenizer.
EDGE_CASE_FRAGMENTS = [
    *"'sStTdmlrev '!?.1 \n\n\t\r\x1c\x85\xa0\u2003\u3000\u200bé漢😀",
    *("'ll", "'re", "'ve", "  ", "the", "qz", "--", "’", "<|endoftext|>", "<|endof"),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=12))
def test_fragment_encoding_matches_full_text_encoding(codec, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == expected


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("aaeilnrstéя漢", min_size=1, max_size=80), min_size=1, max_size=40)
)
def test_merges_match_reference_tokenizer_for_short_and_long_words(
    codec, tokenizer, words
):
    text = " ".join(words)
    assert codec.encode_texts(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


def test_query_matches_reference_tokenizer(spark, tiny_dir, tokenizer):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter()
    for row in read_rows(tiny_dir):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        expected[
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"]),
        ] += 1
    assert to_multiset(queries.bpe_round_trip(spark, tiny_dir)) == expected


def test_edge_case_rows_round_trip(spark, codec, tokenizer):
    encoded_df = create_corpus_df(spark, EDGE_CASE_ROWS).withColumn(
        "ids", codec.encode("text")
    )
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, codec, tokenizer):
    partial_emoji_ids = tokenizer.encode("😀").ids[:1]
    id_lists = [
        None,
        [],
        [None, 64],
        [-1, 64, 10**6],
        partial_emoji_ids + [64, 187, 50256],
    ]
    docs = create_corpus_df(
        spark, [(1, None, ids) for ids in id_lists], "ids array<int>"
    )
    for row in docs.withColumn("decoded", codec.decode("ids")).collect():
        valid_ids = [
            token_id
            for token_id in row.ids or []
            if token_id is not None and token_id >= 0
        ]
        assert row.decoded == tokenizer.decode(valid_ids, skip_special_tokens=False)


def test_rejects_tokenizer_with_normalizer(tokenizer, tmp_path):
    normalizing_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    normalizing_tokenizer.normalizer = normalizers.NFC()
    normalizing_tokenizer.save(path := str(tmp_path / "normalizing.json"))
    with pytest.raises(ValueError, match="plain byte-level"):
        BpeCodec(path)
