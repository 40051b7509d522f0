import struct
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, read_rows
from wagemill.llm import queries
from wagemill.llm.packing import (
    PackingConfig,
    _Packer,
    _Piece,
    assemble_sequences,
    pack_documents,
)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def check_contiguous_and_sum_lengths(pieces, group_col, offset_col):
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece.length > 0 and piece[offset_col] == totals[piece[group_col]]
        totals[piece[group_col]] += piece.length
    return totals


def make_rows_with_token_counts(*lengths):
    """Build document rows with the given token counts, including the end-of-document token."""
    return [(doc_id, " a" * (length - 1)) for doc_id, length in enumerate(lengths)]


def test_query_packs_every_token_once_with_bounded_padding(
    spark, sample_dir, tokenizer
):
    ids_by_doc = {
        row["doc_id"]: tokenizer.encode(row["text"]).ids + [1]
        for row in read_rows(sample_dir)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert check_contiguous_and_sum_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids_by_doc[doc_id]) for doc_id in ids_by_doc
    }
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[piece.start :][: piece.length])
        )
    sizes = check_contiguous_and_sum_lengths(pieces, "sequence_id", "offset").values()
    assert max(sizes) == 2048 and sum(size < 2048 - 16 for size in sizes) <= 1


def test_handles_edge_case_rows(spark, codec, tokenizer):
    pieces = pack_documents(create_corpus_df(spark, EDGE_CASE_ROWS), codec, 1).collect()
    token_counts = Counter(
        (p.doc_id, token_id)
        for p in pieces
        for (token_id,) in struct.iter_unpack("<I", p.ids)
    )
    assert token_counts == Counter(
        (doc_id, token_id)
        for doc_id, text in EDGE_CASE_ROWS
        for token_id in tokenizer.encode(text or "").ids + [1]
    )
    assert (
        max(check_contiguous_and_sum_lengths(pieces, "sequence_id", "offset").values())
        <= 2048
    )


@pytest.mark.parametrize(
    "max_padding, closed, still_open",
    [(10, [[7, 2]], [[5], [6]]), (0, [[7, 2, 1], [5, 5]], [])],
)
def test_packer_uses_best_fit_and_emits_fullest_window(max_padding, closed, still_open):
    packer = _Packer(
        PackingConfig(sequence_length=10, open_windows=2, max_padding=max_padding)
    )
    emitted = list(packer.pack(_Piece(0, n, 0, bytes(4 * n)) for n in (5, 7, 2, 6)))
    assert [list(map(len, window.pieces)) for window in emitted] == closed
    assert [list(map(len, window.pieces)) for window in packer.open] == still_open


def test_merges_partial_sequences_across_partitions(spark, codec):
    docs = create_corpus_df(spark, make_rows_with_token_counts(*[5] * 8)).repartition(8)
    pieces = pack_documents(docs, codec, 1, PackingConfig(20, max_padding=20)).collect()
    assert list(
        check_contiguous_and_sum_lengths(pieces, "sequence_id", "offset").values()
    ) == [20, 20]


def test_pads_sequences_unless_length_is_power_of_two(spark, codec, tokenizer):
    config = PackingConfig(12, max_padding=12)
    pieces_df = pack_documents(
        create_corpus_df(spark, make_rows_with_token_counts(8, 11)), codec, 1, config
    )
    sequences = {
        row.n_tokens: row.ids for row in assemble_sequences(pieces_df, 9, 12).collect()
    }
    token_ids = tokenizer.encode(" a").ids
    assert sequences == {
        8: pack_token_ids(token_ids * 7 + [1]),
        11: pack_token_ids(token_ids * 10 + [1, 9]),
    }
