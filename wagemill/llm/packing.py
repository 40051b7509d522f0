"""Online best-fit packing of tokenized documents into training sequences, in bounded memory.

Each partition keeps a fixed number of sequence buffers open. A piece (a slice of a document) goes
into the buffer with the tightest fit. If none has room, the fullest buffer is flushed so that a new
one can be opened. Buffers still open at the end of their partitions are merged in a second pass.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count, repeat
from operator import attrgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wagemill.llm.batches import iter_chunks
from wagemill.llm.bpe import BpeCodec
from wagemill.llm.documents import sanitize_text
from wagemill.llm.storage import store

_ID_BYTES = 4
_PARTITIONS_PER_MERGE = 8
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, maximum number of open buffers, and padding threshold.

    If a buffer would be flushed with more than ``max_padding`` unused tokens, it is first filled
    with a prefix of the piece that did not fit. When ``max_padding`` equals ``sequence_length``,
    only documents longer than a sequence are split.
    """

    sequence_length: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError("packing needs a positive length and window count")


def pack_documents(
    docs: DataFrame,
    codec: BpeCodec,
    end_id: int,
    rules: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into sequences and return one row per piece. Other columns are dropped.

    Each document is tokenized, terminated with ``end_id`` (``doc_tokens`` tokens in total) and
    split as needed. A piece holds ``length`` tokens beginning at ``start``, encoded in ``ids`` as
    little-endian 32-bit integers, and is placed at ``offset`` in sequence ``sequence_id``.
    Sequences have no gaps, and their ids are unique but not consecutive. The pieces are
    materialized, so the result does not rescan ``docs``.

    A null or empty text produces a single-token piece. Every row is packed, including those with
    null or duplicate ids, and empty input returns an empty result. Best-fit ties go to the oldest
    buffer.
    """
    schema = from_arrow_schema(_PIECE_SCHEMA)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    packed = texts.mapInArrow(partial(_pack_partition, codec, end_id, rules), schema)
    merge_group = floor(spark_partition_id() / _PARTITIONS_PER_MERGE)
    # Packing depends on row order, so materialize it for both branches to see the same task attempt.
    pieces = store(packed.withColumn("merge_group", merge_group), "pieces")

    def repack_group(key: tuple[pa.Scalar], unassigned: pa.Table) -> pa.Table:
        return _repack_partial_sequences(rules, key[0].as_py(), unassigned)

    is_unassigned = isnull("sequence_id")
    repacked = (
        pieces.where(is_unassigned)
        .groupBy("merge_group")
        .applyInArrow(repack_group, schema)
    )
    return pieces.where(~is_unassigned).drop("merge_group").unionByName(repacked)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens`` and ``ids``.

    A sequence is padded to ``sequence_length`` unless its own length is a power of two.
    """
    sorted_piece_ids = sort_array(collect_list(struct("offset", "ids"))).ids
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_piece_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded = rpad("ids", _ID_BYTES * sequence_length, lit(_token_id_to_bytes(pad_id)))
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


@dataclass(frozen=True)
class _Piece:
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.ids[_ID_BYTES * start : _ID_BYTES * end]
        return _Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


@dataclass(eq=False)
class _SequenceBuffer:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece)


class _Packer:
    def __init__(self, rules: PackingConfig) -> None:
        self.rules = rules
        self.open: list[_SequenceBuffer] = []

    def pack(self, pieces: Iterable[_Piece]) -> Iterator[_SequenceBuffer]:
        """Pack the pieces, yielding each buffer as it is flushed."""
        length = self.rules.sequence_length
        for piece in pieces:
            remainder_start = len(piece) - len(piece) % length
            for start in range(0, remainder_start, length):
                yield _SequenceBuffer(0, [piece.part(start, start + length)])
            if remainder_start < len(piece):
                yield from self._place(piece.part(remainder_start, len(piece)))

    def _place(self, piece: _Piece) -> Iterator[_SequenceBuffer]:
        buffer = self._best_fit(len(piece))
        if buffer is None and len(self.open) == self.rules.open_windows:
            fullest = min(self.open, key=attrgetter("room"))
            self.open.remove(fullest)
            if (free_slots := fullest.room) > self.rules.max_padding:
                fullest.add(piece.part(0, free_slots))
                piece = piece.part(free_slots, len(piece))
                buffer = self._best_fit(len(piece))
            yield fullest
        if buffer is None:
            self.open.append(buffer := _SequenceBuffer(self.rules.sequence_length))
        buffer.add(piece)
        if not buffer.room:
            self.open.remove(buffer)
            yield buffer

    def _best_fit(self, length: int) -> _SequenceBuffer | None:
        candidates = (buffer for buffer in self.open if buffer.room >= length)
        return min(candidates, key=attrgetter("room"), default=None)


def _pack_partition(
    codec: BpeCodec,
    end_id: int,
    rules: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and pack one partition. Pieces left in open buffers get a null ``sequence_id``."""
    packer = _Packer(rules)
    end_token = _token_id_to_bytes(end_id)
    sequence_ids = _generate_sequence_ids(2 * TaskContext.get().partitionId())
    for chunk in iter_chunks(batches):
        documents = (
            _Piece(
                doc_id,
                len(ids) + 1,
                0,
                ids.values.to_numpy().astype("<u4").tobytes() + end_token,
            )
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), codec.encode_texts(chunk["text"])
            )
        )
        yield _to_record_batch(packer.pack(documents), sequence_ids)
    yield _to_record_batch(packer.open, repeat(None))


def _repack_partial_sequences(
    rules: PackingConfig, merge_group: int, unassigned: pa.Table
) -> pa.Table:
    """Repack the open buffers from a bounded number of partitions, longest piece first."""
    sorted_pieces = unassigned.sort_by(
        [(name, "descending") for name in ("length", "doc_id", "ids")]
    )
    rows = sorted_pieces.select(["doc_id", "doc_tokens", "start", "ids"]).to_pylist()
    packer = _Packer(rules)
    buffers = list(packer.pack(_Piece(**row) for row in rows))
    buffers += [buffer for buffer in packer.open if buffer.room <= rules.max_padding]

    # Compact the underfilled buffers through a single open buffer, leaving at most one underfilled.
    compactor = _Packer(replace(rules, open_windows=1))
    for buffer in packer.open:
        if buffer.room > rules.max_padding:
            buffers += compactor.pack(buffer.pieces)
    return pa.Table.from_batches(
        [
            _to_record_batch(
                buffers + compactor.open, _generate_sequence_ids(2 * merge_group + 1)
            )
        ]
    )


def _generate_sequence_ids(prefix: int) -> Iterator[int]:
    return count(prefix << 32)


def _to_record_batch(
    buffers: Iterable[_SequenceBuffer], sequence_ids: Iterator[int | None]
) -> pa.RecordBatch:
    rows = []
    for buffer, sequence_id in zip(buffers, sequence_ids):
        offset = 0
        for piece in buffer.pieces:
            placement = {
                "length": len(piece),
                "sequence_id": sequence_id,
                "offset": offset,
            }
            rows.append(vars(piece) | placement)
            offset += len(piece)
    return pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(_ID_BYTES, "little")
