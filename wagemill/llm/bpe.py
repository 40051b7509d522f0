"""Byte-level BPE encoding and decoding that splits text at forced token boundaries.

If two bytes are never adjacent in a vocabulary token, no merge can join them. A text can be split
between all such pairs, its fragments encoded independently, and their token ids concatenated.
Fragments are about a word long and repeat often, so they are deduplicated per chunk before encoding.
"""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce
from tokenizers import Tokenizer, models, pre_tokenizers

from wagemill.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    map_chunks,
    unflatten_bytes,
)
from wagemill.llm.documents import sanitize_text
from wagemill.llm.vocabulary import get_token_bytes

# A short fragment that the pre-tokenizer treats as one word: letters with an optional leading space.
_PLAIN_WORD_PATTERN = r"^ ?[^\P{L}\x{10000}-\x{10FFFF}]+$"
_MAX_PLAIN_WORD_LENGTH = 64
_NO_MERGE = np.iinfo(np.uint64).max
_MAX_WHITESPACE_CODE_POINT = 0x3000


class BpeCodec:
    """BPE encoder and decoder that matches the ``tokenizers`` library for the same tokenizer file.

    It does not add special tokens, truncate or pad.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        _validate_byte_level_tokenizer(self._tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokens = pa.array(get_token_bytes(self._tokenizer), pa.large_binary())
        self._is_forced = _build_split_boundary_table(self._tokens.to_pylist())
        self._is_settled = _build_safe_suffix_table()
        self._merges = _MergeTable(self._tokenizer, self._tokens.to_pylist())

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids. Null or empty text gives an empty array."""
        return map_chunks(sanitize_text(text), self.encode_texts, "array<int>")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens.

        Null and unknown ids are skipped, a null array decodes to an empty string, and invalid
        UTF-8 bytes become replacement characters.
        """
        tokens = pa.concat_arrays([self._tokens, pa.array([b""], self._tokens.type)])

        def decode_chunk(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            lookup_ids = np.where(
                (flat_ids >= 0) & (flat_ids < len(tokens)), flat_ids, len(tokens) - 1
            )
            data, offsets = flatten_bytes(tokens.take(lookup_ids))
            texts = unflatten_bytes(
                data, offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
            )
            decoded = [raw.decode(errors="replace") for raw in texts.to_pylist()]
            return pa.array(decoded, pa.string())

        return map_chunks(coalesce(token_ids, array()), decode_chunk, "string")

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode a chunk of non-null texts, for operators that need the ids inside a task."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        fragments = unflatten_bytes(data, split_offsets).dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary.cast(pa.large_string()))
        id_bytes, byte_offsets = flatten_bytes(encoded.take(fragments.indices))
        token_offsets = byte_offsets[np.searchsorted(split_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(token_offsets, pa.int32()), id_bytes.view(np.int32)
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = self._is_forced.take(
            byte_pairs[1:]
        ) & self._is_settled.take(byte_pairs[:-1])
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Encode each fragment as packed token ids, four bytes per id.

        A ``tokenizers`` call costs far more than merging one word, so plain words take a vectorized
        fast path. Fragments that may need further splitting fall back to the library.
        """
        is_plain = np.array(pc.match_substring_regex(fragments, _PLAIN_WORD_PATTERN))
        is_plain &= pc.binary_length(fragments).to_numpy() <= _MAX_PLAIN_WORD_LENGTH
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain &= ~np.asarray(pc.match_substring(fragments, added_token.content))

        # Disable the library's word cache, which would outlive the task in a reused worker.
        self._tokenizer.model._resize_cache(0)
        fallback_ids = [
            np.int32(
                self._tokenizer.encode(fragment, add_special_tokens=False).ids
            ).tobytes()
            for fragment in fragments.filter(~is_plain).to_pylist()
        ]
        return _merge_by_position(
            [
                self._merges.apply(fragments.filter(is_plain)),
                pa.array(fallback_ids, pa.large_binary()),
            ],
            [np.flatnonzero(is_plain), np.flatnonzero(~is_plain)],
        )


class _MergeTable:
    """A tokenizer's BPE merge rules, ordered by rank."""

    def __init__(self, tokenizer: Tokenizer, tokens: list[bytes]) -> None:
        model = json.loads(tokenizer.to_str())["model"]
        vocab, merges = model["vocab"], model["merges"]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._results = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._byte_ids = np.array([tokens.index(bytes([byte])) for byte in range(256)])

    def apply(self, words: pa.Array) -> pa.Array:
        """Merge each word's best-ranked pair (leftmost on ties) until no merge rule applies.

        Words with the same token count form the rows of a matrix. Each iteration removes one
        column and appends the words whose initial length matches the new width.
        """
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        max_length = lengths.max(initial=1)
        active_rows = np.empty(0, np.int64)
        ids = np.empty((0, max_length), np.int64)
        encoded_parts, finished_rows = [], []
        for length in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            active_rows = np.concatenate([active_rows, new_rows])
            ids = np.vstack(
                [ids, self._byte_ids[data[offsets[new_rows, None] + np.arange(length)]]]
            )

            pairs = ids[:, :-1] << 32 | ids[:, 1:]
            ranks = np.full(ids.shape, _NO_MERGE)
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            positions = ranks.argmin(axis=1, keepdims=True)
            best_ranks = np.take_along_axis(ranks, positions, axis=1)
            can_merge = best_ranks[:, 0] != _NO_MERGE

            finished_ids = ids[~can_merge].astype(np.int32)
            encoded_parts.append(
                unflatten_bytes(
                    finished_ids.ravel(), np.arange(len(finished_ids) + 1) * 4 * length
                )
            )
            finished_rows.append(active_rows[~can_merge])

            active_rows = active_rows[can_merge]
            ids = ids[can_merge]
            positions = positions[can_merge]
            np.put_along_axis(
                ids, positions, self._results[best_ranks[can_merge]], axis=1
            )
            ids = ids[np.arange(length) != positions + 1].reshape(
                len(active_rows), length - 1
            )
        return _merge_by_position(encoded_parts, finished_rows)


def _merge_by_position(parts: list[pa.Array], positions: list[np.ndarray]) -> pa.Array:
    """Concatenate ``parts`` and reorder the values by their target ``positions``."""
    return pa.concat_arrays(parts).take(np.argsort(np.concatenate(positions)))


def _build_split_boundary_table(tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text can be split.

    Never split inside a UTF-8 character or before an apostrophe. The preceding character decides
    whether the tokenizer treats an apostrophe as the start of a contraction.
    """
    can_split = np.ones((256, 256), bool)
    for pair in {pair for token in tokens for pair in zip(token, token[1:])}:
        can_split[pair] = False
    can_split[:, 0x80:0xC0] = False
    can_split[:, ord("'")] = False
    return can_split.ravel()


def _build_safe_suffix_table() -> np.ndarray:
    """Build a lookup table of the two-byte suffixes that can safely end a fragment.

    A suffix is safe if the fragment is pre-tokenized the same way regardless of what follows.
    The tokenizer looks ahead after whitespace and within a contraction such as 'll.
    """
    is_safe = np.ones((256, 256), bool)
    is_safe[ord("'"), :] = is_safe[:, ord("'")] = False
    for space in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        *leading_bytes, last_byte = space.encode()
        is_safe[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = False
    return is_safe.ravel()


def _validate_byte_level_tokenizer(tokenizer: Tokenizer) -> None:
    """Reject tokenizer settings that make a fragment's token ids depend on its context."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        isinstance(model, models.BPE)
        and not (model.dropout or model.ignore_merges)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and set(pre_tokenizers.ByteLevel.alphabet()) <= tokenizer.get_vocab().keys()
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(
            "forced boundaries need a plain byte-level BPE without a normalizer"
        )
