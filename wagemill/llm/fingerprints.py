"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once, the hash selects a bin, and each bin keeps its minimum. An empty bin
copies the value of the first non-empty bin in its own probe sequence (optimal densification;
Shrivastava, 2017). Only a few low-order bits per bin are stored (Li and König, 2010).
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    greatest,
    isnotnull,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from wagemill.llm.batches import PhraseHasher, Words, map_chunks, mix64
from wagemill.llm.documents import sanitize_text

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of ``bins * bits`` bits from a text's set of lowercased shingles.

    A text with fewer than ``shingle_words`` words is treated as one shingle. All texts without
    words share one fingerprint, which is dissimilar to that of any text with words.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole longs"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs a word")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the MinHash bins of a text, packed into an array of longs."""
        return map_chunks(sanitize_text(text), self._fingerprints, "array<long>")

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity, between 0 and 1, from two fingerprints.

        The estimate corrects for different minima colliding in their stored bits, which happens
        with probability 1 / 2 ** bits. The result is null if either fingerprint is null.
        """
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = lit(int(np.uint64(lowest_bits).view(np.int64))).cast("long")

        def count_differing_bins(left_packed: Column, right_packed: Column) -> Column:
            diff_bits = left_packed.bitwiseXOR(right_packed)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**step))
            return bit_count(diff_bits.bitwiseAND(mask))

        num_differing_bins = aggregate(
            zip_with(left, right, count_differing_bins), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - num_differing_bins / (self.bins * (1 - 2.0**-self.bits))
        return when(isnotnull(left) & isnotnull(right), greatest(estimate, lit(0.0)))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = Words.of(pc.utf8_lower(texts))
        text_indices, starts, ends = words.shingles(self.shingle_words)
        hashes = PhraseHasher(words)(starts, ends)
        bin_indices = ((hashes >> 32) * np.uint64(self.bins) >> 32).astype(np.int64)
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN)
        np.minimum.at(
            min_hashes.ravel(), text_indices * self.bins + bin_indices, hashes
        )

        # Salt by bin index so that bins filled from the same minimum collide independently.
        salts = mix64(np.arange(self.bins))
        low_bits = mix64(_densify(min_hashes) ^ salts) & np.uint64(2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * (self.bins // len(shifts))
        return pa.ListArray.from_arrays(offsets, packed.view(np.int64))


def with_fingerprints(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Add or replace the ``fingerprint`` column. Fingerprints are deterministic across runs.

    Null text is treated as empty, and long text is not truncated. All rows are preserved,
    including duplicates, and empty input produces empty output.
    """
    return docs.withColumn("fingerprint", hasher.fingerprint("text"))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_parts = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(hex_parts, ""))


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill empty bins. Each probe depends only on the bin index and attempt, never on the text."""
    is_filled = min_hashes != _EMPTY_BIN
    densified = min_hashes.copy()
    rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    attempt_counter = count()
    while len(rows):
        attempts = np.fromiter(
            attempt_counter, np.int64, min(max(1, _PROBE_BATCH_SIZE // len(rows)), 64)
        )
        probes = (
            mix64(bins[:, None] << 32 | attempts) % np.uint64(min_hashes.shape[1])
        ).astype(np.int64)
        hits = is_filled[rows[:, None], probes]
        source_bins = probes[np.arange(len(rows)), hits.argmax(axis=1)]
        found = hits.any(axis=1)
        densified[rows[found], bins[found]] = min_hashes[
            rows[found], source_bins[found]
        ]
        rows, bins = rows[~found], bins[~found]
    return densified
