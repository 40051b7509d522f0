"""Language identification using string-kernel ridge regression.

The blended-spectrum presence kernel counts the n-grams, up to a maximum length, that two texts
share, normalized so that self-similarity is 1. The Nyström approximation represents each text by
its kernel values against a few landmark texts, and a one-vs-rest ridge regression is fitted for
each language.

Long texts contain nearly every n-gram, which weakens the signal, so texts are scored in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from wagemill.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    flatten_bytes,
    map_chunks,
    make_struct_array,
)
from wagemill.llm.documents import sanitize_text, with_struct_fields
from wagemill.llm.sampling import balanced_sample
from wagemill.llm.storage import Workspace
from wagemill.operators.columns import unique_column_name

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double"
_MATMUL_BATCH_SIZE = 32
_BLOCK_CHARACTERS = 4096


@dataclass(frozen=True)
class NgramHasher:
    """Hashes byte n-grams of lowercased text, up to length ``longest``, to 2 ** ``bits`` features."""

    longest: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield binary feature vectors in small batches, with one row per text."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        hashes = np.ones(len(data) + 1, np.uint32)
        feature_indices = []
        for shift in range(self.longest):
            hashes = (hashes[:-1] + data[shift:]) * np.uint32(0x9E3779B1)
            feature_indices.append(hashes >> (32 - self.bits))
        for batch_start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            batch_offsets = offsets[batch_start : batch_start + _MATMUL_BATCH_SIZE + 1]
            batch = np.zeros((len(batch_offsets) - 1, 2**self.bits), bool)
            for row, start, end in zip(batch, batch_offsets, batch_offsets[1:]):
                for shift, indices in enumerate(feature_indices):
                    row.put(indices[start : max(start, end - shift)], True)
            yield batch

    def project(self, texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by ``matrix``."""
        return np.vstack(
            [
                batch @ matrix / _compute_row_norms(batch)
                for batch in self.presence(texts)
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` is the landmark feature matrix times the dual coefficients.

    Precomputing this product reduces scoring a batch to one matrix multiplication whose cost is
    independent of the number of landmarks.
    """

    languages: tuple[str, ...]
    spectrum: NgramHasher
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language, scored by its share of the positive regression outputs."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.languages and has_letter.any():
            outputs = self._outputs(texts.filter(has_letter))
            predictions[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            clipped = np.maximum(outputs, 1e-9)
            scores[has_letter] = (clipped.max(axis=1) / clipped.sum(axis=1)).round(6)
        return make_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )

    def _outputs(self, texts: pa.Array) -> np.ndarray:
        """Average the regression outputs over each text's blocks, weighted by letter count.

        Counting only letters keeps a long numeric table from outweighing the surrounding prose.
        """
        blocks_by_text = [_split_into_blocks(text) for text in texts.to_pylist()]
        blocks = [block for text_blocks in blocks_by_text for block in text_blocks]
        offsets = lengths_to_offsets(
            [len(text_blocks) for text_blocks in blocks_by_text]
        )[:-1]
        letter_counts = np.maximum([[_count_letters(block)] for block in blocks], 1e-9)
        chunks = iter_chunks([pa.array(blocks, pa.large_string())])
        outputs = np.vstack(
            [self.spectrum.project(chunk, self.weights) for chunk in chunks]
        )
        return np.add.reduceat(outputs * letter_counts, offsets) / np.add.reduceat(
            letter_counts, offsets
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 6000,
    n_landmarks: int = 256,
    ridge_alpha: float = 0.1,
    spectrum: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Train a classifier for ``lang`` on the full text of at most ``max_examples`` documents.

    Rows with a null id, a null language or no letters are ignored. If no rows remain, the model has
    no languages and predicts ``und`` for every text.
    """
    labelled = docs.select("doc_id", col("lang").alias("label"), "text")
    with Workspace(docs.sparkSession, "language_model") as workspace:
        sample = balanced_sample(labelled, labelled, max_examples)
        examples = workspace.store(
            sample.filter(col("text").rlike(_LETTER_PATTERN)), "examples"
        )
        labels = examples.select("label").distinct().collect()
        languages = tuple(sorted(row.label for row in labels))
        if not languages:
            return LanguageModel((), spectrum, np.zeros((2**spectrum.bits, 0)))

        packed_landmarks = _build_landmark_features(examples, n_landmarks, spectrum)
        products = (
            examples.mapInArrow(
                partial(
                    _compute_kernel_products, spectrum, packed_landmarks, languages
                ),
                "cell long, value double",
            )
            .groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )

    sums = (
        products.sort_by("cell")["value"].to_numpy().reshape(len(packed_landmarks), -1)
    )
    gram_matrix, target_products = np.hsplit(sums, [len(packed_landmarks)])
    presence = np.unpackbits(packed_landmarks, axis=1)
    basis = (presence / _compute_row_norms(presence)).T
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge_alpha * (basis.T @ basis), target_products, 1e-11
    )[0]
    return LanguageModel(languages, spectrum, basis @ coefficients)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, both computed only from ``text``.

    Null texts and texts without letters get ``und`` with a score of 0. Long texts are not truncated.
    Ties are broken by language name. All rows are preserved, including duplicates, and empty input
    returns an empty result. Existing columns with these names are overwritten.
    """
    return with_struct_fields(
        docs, map_chunks(sanitize_text(), model.predict, _PREDICTION_SCHEMA)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose language is identified with at least ``min_score``."""
    prediction_col = unique_column_name(docs, "language")
    scored = with_struct_fields(
        docs,
        {
            prediction_col: map_chunks(
                sanitize_text(), model.predict, _PREDICTION_SCHEMA
            )
        },
    )
    prediction = col(prediction_col)
    return scored.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    ).drop(prediction_col)


def _split_into_blocks(text: str) -> list[str]:
    """Split a non-empty text into contiguous blocks of roughly equal length."""
    n_blocks = -(-len(text) // _BLOCK_CHARACTERS)
    offsets = (len(text) * i // n_blocks for i in range(n_blocks + 1))
    return [text[start:end] for start, end in pairwise(offsets)]


def _count_letters(text: str) -> int:
    return np.count_nonzero(
        np.strings.isalpha(np.frombuffer(text.encode("utf-32-le"), "<U1"))
    )


def _build_landmark_features(
    examples: DataFrame, n_landmarks: int, spectrum: NgramHasher
) -> np.ndarray:
    """Collect bit-packed features of the first examples by rank. Size is independent of text length."""

    def pack_features(texts: pa.Array) -> pa.Array:
        rows = (row for batch in spectrum.presence(texts) for row in batch)
        return pa.array([np.packbits(row).tobytes() for row in rows], pa.binary())

    landmark_keys = (
        examples.select("rank", "label").orderBy("rank", "label").limit(n_landmarks)
    )
    landmarks = examples.join(broadcast(landmark_keys), ["rank", "label"], "left_semi")
    rows = landmarks.select(map_chunks(col("text"), pack_features, "binary")).collect()
    return np.array([np.frombuffer(bits, np.uint8) for (bits,) in sorted(rows)])


def _compute_kernel_products(
    spectrum: NgramHasher,
    packed_landmarks: np.ndarray,
    languages: tuple[str, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of K'[K Y], for kernel rows K and one-vs-rest targets Y."""
    landmarks = np.unpackbits(packed_landmarks, axis=1)
    norms = _compute_row_norms(landmarks).T
    total = None
    for chunk in iter_chunks(batches):
        # Counts of shared n-grams are exact in single precision.
        landmarks = landmarks.astype(np.float32, copy=False)
        kernel = spectrum.project(chunk["text"], landmarks.T) / norms
        targets = np.asarray(chunk["label"])[:, None] == np.array(languages, object)
        products = kernel.T @ np.hstack([kernel, targets])
        total = products if total is None else total + products
    if total is not None:
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def _compute_row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in presence])
