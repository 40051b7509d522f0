"""Restore words obfuscated with leetspeak, separators or repeated letters.

The observed text is modeled as the output of a noisy channel. Each character of a suspicious span
has a few candidate decodings, each with a cost, and together they form a lattice. The Viterbi
algorithm finds the path that minimizes the channel cost plus the cost under a character trigram
model of the corpus. All costs are negative natural log probabilities.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemill.llm.batches import iter_chunks, map_chunks
from wagemill.llm.documents import sanitize_text

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = " .-_*"

_LOOKALIKE_COST = 2.0
_LITERAL_IN_WORD_COST = 9.0
_SEPARATOR_COST = 0.5
# Joining longer fragments requires strong evidence, especially across a space.
_SPLIT_COST = 4.0
_BLANK_SPLIT_COST = 6.0
_DOUBLED_COST = 4.0
_STRETCHED_COST = 0.1

_SEPARATOR_PATTERN = re.compile(f"([{re.escape(SEPARATORS)}]+)")
_SHORT_FRAGMENT_LENGTH = 3

# Model alphabet: the gap between words, a to z, and shared buckets for all other letters.
_GAP, _SYMBOLS = 0, 64
_SYMBOL_TABLE_SIZE = 0x10000
_BACKOFF_WEIGHT = 20.0
_SPAN_CACHE_SIZE = 100_000
_MAX_CACHED_SPAN_LENGTH = 64


class Deobfuscator:
    """A fixed-size character trigram model with a Viterbi decoder."""

    def __init__(self, trigram_counts: np.ndarray) -> None:
        counts = trigram_counts.reshape((_SYMBOLS,) * 3)
        likelihood = 1 / _SYMBOLS
        for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
            context_counts = ngram_counts.sum(axis=-1, keepdims=True)
            likelihood = (ngram_counts + _BACKOFF_WEIGHT * likelihood) / (
                context_counts + _BACKOFF_WEIGHT
            )
        self._costs = -np.log(likelihood).astype(np.float32).ravel()
        self._symbols = _build_symbol_table()
        self._read_as = self._symbols.copy()
        for lookalike, letters in LOOKALIKES.items():
            self._read_as[ord(lookalike)] = self._symbols[ord(letters[0])]
        self._is_lookalike = _build_ascii_mask(LOOKALIKES)
        self._is_spacer = _build_ascii_mask(SEPARATORS)
        self._decoded: dict[str, str] = {}

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the model on the corpus's letter trigrams. With no trigrams, the model is uniform."""
        symbol_table = _build_symbol_table()

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_SYMBOLS**3, np.int64)
            for chunk in iter_chunks(batches):
                text = " ".join(["", "", *chunk["text"].to_pylist(), ""]).lower()
                symbols = symbol_table.take(_to_code_points(text), mode="clip")
                counts += np.bincount(_encode_trigrams(symbols), minlength=len(counts))
            counts[_GAP] = 0
            trigram_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {"trigram": trigram_ids, "count": counts[trigram_ids]}
            )

        totals = (
            docs.select(sanitize_text().alias("text"))
            .mapInArrow(count_trigrams, "trigram long, count long")
            .groupBy("trigram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(_SYMBOLS**3)
        counts[totals["trigram"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def restore(self, text: Column | str) -> Column:
        """Lowercase the text and restore obfuscated words. Null becomes an empty string."""

        def restore_chunk(texts: pa.Array) -> pa.Array:
            return pa.array(map(self.restore_text, texts.to_pylist()), pa.string())

        return map_chunks(sanitize_text(text), restore_chunk, "string")

    def restore_text(self, text: str) -> str:
        """Lowercase and restore one string, for operators that need the result inside a task."""
        text = text.lower()
        parts, prev_end = [], 0
        for start, end in self._suspicious_stretches(text):
            parts += [text[prev_end:start], self._decode_once(text[start:end])]
            prev_end = end
        return "".join([*parts, text[prev_end:]])

    def _suspicious_stretches(self, text: str) -> list[list[int]]:
        """Find spans with lookalikes, unlikely repeats, split words or spaced-out letters."""
        code_points = _to_code_points(f"\n\n{text}\n\n")
        symbols = self._symbols.take(code_points, mode="clip")
        is_letter = symbols != _GAP
        is_lookalike = self._is_lookalike.take(code_points, mode="clip")
        in_word = is_letter | is_lookalike

        lookalikes = np.flatnonzero(is_lookalike)
        lookalikes = lookalikes[is_letter[lookalikes - 1] | is_letter[lookalikes + 1]]

        repeats = (
            np.flatnonzero((code_points[1:] == code_points[:-1]) & is_letter[1:]) + 1
        )
        repeat_costs = self._costs[
            _encode_trigrams(symbols[repeats + [[-2], [-1], [0]]])[0]
        ]
        repeats = repeats[
            (repeat_costs > _DOUBLED_COST)
            | (code_points[repeats - 2] == code_points[repeats])
        ]

        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        if not len(starts):
            return []
        is_other = ~(in_word | self._is_spacer.take(code_points, mode="clip"))
        is_separator_gap = ~np.logical_or.reduceat(is_other, starts)[:-1]
        has_letter = np.logical_or.reduceat(is_letter, starts)

        is_single_char = ends - starts == 1
        between_single_chars = (
            is_separator_gap & is_single_char[:-1] & is_single_char[1:]
        )
        middle_words = (
            np.flatnonzero(between_single_chars[:-1] & between_single_chars[1:]) + 1
        )
        # Gap i lies between words i and i + 1. A linked gap puts both words in the same span.
        is_linked = np.zeros_like(is_separator_gap)
        is_linked[middle_words - 1] = is_linked[middle_words] = True
        # Do not flag formulas such as "a + b" or sequences of digits.
        is_digit = (code_points[starts[middle_words]] >= ord("0")) & (
            code_points[starts[middle_words]] <= ord("9")
        )
        has_adjacent_letter = (
            has_letter[middle_words - 1] | has_letter[middle_words + 1]
        )
        middle_words = middle_words[
            has_letter[middle_words] | is_digit & has_adjacent_letter
        ]

        can_join = (
            is_separator_gap
            & has_letter[:-1]
            & has_letter[1:]
            & (code_points[ends[:-1] - 1] != ord("!"))
        )
        has_space = np.logical_or.reduceat(code_points == ord(" "), starts)[:-1]
        split_costs = np.where(has_space, _BLANK_SPLIT_COST, _SPLIT_COST)
        is_split = can_join & (
            self._joining_gains(code_points, ends[:-1], starts[1:]) > split_costs
        )
        # A short fragment next to a split may be the middle of a word, as in "st up id".
        is_short = (ends - starts)[1:-1] <= _SHORT_FRAGMENT_LENGTH
        is_linked |= is_split
        is_linked[1:] |= is_split[:-1] & is_short & can_join[1:]
        is_linked[:-1] |= is_split[1:] & is_short & can_join[:-1]

        flagged_words = (
            np.searchsorted(starts, np.concatenate([lookalikes, repeats]), side="right")
            - 1
        )
        suspicious_words = np.concatenate(
            [flagged_words, middle_words, np.flatnonzero(is_split)]
        )
        first_words = np.flatnonzero(np.append(True, ~is_linked))
        last_words = np.flatnonzero(np.append(~is_linked, True))
        suspicious_spans = np.unique(
            np.searchsorted(first_words, suspicious_words, side="right") - 1
        )
        return (
            np.column_stack(
                [
                    starts[first_words[suspicious_spans]],
                    ends[last_words[suspicious_spans]],
                ]
            )
            - 2
        ).tolist()

    def _joining_gains(
        self, code_points: np.ndarray, ends: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the model cost saved by removing each gap between ``ends`` and ``starts``."""
        context = code_points[np.stack([ends - 2, ends - 1, starts, starts + 1])]
        joined = self._read_as.take(context, mode="clip")
        separated = np.insert(joined, 2, _GAP, axis=0)
        return self._costs[_encode_trigrams(separated)].sum(0) - self._costs[
            _encode_trigrams(joined)
        ].sum(0)

    def _decode_once(self, span: str) -> str:
        if len(span) > _MAX_CACHED_SPAN_LENGTH:
            return self._viterbi(span)
        if span not in self._decoded:
            if len(self._decoded) >= _SPAN_CACHE_SIZE:
                self._decoded.clear()
            self._decoded[span] = self._viterbi(span)
        return self._decoded[span]

    def _viterbi(self, span: str) -> str:
        """Return the lowest-cost decoding. A state is the last two symbols, or 0 between words."""
        costs = self._costs.data
        symbol_table = self._symbols.data
        paths = {_GAP: (0.0, None)}
        for candidates in _build_lattice(span):
            next_paths = {}
            for output, channel_cost in candidates:
                symbol = (
                    output and symbol_table[min(ord(output[0]), _SYMBOL_TABLE_SIZE - 1)]
                )
                for state, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    if output and (trigram := state * _SYMBOLS + symbol):
                        cost += costs[trigram]
                        state = symbol and trigram % _SYMBOLS**2
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = (cost, (output, backpointer))
            paths = next_paths

        _, (_, backpointer) = paths[_GAP]
        reversed_outputs = []
        while backpointer:
            output, backpointer = backpointer
            reversed_outputs.append(output)
        return "".join(reversed(reversed_outputs))


def _build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (output, channel cost) candidates for each character or run of separators.

    A final space marks the end of the word.
    """
    parts = _SEPARATOR_PATTERN.split(span)
    for index, part in enumerate(parts):
        if index % 2:
            yield [(part, 0.0), ("", _separator_removal_cost(parts, index))]
            continue
        word_end = len(part.rstrip("!") if index == len(parts) - 1 else part)
        for pos, char in enumerate(part):
            is_lookalike = char in LOOKALIKES and pos < word_end
            candidates = [(char, _LITERAL_IN_WORD_COST if is_lookalike else 0.0)]
            if is_lookalike:
                candidates += [(letter, _LOOKALIKE_COST) for letter in LOOKALIKES[char]]
            if pos > 0 and part[pos - 1] == char:
                is_elongated = 3 * char in part[max(0, pos - 2) : pos + 2]
                candidates.append(
                    ("", _STRETCHED_COST if is_elongated else _DOUBLED_COST)
                )
            yield candidates
    yield [(" ", 0.0)]


def _separator_removal_cost(parts: list[str], index: int) -> float:
    """Return the cost of removing the separator run at ``parts[index]``.

    ``parts`` alternates between fragments and separator runs. Between single characters, a run
    that is longer than a neighboring run is likely to be a word boundary.
    """
    before, separator, after = parts[index - 1 : index + 2]
    min_separator_length = min(map(len, parts[max(1, index - 2) : index + 3 : 2]))
    if len(before) == len(after) == 1 and len(separator) == min_separator_length:
        return _SEPARATOR_COST
    return _BLANK_SPLIT_COST if " " in separator else _SPLIT_COST


def _encode_trigrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each trigram along the first axis as an integer id. Context resets between words."""
    first = symbols[:-2]
    second = symbols[1:-1]
    third = symbols[2:]
    return (
        (first * (second != _GAP)).astype(np.int32) * _SYMBOLS + second
    ) * _SYMBOLS + third


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(_SYMBOL_TABLE_SIZE, dtype=np.uint32)
    symbols = np.where(
        np.strings.isalpha(code_points.view("U1")),
        27 + code_points % (_SYMBOLS - 27),
        _GAP,
    )
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols.astype(np.uint8)


def _build_ascii_mask(characters: str | dict[str, str]) -> np.ndarray:
    """Build a membership mask indexed by ASCII code, with a final false entry for non-ASCII."""
    return np.isin(np.arange(129), [ord(character) for character in characters])
