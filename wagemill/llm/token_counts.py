"""Linear-time WordPiece token counting without materializing the tokens.

Greedy longest-match tokenization normally backtracks after every piece. Here each node of the
vocabulary trie stores a failure link, where matching resumes when the next byte has no transition,
and the number of pieces emitted by following that link (Song et al., 2021).
"""

import re
import string
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from wagemill.llm.batches import (
    Words,
    lengths_to_offsets,
    map_chunks,
    make_struct_array,
)
from wagemill.llm.documents import sanitize_text, with_struct_fields
from wagemill.llm.vocabulary import get_token_bytes

_WORD_START, _WITHIN_WORD, _NOWHERE = 0, 1, -1
_ESCAPED_PUNCTUATION = re.escape(string.punctuation)
_PRETOKENIZE_PATTERN = re.compile(
    f"[{_ESCAPED_PUNCTUATION}]|[^{_ESCAPED_PUNCTUATION}]+".encode()
)


class PieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links."""

    def __init__(self, initial: Iterable[bytes], continuing: Iterable[bytes]) -> None:
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in ((_WORD_START, initial), (_WITHIN_WORD, continuing)):
            for piece in pieces:
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure = [_NOWHERE] * len(children)
        self._popped = [0] * len(children)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WITHIN_WORD, 1
                else:
                    self._failure[node], n_popped = self._follow(
                        self._failure[parent], [byte]
                    )
                    self._popped[node] = self._popped[parent] + n_popped

    @classmethod
    def from_file(cls, tokenizer_path: str) -> "PieceAutomaton":
        """Build an automaton from the vocabulary of a WordPiece or byte-level tokenizer.

        Other tokenizer settings are ignored. In a byte-level vocabulary, space-prefixed tokens
        and all single bytes are word-initial, so no word is out of vocabulary.
        """
        tokenizer = Tokenizer.from_file(tokenizer_path)
        if isinstance(tokenizer.model, models.WordPiece):
            prefix = tokenizer.model.continuing_subword_prefix.encode()
            tokens = [
                token.encode() for token in tokenizer.get_vocab(with_added_tokens=False)
            ]
            return cls(
                tokens,
                [token[len(prefix) :] for token in tokens if token.startswith(prefix)],
            )
        if isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
            tokens = get_token_bytes(tokenizer)
            initial_tokens = [token[1:] for token in tokens if token.startswith(b" ")]
            return cls(
                initial_tokens + [token for token in tokens if len(token) == 1], tokens
            )
        raise ValueError(
            f"{tokenizer_path} is neither a WordPiece nor a byte-level tokenizer"
        )

    def count_pieces(self, word: bytes) -> int:
        """Count a word's greedy longest-match pieces, or return 0 if it cannot be tokenized."""
        node, n_pieces = self._follow(_WORD_START, word)
        while node > _WITHIN_WORD:
            n_pieces += self._popped[node]
            node = self._failure[node]
        return n_pieces if node == _WITHIN_WORD else 0

    def _follow(self, node: int, data: Iterable[int]) -> tuple[int, int]:
        """Consume ``data`` starting at ``node``; return the final node and emitted piece count."""
        get_child = self._edges.get
        failure_links = self._failure
        pop_counts = self._popped
        n_pieces = 0
        for byte in data:
            while (child := get_child(node << 8 | byte)) is None:
                if node == _NOWHERE:
                    return _NOWHERE, n_pieces
                n_pieces += pop_counts[node]
                node = failure_links[node]
            node = child
        return node, n_pieces


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, which are 0 for a null or blank text.

    Words are pre-tokenized around each ASCII punctuation mark. An out-of-vocabulary segment counts
    as one token and one unknown, regardless of length. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing columns with these names are replaced.
    """

    def count_chunk_tokens(texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        encoded = words.values.cast(pa.large_binary()).dictionary_encode()
        segments = list(
            map(
                _PRETOKENIZE_PATTERN.findall,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        piece_counts = np.array(
            [automaton.count_pieces(segment) for word in segments for segment in word],
            int,
        )
        segment_offsets = lengths_to_offsets(np.fromiter(map(len, segments), int))

        def sum_per_text(per_segment: np.ndarray) -> np.ndarray:
            per_word = np.diff(lengths_to_offsets(per_segment)[segment_offsets])[
                encoded.indices.to_numpy()
            ]
            return np.diff(lengths_to_offsets(per_word)[words.bounds])

        return make_struct_array(
            n_words=words.counts,
            n_tokens=sum_per_text(np.maximum(piece_counts, 1)),
            n_unknown=sum_per_text(piece_counts == 0),
        )

    schema = "n_words long, n_tokens long, n_unknown long"
    return with_struct_fields(
        docs, map_chunks(sanitize_text(), count_chunk_tokens, schema)
    )
