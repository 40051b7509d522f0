"""Utilities for reading the vocabulary of a byte-level tokenizer."""

import os

from tokenizers import Tokenizer

from wagemill.errors import JobError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise JobError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(folder, name)


def get_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id.

    Byte-level vocabularies encode printable Latin-1 bytes as themselves and map the other bytes,
    in order, to code points starting at 256. Added tokens are stored as plain text.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    escaped = [byte for byte in range(256) if byte not in printable]
    unescape_table = {256 + index: byte for index, byte in enumerate(escaped)}
    bytes_by_id = {
        token_id: token.translate(unescape_table).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        bytes_by_id[token_id] = added_token.content.encode()
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
