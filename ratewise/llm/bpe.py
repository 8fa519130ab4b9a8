"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids travel as binary columns of little-endian unsigned 32-bit
integers: a quarter of the size of a list of longs, and ready to hash or to
write to a training file.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space, as the split pattern's ``\s`` has it.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: No match of the split pattern goes from a visible character on into white space.
_SAFE_CUT = re.compile(f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")

#: Characters after which a long text is cut at the next safe boundary.
PIECE_CHARS = 1 << 16


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, read once in each Python process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` where separately encoded pieces give the ids of the whole text.

    A stretch without white space stays in one piece, however long it is.
    """
    start = 0
    while len(text) - start > piece_chars and (cut := _SAFE_CUT.search(text, start + piece_chars)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None, piece_chars: int = PIECE_CHARS) -> bytes:
    """Token ids of a text of any length.

    The split pattern looks ahead after white space, and very long runs of it
    would exhaust the regex engine.  Such a run is one piece up to its last
    character, which goes with what follows, or all of it at the end.
    """
    text, start, ids = text or "", 0, []

    def add(part: str) -> None:
        ids.extend(encoding.encode_ordinary(piece) for piece in safe_pieces(part, piece_chars))

    for run in re.finditer(f"[{WHITE_SPACE}]{{{max(2, piece_chars)},}}", text):
        stop = run.end() - (run.end() < len(text))
        add(text[start : run.start()])
        ids.append(encoding._encode_single_piece(text[run.start() : stop]))
        start = stop
    add(text[start:])
    return b"".join(np.array(part, dtype="<u4").tobytes() for part in ids)


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of a text column, as binary; a null or empty text has none (an empty binary)."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(rank_file)
        for texts in batches:
            yield pd.Series([encode_text(encoding, text) for text in texts], dtype=object)

    return ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that token ids stand for.

    They stay raw bytes, since a cut-off id sequence may end inside a
    character; null ids give no bytes.
    """

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(rank_file)
        for column in batches:
            yield pd.Series(
                [encoding.decode_bytes(np.frombuffer(value or b"", dtype="<u4").tolist()) for value in column],
                dtype=object,
            )

    return raw(ids)


def token_count(ids: Column) -> Column:
    return F.expr("1L") * F.floor(F.octet_length(ids) / 4)
