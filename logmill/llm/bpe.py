"""Byte-level BPE encoding and decoding with a local rank file.

Token ids are stored packed, as little-endian unsigned 32-bit integers in one
binary value per text, the layout training readers map into memory.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
#: Results leave a worker after so many texts, so that it never holds those of a whole batch.
TEXTS_AT_ONCE = 200
_SAFE = re.compile(r"(?<=\S)\s")


def read_ranks(path: str) -> bytes:
    """The rank file's content; every task gets it, so it is read once, here."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a long text where the split pattern cuts it too.

    No match runs from a character that isn't white space into white space, so
    a white-space character after another one always begins a match.
    """
    out, start = [], 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def encode(text: str | None, encoding: tiktoken.Encoding) -> bytes:
    """The packed token ids of one text; none for null."""
    ids: list[int] = []
    for piece in pieces(text or ""):
        ids += encoding.encode_ordinary(piece)
    return np.array(ids, "<u4").tobytes()


def _round_trips(ranks: bytes):
    """Token ids of each text and the bytes that they stand for, ``TEXTS_AT_ONCE`` at a time."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                tokens = [encode(t, encoding) for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()]
                back = [encoding.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in tokens]
                yield pa.StructArray.from_arrays([pa.array(x, pa.binary()) for x in (tokens, back)], names=["tokens", "decoded"])
    return run


def round_trips(text: Column, ranks: bytes) -> Column:
    """Column of packed token ids (``tokens``) and the bytes they stand for (``decoded``); null and empty texts have none."""
    return F.arrow_udf(_round_trips(ranks), "tokens binary, decoded binary")(text)


def tokenized(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokens`` (packed ids), ``n_tokens`` and ``decoded`` (their bytes).

    A text is encoded whole, without special tokens: their names in a text are
    ordinary text.  Null counts as empty and has no tokens.  Columns of these
    three names in the input are replaced; all others stay, as do all rows.
    """
    both = round_trips(F.col(text_col), read_ranks(ranks_path))
    return docs.withColumns({"tokens": both["tokens"], "n_tokens": (F.length(both["tokens"]) / 4).cast("long"), "decoded": both["decoded"]})
