"""Texts as arrays of word numbers, a batch at a time."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

BLANK = 32


def byte_table(separators: Iterable[int]) -> bytes:
    """A translation of UTF-8 bytes that makes A-Z lower case and every separator (an ASCII code) a blank."""
    apart = set(separators)
    return bytes(BLANK if b in apart else b + 32 if 65 <= b <= 90 else b for b in range(256))


#: Words end at white space only.
AT_WHITE = byte_table([BLANK, *range(9, 14)])
#: Words end at every ASCII character that is no letter or digit.
AT_SIGNS = byte_table(b for b in range(128) if not chr(b).isalnum())


def encoded_words(texts: list[str | None], table: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The number of every word in ``texts``, the distinct words by number, and how many words each text has."""
    parts = [(t or "").encode("utf-8", "surrogatepass").translate(table) for t in texts]
    blob = np.frombuffer(b"".join(p + b" " for p in parts), np.uint8)
    inside = blob != BLANK
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(blob[inside]))
    encoded = words.dictionary_encode()
    until = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary, np.diff(until, prepend=0)


def ramps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size less one, one after another."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
