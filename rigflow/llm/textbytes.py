"""Array views of Arrow text columns: words and their hashes without a Python object per word.

A text column arrives in a task as one buffer of UTF-8 bytes.  ``chunks`` cuts a
batch into groups of whole documents of about ``CHUNK_BYTES``, so the arrays
derived from a group stay small however large the batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_RADIX = 0x9E3779B97F4A7C15 | 1
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)


class Chunk(NamedTuple):
    """Documents ``first`` .. ``last - 1`` of a batch: their bytes, and where each one starts (and the end)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array, most_docs: int = 1 << 14, most_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Groups of whole documents; NULL counts as empty.  One longer document makes a group of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(at, at[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + most_docs, n)
        yield Chunk(first, last, data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix generator)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def byte_values(word_bytes: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A random 64-bit value for each byte of a word, 0 for bytes between words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold_case:
        values[65:91] = values[97:123]
    return np.where(word_bytes, values, np.uint64(0))


def alphanumeric_bytes() -> np.ndarray:
    """Which bytes belong to words: ASCII letters and digits, and everything beyond ASCII."""
    b = np.arange(256)
    return ((b >= 48) & (b <= 57)) | ((b >= 65) & (b <= 90)) | ((b >= 97) & (b <= 122)) | (b >= 128)


WORD_VALUES = byte_values(alphanumeric_bytes())

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse, modulo 2**64, for at least ``n`` positions."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2))
        for i, base in enumerate((_RADIX, _RADIX_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


class Words(NamedTuple):
    """Words of a chunk in order: first byte and hash of each, and the first word of each document (and the end)."""

    starts: np.ndarray
    hashes: np.ndarray
    docs: np.ndarray


def words(chunk: Chunk, values: np.ndarray = WORD_VALUES) -> Words:
    """Cut documents into maximal runs of word bytes and hash each word to 64 bits."""
    n = len(chunk.data)
    if n == 0:
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(chunk.offsets), np.int64))
    value = values[chunk.data]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = chunk.offsets[:-1][chunk.offsets[:-1] < n]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    docs = np.searchsorted(starts, chunk.offsets)
    if len(starts) == 0:
        return Words(starts, np.zeros(0, np.uint64), docs)
    powers, inverses = _power_tables(n)
    value *= powers[:n]
    return Words(starts, mix(np.add.reduceat(value, starts) * inverses[starts]), docs)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` values, by its first; the last ``n - 1`` places have none."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:m].copy()
    for k in range(1, n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k : k + m]
    return mix(out)


def within_docs(docs: np.ndarray, n: int) -> np.ndarray:
    """Places from which ``n`` items lie inside one document, given each document's first item (and the end)."""
    total = int(docs[-1])
    room = np.repeat(docs[1:], np.diff(docs)) - np.arange(total)
    return np.flatnonzero(room >= n)


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of byte values, given the first place of each; equal runs hash alike wherever they stand."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(values))
    return mix(np.add.reduceat(values * powers[: len(values)], starts) * inverses[starts])
