"""Cutting texts into pieces that tokenizers encode independently, so that equal pieces are encoded once.

A text is cut before each run of spaces that follows something other than white
space.  Every supported tokenizer (byte-level, word-end and sentence-piece byte
pair encodings) ends a token there, so the ids of a text are those of its pieces
in order.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rigflow.llm.textbytes import Chunk, byte_values, run_hashes

_EVERY_BYTE = byte_values(np.ones(256, bool), fold_case=False)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Ragged(NamedTuple):
    """Lists of numbers: the values of all lists in order, and where each list starts (and the end)."""

    values: np.ndarray
    starts: np.ndarray


def ragged(lists: list[list[int]]) -> Ragged:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    values = np.fromiter((x for found in lists for x in found), np.int32, int(sizes.sum()))
    return Ragged(values, np.concatenate([[0], np.cumsum(sizes)]))


def from_arrow(lists: pa.Array) -> Ragged:
    """A column of lists; NULL counts as empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return Ragged(lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))


def take(lists: Ragged, index: np.ndarray) -> Ragged:
    """The lists at the places ``index``, in that order."""
    first = lists.starts[index]
    sizes = lists.starts[index + 1] - first
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return Ragged(lists.values[np.arange(starts[-1]) + np.repeat(first - starts[:-1], sizes)], starts)


class Pieces(NamedTuple):
    """Pieces of a chunk: the different ones with their hashes, which one is at each place, and each document's first place (and the end)."""

    distinct: pa.StringArray
    hashes: np.ndarray
    places: np.ndarray
    docs: np.ndarray


def _piece_starts(chunk: Chunk) -> np.ndarray:
    data = chunk.data
    space = data == 32
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & (data[:-1] > 32)
    # White space beyond ASCII ends in a byte above 127 that follows one of these; other letters may too, which only lengthens a piece.
    cut[2:] &= ~((data[1:-1] > 127) & np.isin(data[:-2], [0xC2, 0x80, 0x81, 0x9A]))
    heads = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    cut[heads] = True
    return np.flatnonzero(cut)


def pieces(chunk: Chunk) -> Pieces:
    starts = _piece_starts(chunk)
    docs = np.searchsorted(starts, chunk.offsets)
    hashes, first, places = np.unique(run_hashes(_EVERY_BYTE[chunk.data], starts), return_index=True, return_inverse=True)
    bounds = np.append(starts, len(chunk.data)).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(chunk.data)))
    return Pieces(texts.take(pa.array(first)), hashes, places.reshape(-1), docs)


class Codebook:
    """Encodings of pieces by hash: some given, and those that a task has met so far.

    ``encode`` gives one or more lists of ids for each of several texts.  The book
    holds ``most`` met pieces; then it starts again from the given ones.
    """

    def __init__(self, encode: Callable[[list[str]], list[Ragged]], hashes: np.ndarray | None = None, lists: list[Ragged] | None = None, most: int = 1 << 19):
        self.encode, self.most = encode, most
        self.given = (hashes if hashes is not None else np.zeros(0, np.uint64)), (lists if lists is not None else encode([]))
        self.hashes, self.lists = self.given

    def look_up(self, found: Pieces) -> np.ndarray:
        """Where each different piece stands in ``lists``; new ones are encoded and added."""
        if len(self.hashes) > len(self.given[0]) + self.most:
            self.hashes, self.lists = self.given
        order = np.argsort(self.hashes, kind="stable")
        known = self.hashes[order]
        at = np.searchsorted(known, found.hashes)
        hit = np.zeros(len(at), bool)
        inside = at < len(known)
        hit[inside] = known[at[inside]] == found.hashes[inside]
        place = np.empty(len(at), np.int64)
        place[hit] = order[at[hit]]
        place[~hit] = len(self.hashes) + np.arange(len(hit) - hit.sum())
        new = self.encode(found.distinct.filter(pa.array(~hit)).to_pylist())
        self.hashes = np.concatenate([self.hashes, found.hashes[~hit]])
        self.lists = [Ragged(np.concatenate([a.values, b.values]), np.concatenate([a.starts, a.starts[-1] + b.starts[1:]])) for a, b in zip(self.lists, new)]
        return place


@lru_cache(maxsize=4)
def load_tokenizer(path: str, special_as_text: bool):
    """A tokenizer file of the tokenizers library, kept by each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    found.encode_special_tokens = special_as_text
    return found


@lru_cache(maxsize=4)
def load_sentencepiece(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)
