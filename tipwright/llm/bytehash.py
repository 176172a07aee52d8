"""Vectorised hashing of the bytes, words and word shingles of many texts.

A block of texts is one byte array.  Prefix polynomial hashes over it give the
hash of any byte range in constant time, so words, shingles and fixed windows
are hashed by array arithmetic, without a Python step per word.  All hashes are
unsigned 64-bit numbers and equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(
    2
) + np.uint64(1)

#: Bytes hashed at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 18

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 2), base, np.uint64)
        table[0] = 1
        _powers[name] = table = np.multiply.accumulate(table)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    h = (h ^ (h >> _HALF)) * _MIX
    h ^= h >> _HALF
    h *= _MIX
    return h ^ (h >> _HALF)


class PrefixHash:
    """Hashes of byte ranges of one array in constant time each."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table("up", _BASE, n), out=self.prefix[1:])
        self._down = _power_table("down", pow(_BASE, -1, 2**64), n + 1)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unmixed hashes of `data[start:end]`, equal for equal bytes."""
        return (self.prefix[end] - self.prefix[start]) * self._down[start]

    def windows(self, width: int) -> np.ndarray:
        """Hash of the `width` bytes at every position where so many follow."""
        n = max(0, len(self.prefix) - width)
        return mix((self.prefix[width:] - self.prefix[:n]) * self._down[:n])


@dataclass
class TextBlock:
    """Consecutive texts of a column: `data[starts[i]:ends[i]]` is text `first + i`."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of a string or binary column in blocks of about `limit`
    bytes.  A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    kind = pa.large_binary()
    column = column.cast(kind).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        base = offsets[at]
        yield TextBlock(
            at, data[base : offsets[to]], offsets[at:to] - base, offsets[at + 1 : to + 1] - base
        )
        at = to


@dataclass
class Words:
    """Words of a block: byte range, hash and text of each; `first[i]:first[i + 1]`
    are the words of the block's text `i`."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def words(block: TextBlock, lower: bool = True) -> Words:
    """Runs of bytes other than space and `\\x09`-`\\x0d`, never across texts."""
    data = lower_ascii(block.data) if lower else block.data
    n = len(data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = solid[1:] & ~solid[:-1]
    stops = solid[:-1] & ~solid[1:]
    edge = block.starts[(block.starts > 0) & (block.starts < n)]
    inner = edge[solid[edge] & solid[edge + 1]]  # a word would run over a text's end
    begins[inner] = True
    stops[inner] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = mix(PrefixHash(data).ranges(start, end))
    first = np.searchsorted(start, np.append(block.starts, n))
    return Words(start, end, hashes, first)


def word_grams(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `n` words within a text, and the index of its first
    word; a text with fewer words, but at least one, gives all of them as one."""
    total = len(w.hash)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = np.diff(w.first)
    text = np.repeat(np.arange(len(count)), count)
    left = w.first[1:][text] - np.arange(total)  # words from here to the text's end
    at = np.flatnonzero((left >= n) | ((count[text] < n) & (left == count[text])))
    size = np.minimum(left[at], n)
    out = size.astype(np.uint64) * _MIX
    for k in range(n):
        go = size > k
        step = mix(out + w.hash[np.minimum(at + k, total - 1)])
        out = np.where(go, step * np.uint64(_BASE), out)
    return mix(out), at


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed numbers, as Spark's bigint holds them."""
    return h.view(np.int64)
