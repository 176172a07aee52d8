"""Repeated strings among suffixes of one byte array.

Prefix polynomial hashes give the hash of any byte range at once.  Sorting by them
brings equal strings together, and a binary search finds how far two suffixes agree.
Only different strings are sorted by their bytes, each of them once.  Ranges that
hashes call equal are compared byte by byte before they count as repeats.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tipwright.llm.bytehash import PrefixHash

#: Bytes compared at once when equal hashes are confirmed: few enough for the cache.
VERIFY_BYTES = 1 << 18


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether `data[a:a + size]` equals `data[b:b + size]`, for each pair."""
    out = np.ones(len(a), bool)
    ends = np.cumsum(size)
    at = 0
    while at < len(a):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + VERIFY_BYTES)))
        n = size[at:to]
        row = np.repeat(np.arange(at, min(to, len(a))), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        out[row[data[a[row] + place] != data[b[row] + place]]] = False
        at = to
    return out


def common_extension(
    text: PrefixHash, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False
) -> np.ndarray:
    """For each pair, how many bytes from `a` and from `b` on agree, up to `limit`;
    with `back`, how many bytes before them."""
    low, high = np.zeros(len(a), np.int64), np.array(limit, np.int64)
    while (open_ := np.flatnonzero(low < high)).size:
        x, y = a[open_], b[open_]
        middle = (low[open_] + high[open_] + 1) // 2
        if back:
            same = text.ranges(x - middle, x) == text.ranges(y - middle, y)
        else:
            same = text.ranges(x, x + middle) == text.ranges(y, y + middle)
        low[open_[same]] = middle[same]
        high[open_[~same]] = middle[~same] - 1
    return low


def sort_suffixes(
    text: PrefixHash, data: np.ndarray, starts: np.ndarray, segment: np.ndarray, width: int
) -> np.ndarray:
    """The order of the suffixes at `starts` by their first `width` bytes, within each
    run of equal `segment`; equal suffixes keep their order."""
    if not len(starts):
        return np.arange(0)
    _, first, kind = np.unique(
        text.ranges(starts, starts + width), return_index=True, return_inverse=True
    )
    strings = sliding_window_view(data, width)[starts[first]].view(f"S{width}").ravel()
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(strings)] = np.arange(len(first))
    return np.lexsort((rank[kind], segment))


def longest_shared(
    text: PrefixHash, data: np.ndarray, starts: np.ndarray, segment: np.ndarray, width: int
) -> np.ndarray:
    """For each suffix the longest beginning, up to `width` bytes, that another one of
    its run of `segment` has too: one of its neighbours in sorted order has it."""
    order = sort_suffixes(text, data, starts, segment, width)
    x, y = order[:-1], order[1:]
    limit = np.where(segment[x] == segment[y], width, 0)
    common = common_extension(text, starts[x], starts[y], limit)
    out = np.zeros(len(starts), np.int64)
    out[x] = common
    out[y] = np.maximum(out[y], common)
    return out


def repeats_earlier(
    text: PrefixHash, data: np.ndarray, starts: np.ndarray, segment: np.ndarray, width: int
) -> np.ndarray:
    """Whether the `width` bytes at each start also stand at an earlier start of the
    same run of `segment`."""
    out = np.zeros(len(starts), bool)
    strings = text.ranges(starts, starts + width)
    order = np.lexsort((strings, segment))  # equal strings side by side, the earliest first
    x, y = order[:-1], order[1:]
    pairs = np.flatnonzero((segment[x] == segment[y]) & (strings[x] == strings[y]))
    x, y = starts[x[pairs]], starts[y[pairs]]
    sure = same_bytes(data, x, y, np.full(len(pairs), width))
    out[order[pairs[sure] + 1]] = True
    return out
