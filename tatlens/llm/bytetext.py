"""Whole-batch text handling on the UTF-8 bytes of Arrow columns.

Executors get documents as Arrow batches. These helpers view a text column as
one NumPy byte array and find and hash its words without making a Python
object per word. Work goes in slices of a few megabytes of text, so memory
depends on the longest document, not on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
BITMAP = 1 << 16


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is True for the bytes in the given inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


#: Bytes of words split at white space only, and of words made of digits, letters and non-ASCII characters.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


#: One random number per byte; A-Z share those of a-z in the folded table.
EXACT, FOLDED = _byte_codes(False), _byte_codes(True)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int, down: bool = False) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse modulo 2^64."""
    key = "down" if down else "up"
    if len(_powers[key]) < n:
        base = np.uint64(pow(_BASE, -1, 1 << 64) if down else _BASE)
        steps = np.full(max(n, SLICE_BYTES + 1), base)
        steps[0] = 1
        _powers[key] = np.multiply.accumulate(steps)
    return _powers[key][:n]


def prefix_hash(data: np.ndarray, codes: np.ndarray = EXACT) -> np.ndarray:
    """Running hash sums; entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans hash alike wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix), down=True)[starts])


@dataclass
class Texts:
    """Some documents of a batch: their bytes one after the other, and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def raw(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """View a string or binary column as runs of documents of about `size` bytes; a null has no bytes."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        column = column.cast(pa.binary())
        kind = np.int32
    else:
        column = column.cast(pa.large_binary())
        kind = np.int64
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield Texts(at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def words(texts: Texts, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per document the range of its words."""
    inside = kind[texts.data]
    edges = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[edges] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[edges] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, texts.bounds)


def word_hashes(texts: Texts, kind: np.ndarray, codes: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z and a-z alike by default), and per document the range of its words."""
    starts, ends, ranges = words(texts, kind)
    return span_hash(prefix_hash(texts.data, codes), starts, ends), ranges


def shingle_sets(hashes: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of runs of `size` words of each document, ascending, and each document's range of them.

    A shorter document is one run of all its words; a document without words has none.
    """
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        total = mix(total + hashes[k : len(hashes) - size + 1 + k]) if len(total) else total
    sets = []
    for start, end in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        if end - start >= size:
            own = np.sort(total[start : end - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif end > start:
            whole = np.asarray([end - start], np.uint64)
            for i in range(start, end):
                whole = mix(whole + hashes[i : i + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values stand in the ascending array; a bitmap of their low bits settles most."""
    if not len(known):
        return np.zeros(len(values), bool)
    bitmap = np.zeros(BITMAP, bool)
    low = np.uint64(BITMAP - 1)
    bitmap[(known & low).astype(np.int64)] = True
    found = bitmap[(values & low).astype(np.int64)]
    at = np.flatnonzero(found)
    place = np.minimum(np.searchsorted(known, values[at]), len(known) - 1)
    found[at] = known[place] == values[at]
    return found
