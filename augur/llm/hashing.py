"""Word hashes of Arrow text columns, computed on whole byte buffers.

Words are runs of bytes that a table marks as word bytes. A word's 64-bit hash
depends on its bytes alone, so every task and every run agrees on it. Texts are
cut into blocks at word ends, which bounds memory for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
SLICE_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64) + np.uint64((0x632BE59BD9B4E019 * (salt + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 7)


def byte_table(word_bytes) -> np.ndarray:
    """A table of 256 flags from a predicate over byte values."""
    return np.array([bool(word_bytes(b)) for b in range(256)])


#: Everything but ASCII white space belongs to words.
NOT_SPACE = byte_table(lambda b: not (b == 32 or 9 <= b <= 13))
#: ASCII letters and digits and all bytes of other scripts belong to words.
ALPHANUMERIC = byte_table(lambda b: b >= 128 or chr(b).isalnum())
#: Bytes with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the byte offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about SLICE_BYTES of its column ``text``."""
    ends = buffers(batch["text"])[1][1:]
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=0)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
        if b > a:
            yield batch.slice(a, b - a)


@dataclass
class Block:
    """Words of one stretch of bytes: folded bytes, word bounds and row of each word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def hashes(self, length: int | None = None, salt: int = 0) -> np.ndarray:
        """Hash of each word, or of its first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self.sums[ends] - self.sums[self.starts]) * self.inverse[self.starts], salt)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def blocks(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold: np.ndarray = LOWER) -> Iterator[Block]:
    """Words of a text column, block by block; a word never spans two blocks or rows.

    ``fold`` says which bytes count as the same.
    """
    data, offsets = buffers(texts)
    breaks = np.unique(offsets)
    powers = inverse = np.zeros(0, np.uint64)
    a = 0
    while a < len(data):
        b = min(a + BLOCK_BYTES, len(data))
        while b < len(data) and word_bytes[data[b]]:
            rest = np.flatnonzero(~word_bytes[data[b:b + BLOCK_BYTES]])
            b = b + int(rest[0]) if len(rest) else min(b + BLOCK_BYTES, len(data))
        part = data[a:b]
        if len(powers) <= len(part):
            powers, inverse = _powers(_BASE, len(part) + 1), _powers(_BASE_INVERSE, len(part) + 1)
        inside = word_bytes[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = breaks[(breaks > a) & (breaks < b)] - a
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        low = fold[part]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[low] * powers[:len(part)], out=sums[1:])
        yield Block(low, starts, ends, np.searchsorted(offsets, starts + a, side="right") - 1, sums, inverse)
        a = b


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and the bounds of each row among them."""
    hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
    for block in blocks(texts, word_bytes):
        hashes.append(block.hashes())
        counts += np.bincount(block.rows, minlength=len(texts))
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(counts)])


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has one shingle, the whole of it; one without words has none.
    """
    words, bounds = word_hashes(texts)
    factors = mix(np.arange(size, dtype=np.uint64), 11) | np.uint64(1)
    n = max(len(words) - size + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs += words[i:i + n] * factors[i]
    runs = mix(runs, 1)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield distinct(runs[a:b - size + 1])
        elif b > a:
            yield mix(np.sum(words[a:b] * factors[:b - a], keepdims=True, dtype=np.uint64), b - a + 1)
        else:
            yield words[:0]
