"""64-bit hashes of words and word windows, for whole Arrow batches of texts at a time.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return). Hashes do not depend on the machine, the batch or the process, so they
can be shuffled and compared. Texts are worked through in slices of a few megabytes, so memory
follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TILE_BYTES = 1 << 18
SLICE_BYTES = 1 << 22
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
# ASCII letters in lower case, other ASCII as a space; the bytes of other letters stay.
LETTERS = np.full(256, 0x20, dtype=np.uint8)
LETTERS[0x80:] = np.arange(0x80, 0x100)
for _first in (ord("a"), ord("A")):
    LETTERS[_first : _first + 26] = np.arange(ord("a"), ord("z") + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, dtype=np.uint64) for _ in self.bases]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << int(n - 1).bit_length()
            for k, base in enumerate(self.bases):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                self.tables[k] = np.multiply.accumulate(steps)
        return self.tables[0], self.tables[1]


_BYTE_POWERS = _Powers(0xD6E8FEB86659FD93)
_WORD_POWERS = _Powers(0xA0761D6478BD642F)


def _tiles(space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about TILE_BYTES that never cut a word."""
    start, n = 0, len(space)
    while start < n:
        end = min(n, start + TILE_BYTES)
        if end < n:
            gaps = np.flatnonzero(space[start:end])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
            else:
                later = np.flatnonzero(space[end:])
                end = end + int(later[0]) + 1 if len(later) else n
        yield start, end
        start = end


def _bytes_words(
    data: np.ndarray, fold_case: bool, first_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of every word in a run of bytes."""
    space = _SPACES[data]
    codes = _BYTE_CODES[_FOLD] if fold_case else _BYTE_CODES
    hashes, at = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for a, b in _tiles(space):
        edge = np.flatnonzero(np.diff(space[a:b], prepend=True, append=True))
        starts, ends = edge[::2], edge[1::2]
        if first_bytes:
            ends = np.minimum(ends, starts + first_bytes)
        powers, inverse = _BYTE_POWERS.upto(b - a)
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(codes[data[a:b]] * powers[: b - a], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        at.append(starts + a)
    return np.concatenate(hashes), np.concatenate(at)


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of at most SLICE_BYTES together; a longer text stands alone."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield first, last
        first = last


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of an Arrow column of texts, a slice of rows at a time.

    Yields the slice's first row, its bytes, and where each row begins (one entry more than
    rows). Each text is followed by one space, which keeps it apart from the next; a null text
    is empty.
    """
    kind = pa.large_string()
    end, space = pa.scalar("", kind), pa.scalar(" ", kind)
    texts = pc.binary_join_element_wise(texts.cast(kind).fill_null(""), end, space)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if len(texts) else None
    for first, last in _slices(np.diff(offsets)):
        starts = offsets[first : last + 1]
        yield first, data[starts[0] : starts[-1]], starts - starts[0]


def text_words(
    texts: pa.Array, fold_case: bool = False
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The word hashes of an Arrow column of texts, a slice of rows at a time.

    Yields the slice's first row, the hashes of all its words in order, and where each row's
    words begin (one entry more than rows). With ``fold_case`` A-Z count as a-z.
    """
    for first, data, starts in text_slices(texts):
        hashes, at = _bytes_words(data, fold_case)
        yield first, hashes, np.searchsorted(at, starts)


def letter_words(
    texts: pa.Array, first_bytes: int | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As ``text_words``, but words are runs of letters, and A-Z count as a-z.

    With ``first_bytes`` only so much of the beginning of each word counts.
    """
    for first, data, starts in text_slices(texts):
        hashes, at = _bytes_words(np.take(LETTERS, data), False, first_bytes)
        yield first, hashes, np.searchsorted(at, starts)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words; none if there are fewer words."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    powers, inverse = _WORD_POWERS.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers[: len(words)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverse[: len(words) - width + 1])
