"""Vectorised word and shingle hashing over Arrow text columns.

Tokenising in NumPy over the raw UTF-8 bytes costs a few nanoseconds a byte,
with no Python object per word.  Work goes through pieces of half a megabyte,
so memory follows the piece and not the Arrow batch or the longest text.

A word's hash is a polynomial in its bytes modulo 2**64 over a table of random
64-bit values, mixed afterwards; equal words always hash alike, and two
different words collide with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Alphabet:
    """Which bytes belong to words; A-Z always count as a-z."""

    def __init__(self, separators: bytes):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        folded = np.arange(256)
        folded[65:91] += 32
        self.values = np.where(self.is_word, _BYTE_VALUES[folded], np.uint64(0))


#: Words are runs of anything but ASCII white space.
SPACED = Alphabet(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = Alphabet(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]).translate(None, bytes(range(65, 91))))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..n-1 and their inverses, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and the offsets of its rows; null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def _pieces(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE_BYTES that no word of a text spans."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        cut = min(at + PIECE_BYTES, end)
        if cut < end:
            row = int(offsets[np.searchsorted(offsets, cut, "right") - 1])
            if row > at:
                cut = row
            else:  # inside one long text: cut behind a separator
                size = PIECE_BYTES
                while cut < end:
                    gaps = np.flatnonzero(~alphabet.is_word[data[at:cut]])
                    if len(gaps):
                        cut = at + int(gaps[-1]) + 1
                        break
                    size *= 2
                    cut = min(at + size, end)
        yield at, cut
        at = cut


def hash_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's first position among them.

    Row ``i`` holds the words ``bounds[i]:bounds[i + 1]``.
    """
    hashes, begins = [], []
    for at, cut in _pieces(data, offsets, alphabet):
        piece = data[at:cut]
        inside = alphabet.is_word[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at, "left") : np.searchsorted(offsets, cut, "left")] - at
        first[rows] |= inside[rows]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        powers, inverses = _power_tables(len(piece))
        sums = np.add.reduceat(alphabet.values[piece] * powers, starts)
        hashes.append(mix(sums * inverses[starts]))
        begins.append(starts + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position (order matters)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros((n, *words.shape[1:]), np.uint64)
    for k in range(length):
        total *= np.uint64(_BASE)
        total += words[k : k + n]
    return mix(total)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, ascending.

    A row of fewer words is one shingle of all its words; a row without words
    has none.
    """
    runs = hash_runs(words, length)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= length:
            found = np.sort(runs[a : b - length + 1])
            if len(found) > 1:
                found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            yield found
        elif b > a:
            yield hash_runs(words[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)
