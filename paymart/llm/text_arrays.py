"""Vectorised word splitting and hashing over Arrow text columns.

The helpers work on the raw UTF-8 bytes of many texts at once.  Word
separators are ASCII bytes, which never occur inside a multi-byte character,
so bytes can be classified one at a time.

Hashes are 64-bit Rabin-Karp fingerprints: a sum of codes times powers of an
odd base, modulo 2**64.  Sums over any stretch come from one running total,
and the inverse power moves the stretch to the origin, so equal stretches get
equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd bases of the two fingerprint levels: bytes in a word, words in a window.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C13, 0xD1342543DE82EF93


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


BYTE_CODES = mix(np.arange(256, dtype=np.uint64))
#: The same codes with A-Z read as a-z.
LOWER_BYTE_CODES = BYTE_CODES.copy()
LOWER_BYTE_CODES[65:91] = BYTE_CODES[97:123]

#: Bytes of words that end at a space or one of tab, newline, \v, \f, return.
SPACED = np.ones(256, bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

#: Bytes of words made of digits, letters and characters beyond ASCII.
ALPHANUMERIC = np.arange(256) >= 128
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = True

#: Longest table of powers that a worker keeps for its next tasks.
KEPT_POWERS = (2 << 20) + 1000

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base and of its inverse, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known[0]) < count:
        size = max(count, 1 << 16)
        pair = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        known = (pair[0], pair[1])
        if size <= KEPT_POWERS:
            _powers[base] = known
    return known


def stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Fingerprint of codes[start:end] for each pair of starts and ends."""
    up, down = powers(base, len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_pieces(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about max_bytes.

    Yields first row, end row, the bytes of the run and each text's offsets in
    them.  A null text counts as empty; a longer text makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        end = min(end, rows, first + 60_000)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text."""
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = offsets[:-1], offsets[1:] - 1
    heads, tails = heads[heads < len(data)], tails[tails >= 0]
    first[heads], last[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of all windows of width words within one text."""
    starts = np.arange(max(len(words) - width + 1, 0))
    ends = np.repeat(before[1:], np.diff(before))[: len(starts)]
    starts = starts[starts + width <= ends]
    return starts, stretch_hashes(words, starts, starts + width, WORD_BASE)


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts and each text's offsets in them."""
    count = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=count[1:])
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), count[offsets]


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring offsets."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_of(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The text that holds each of the places."""
    return np.searchsorted(offsets, places, "right") - 1
