"""The UTF-8 bytes of many texts side by side in one numpy array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes worked on at once: arrays of this length stay in the processor's cache.
BLOCK_BYTES = 1 << 17


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes, and where each text starts, with the end of the last; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    if not ends[-1] - ends[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``BLOCK_BYTES`` (or one longer text): first, last, and their
    ``flat_bytes``."""
    data, ends = flat_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
        yield first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# One random number for each byte value; the same in every process.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

STEP = np.uint64(0xD1342543DE82EF95)
BACK = np.uint64(pow(int(STEP), -1, 2 ** 64))
LOWER = np.arange(256)
LOWER[ord("A"):ord("Z") + 1] += 32
LETTERS = BYTE_VALUES[LOWER]


def word_ids(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id of every word, and how many words lie before each text's start.

    Words are runs of anything but ASCII white space; A-Z count as lower case.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    first = ~space
    first[1:] &= space[:-1]
    begins = starts[:-1][starts[:-1] < starts[1:]]
    first[begins] = ~space[begins]
    last = ~space
    last[:-1] &= space[1:] | first[1:]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    # A word's id is a polynomial over its bytes: a difference of running sums, shifted back.
    powers = np.cumprod(np.full(len(data) + 1, STEP)) * BACK
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * powers[:-1])])
    back = np.cumprod(np.full(len(data) + 1, BACK)) * STEP
    return mixed((sums[end] - sums[begin]) * back[begin]), np.searchsorted(begin, starts)
