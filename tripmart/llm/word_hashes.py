"""Words and word shingles of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of characters other than ``[\\x20\\x09-\\x0D]``; A-Z count as a-z. All
steps run over the UTF-8 bytes of a whole Arrow batch, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20_240_501)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
#: Also parts words at ASCII punctuation, for looking words up.
PUNCTUATION = _IS_SPACE.copy()
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Texts are hashed in slices of about this many bytes, which bounds the memory of a batch.
SLICE_BYTES = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """Odd multipliers for the byte positions in a word."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text; a null text has none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive runs of texts of about ``SLICE_BYTES``, each text whole."""
    if len(texts) == 0:
        return
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, parts: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offset of each text's first word in them.

    ``parts`` tells for each byte value whether it parts words.
    """
    data, offsets = text_bytes(texts)
    if len(data) == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    space = parts[data]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = offsets[:-1][(offsets[:-1] < len(data)) & (offsets[1:] > offsets[:-1])]
    begins[firsts] = ~space[firsts]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    inside = np.flatnonzero(~space)
    word = np.cumsum(begins)[inside] - 1
    position = inside - starts[word]
    values = _BYTE_VALUES[data[inside]] * _powers(int(position.max()) + 1)[position]
    hashes = mix(np.add.reduceat(values, np.searchsorted(inside, starts)))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``size`` words.

    A text with fewer words has its whole word sequence as one shingle; one without words
    has none.
    """
    weights = _powers(size + 1)
    for part in text_slices(texts):
        words, offsets = word_hashes(part)
        n = max(len(words) - size + 1, 0)
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            rolled += words[k : k + n] * weights[k]
        rolled = mix(rolled)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if end - start >= size:
                yield np.unique(rolled[start : end - size + 1])
            elif end > start:
                short = (words[start:end] * weights[: end - start]).sum(dtype=np.uint64, keepdims=True)
                yield mix(short + weights[size:] * np.uint64(end - start))
            else:
                yield np.zeros(0, dtype=np.uint64)
