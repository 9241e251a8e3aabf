"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are maximal runs of bytes of a chosen class; A to Z count as a to z unless letter case matters.
Every byte class used here treats all bytes from 0x80 on alike, so working on
UTF-8 bytes gives the same words as working on characters.  Texts are never
turned into Python strings, and memory beyond the batch itself stays at a few
megabytes however long a text is.

Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP_BYTES = 1 << 20

#: Byte classes: words between white space, words of letters and digits, and lines that aren't empty.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
BETWEEN_LINE_FEEDS = np.ones(256, bool)
BETWEEN_LINE_FEEDS[0x0A] = False


class Words(NamedTuple):
    """Text i of a batch has the words hashes[bounds[i]:bounds[i + 1]]; starts are their places among all bytes."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one value in, one value out)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _weights(size: int) -> np.ndarray:
    """An odd 64-bit weight for each place in a word."""
    return mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)


@cache
def _byte_values(word_bytes: bytes, fold_case: bool) -> np.ndarray:
    is_word = np.frombuffer(word_bytes, bool)
    folded = np.arange(256, dtype=np.uint64)
    folded[0x41:0x5B] += np.uint64(0x20 * fold_case)
    return np.where(is_word, mix(folded + np.uint64(1000)), np.uint64(0))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and ends; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def words_of(texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """The hashed words of each text, in order."""
    data, ends = text_bytes(texts)
    first = word_bytes[data]
    inside_before = first[:-1].copy()
    first[1:] &= ~inside_before
    heads = ends[:-1][ends[:-1] < len(data)]
    first[heads] = word_bytes[data[heads]]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    values = _byte_values(word_bytes.tobytes(), fold_case)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + STEP_BYTES)))
        begin, end = starts[low], starts[high] if high < len(starts) else len(data)
        own = starts[low:high] - begin
        place = np.arange(end - begin) - np.repeat(own, np.diff(own, append=end - begin))
        weights = _weights(1 << int(place.max()).bit_length())
        hashes[low:high] = np.add.reduceat(values[data[begin:end]] * weights[place], own)
        low = high
    return Words(mix(hashes), np.searchsorted(starts, ends), starts)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose values in a column hold about max_bytes; a longer value is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + max_bytes, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high
