"""Words and word runs of whole text batches as 64-bit hashes, computed with numpy.

A word is a longest stretch without space, tab, line feed, vertical tab, form
feed or carriage return. Equal words and equal runs of words have equal
hashes in every task, since nothing but the bytes goes into them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 2**64)
_rng = np.random.default_rng(20)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
STRETCH = 1 << 18  # bytes or words hashed at once
KEPT_BITS = 19  # tables of powers up to this size stay in memory
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Words(NamedTuple):
    """Words of a batch, text after text."""

    hashes: np.ndarray  # one per word
    counts: np.ndarray  # words of each text
    starts: np.ndarray  # first byte of each word in `data`
    ends: np.ndarray
    data: np.ndarray  # the batch's bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    for b in range(bits):
        out[1 << b : 2 << b] = out[: 1 << b] * np.uint64(pow(base, 1 << b, 2**64))
    return out


def powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of `base`; tables for very many are not kept."""
    bits = max(KEPT_BITS, int(count - 1).bit_length())
    return (_powers if bits == KEPT_BITS else _powers.__wrapped__)(base, bits)[:count]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Hash of each run values[start:end], whatever its place; starts ascend.

    With a `table`, values are places in it. A stretch of values is worked on
    at a time, so the working arrays do not grow with the batch.
    """
    hashes = np.zeros(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(values) + STRETCH + 1, STRETCH))
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a < b:
            low = starts[a]
            part = values[low : ends[a:b].max()]
            part = part if table is None else table[part]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * powers(BASE, len(part)), out=sums[1:])
            first, last = starts[a:b] - low, ends[a:b] - low
            hashes[a:b] = mix((sums[last] - sums[first]) * powers(INVERSE, len(part) + 1)[first] + (last - first).astype(np.uint64))
    return hashes


def split_words(texts: pa.Array) -> Words:
    """Split all texts of an Arrow string array; nulls have no words."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32 if texts.type == pa.string() else np.int64)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~IS_SPACE[data]
    starting, ending = inside.copy(), inside.copy()
    starting[1:] &= ~inside[:-1]
    ending[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starting[edges] = inside[edges]  # words end with their text
    ending[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    hashes = run_hashes(data, starts, ends, BYTE_VALUES)
    return Words(hashes, np.diff(np.searchsorted(starts, offsets)), starts, ends, data)


def text_of_words(counts: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def text_groups(counts: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Neighbouring whole texts with about `STRETCH` words together, and their words."""
    ends = np.cumsum(counts)
    text, word = 0, 0
    while text < len(counts):
        last = max(text + 1, int(np.searchsorted(ends, word + STRETCH, "right")))
        yield slice(text, last), slice(word, int(ends[last - 1]))
        text, word = last, int(ends[last - 1])


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words, and hashes, of all windows of `length` words inside one text."""
    firsts = np.cumsum(words.counts) - words.counts
    n = np.maximum(words.counts - length + 1, 0)
    starts = np.arange(n.sum()) + np.repeat(firsts - (np.cumsum(n) - n), n)
    return starts, run_hashes(words.hashes, starts, starts + length)
