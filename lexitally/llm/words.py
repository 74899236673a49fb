"""Words of many texts at once, as numpy arrays over Arrow's text buffer.

A word is a maximal run of bytes other than space, tab, LF, VT, FF and CR.
In UTF-8 these six never occur inside another character, so cutting bytes and
cutting characters give the same words.  Tasks hash and compare words without
making a Python string for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled in one step, in bytes; the arrays below take about 40 times as much.
STEP_BYTES = 2_000_000
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


BYTES = np.where(SPACE, np.uint64(0), numbers(256, 1))
BASE = numbers(1, 2)[0]


@dataclass
class Words:
    """``hash``: of every word in reading order.  ``first``: the index of each
    text's first word, and at the end the number of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, table: np.ndarray = BYTES) -> np.ndarray:
        """A 64-bit hash of every word.  ``table`` gives the value of each byte,
        so bytes with equal values (say, both cases of a letter) count as equal."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        size = self.end - self.start
        place = np.ones(int(size.max()), np.uint64)
        place[1:] = BASE
        place = np.multiply.accumulate(place)
        begin = np.cumsum(size) - size
        at = np.arange(int(size.sum())) - np.repeat(begin, size)
        values = table[self.data[at + np.repeat(self.start, size)]] * place[at]
        return mix(np.add.reduceat(values, begin))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins
    (and the last one ends).  A null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, space: np.ndarray = SPACE) -> Words:
    """Cut every text at the bytes marked in ``space``."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~space[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (fresh | ~before))
    end = np.flatnonzero(before & (fresh | ~inside))
    return Words(data, start, end, np.searchsorted(start, offsets))


def ngrams(words: Words, hashes: np.ndarray, n: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the ``n`` words that begin at each word, and whether they all
    lie in one text."""
    total = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(numbers(n, seed)):
        total[:len(hashes) - i] += hashes[i:] * factor
    last = np.repeat(words.first[1:], np.diff(words.first))
    return mix(total), np.arange(len(hashes)) + n <= last


def steps(batches: Iterator[pa.RecordBatch], text: str = "text",
          most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text.  A
    longer text gets a batch of its own and is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


@dataclass
class Chunks:
    """Texts cut into chunks, each different chunk stored once.  ``code``: which
    one stands at each place; ``first``: where each text's chunks begin."""

    distinct: list[bytes]
    code: np.ndarray
    first: np.ndarray

    def spread(self, values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put together, in reading order, what belongs to the chunks: ``values``
        holds ``counts[i]`` entries for the ``i``-th different chunk.  Returns all
        entries and how many each text has."""
        size = counts[self.code]
        begin = np.cumsum(size) - size
        source = (np.cumsum(counts) - counts)[self.code]
        at = np.arange(int(size.sum())) + np.repeat(source - begin, size)
        total = np.concatenate([[0], np.cumsum(size)])[self.first]
        return values[at], np.diff(total)


def chunks_before_words(texts: pa.Array, space: np.ndarray = SPACE, spaces_follow: bool = True,
                        between: tuple[np.ndarray, np.ndarray] | None = None) -> Chunks:
    """Cut every text where a word begins (the spaces that follow a word stay with
    it) or, if ``spaces_follow`` is false, where spaces begin.  ``between`` marks two
    sets of bytes: texts are also cut where one of the second follows one of the first."""
    data, offsets = text_bytes(texts)
    blank = space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = blank[:-1] > blank[1:] if spaces_follow else blank[:-1] < blank[1:]
    if between:
        edge[1:-1] |= between[0][data[:-1]] & between[1][data[1:]]
    edge[offsets] = True
    edge[-1] = False
    start = np.flatnonzero(edge)
    ends = np.append(start, len(data)).astype(np.int64)
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
    return Chunks(pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy(), np.searchsorted(start, offsets))
