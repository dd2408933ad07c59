"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than space and U+0009 to U+000D; only A-Z is
lower-cased. Both rules act on single bytes of UTF-8, so that a batch of texts
is hashed with a few numpy passes over its bytes instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes of text that are hashed at once, in arrays of eight times their size; whole texts stay
#: together, so that only a longer text takes more.
CHUNK_BYTES = 1 << 18

_U = np.uint64
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_ORDER = _RNG.integers(1, 1 << 63, WORDS, dtype=_U) | _U(1)
_SHORT = _U(0x5851F42D4C957F2D)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODE = _RNG.integers(1, 1 << 63, 256, dtype=_U)
_CODE[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, _U)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start (one more entry than texts)."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_CODE[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def _sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    words, first = _word_hashes(data, offsets)
    n = len(words) - WORDS + 1
    runs = mix(sum(words[i:i + n] * _ORDER[i] for i in range(WORDS))) if n > 0 else words[:0]
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= WORDS:
            yield np.unique(runs[a:b - WORDS + 1])
        elif b > a:
            yield mix((words[a:b] * _ORDER[:b - a]).sum(dtype=_U, keepdims=True) * _SHORT + _U(b - a))
        else:
            yield words[:0]


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of some whole texts at a time, and where each of them starts; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's five-word shingles.

    A text of one to four words has its whole sequence as its one shingle; a
    null, empty or blank text has none.
    """
    for data, offsets in _chunks(texts):
        yield from _sets(data, offsets)


def word_counts(texts: pa.Array) -> np.ndarray:
    """The number of words of each text."""
    counts = [np.zeros(0, np.int64)]
    for data, offsets in _chunks(texts):
        inside = ~_SPACE[data]
        first = np.concatenate((inside[:1], inside[1:] & ~inside[:-1]))
        starts = offsets[:-1][offsets[:-1] < len(data)]
        first[starts] = inside[starts]
        counts.append(np.diff(np.concatenate(([0], np.cumsum(first)))[offsets]))
    return np.concatenate(counts)
