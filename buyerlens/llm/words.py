"""Hash the words and word shingles of many texts at once with numpy.

A word is a run of bytes other than space and the control characters 9 to 13, with
A-Z in lower case.  Words hash to 64 bits by a polynomial over random byte values,
so the hash of any run of bytes follows from two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x5851F42D4C957F2D
_LETTER = np.ones(256, bool)
_LETTER[[32, *range(9, 14)]] = False
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 to the 64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        x = np.full(size, base, np.uint64)
        x[0] = 1
        both.append(np.multiply.accumulate(x))
    return both[0], both[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of a block of texts, in order; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    first_text: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes."""
        return self._runs(np.minimum(self.starts + size, self.ends))

    def _runs(self, ends: np.ndarray) -> np.ndarray:
        return run_hashes(self.sums, self.starts, ends)


def _room(size: int) -> int:
    return max(2 * BLOCK_BYTES, 1 << size.bit_length())


def running_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any run of bytes follows; ``values`` has a number for each byte."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_room(len(data) + 1))[0][: len(data)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``starts[i]:ends[i]``, the same wherever a run stands."""
    return mixed((sums[ends] - sums[starts]) * _powers(_room(len(sums)))[1][starts])


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, UTF-8 bytes, bounds of the texts in them); null counts as empty.

    After the last block, memory that Arrow keeps from earlier texts goes back to the system:
    a worker lives on between tasks, and many of them share a machine.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    pa.default_memory_pool().release_unused()


def words(texts: pa.Array) -> Iterator[Words]:
    """Find and hash the words of all texts, a block of texts at a time."""
    for first, data, bounds in blocks(texts):
        letter = _LETTER[data]
        begins, ends = letter.copy(), letter.copy()
        begins[1:] &= ~letter[:-1]
        ends[:-1] &= ~letter[1:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        begins[inner] = letter[inner]
        ends[inner - 1] = letter[inner - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = running_sums(data, _VALUES)
        found = Words(first, sums, np.searchsorted(starts, bounds), starts, ends, sums)
        found.hashes = found._runs(ends)
        yield found


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each text's runs.

    A text with fewer words has one run, its whole word sequence; one without words has none.
    """
    bounds, n = found.bounds, len(found.hashes)
    counts = np.diff(bounds)
    at = np.arange(n)
    last = np.repeat(bounds[1:], counts)
    at = at[(at + size <= last) | (at == np.repeat(bounds[:-1], counts)) & (last - at < size)]
    last = last[at]
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        word = padded[at + k]
        if k:
            word[at + k >= last] = 0
        total = total * np.uint64(_BASE) + word
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mixed(total), np.concatenate([[0], np.cumsum(per_text)])
