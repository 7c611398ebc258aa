"""Texts as flat byte arrays, so that work per word, line or window runs vectorised.

A `TextBlock` holds the UTF-8 bytes of some whole texts one after another. `text_function`
cuts a column into blocks of bounded size; only a single text longer than that makes a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: blank and the bytes 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Text that a text function works on at once; it may need several hundred times as much memory.
_WORK_BYTES = 1 << 18

_rng = np.random.default_rng(20_231)
#: A random odd number per byte value, and an odd multiplier, for hashes modulo 2**64.
_BYTE = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MULTIPLIER = int(_rng.integers(0, 2**61)) * 8 + 5
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64)  # a copy, changed in place
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd number modulo 2**64, kept and extended as needed."""

    def __init__(self, base: int) -> None:
        self.base, self.values = base, np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if n > len(self.values):
            self.values = np.full(max(n, 2 * len(self.values), _WORK_BYTES + 1), self.base, np.uint64)
            self.values[0] = 1
            np.cumprod(self.values, out=self.values)
        return self.values[:n]


_up, _down = _Powers(_MULTIPLIER), _Powers(_INVERSE)


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive items, by the position of its first item."""
    n = len(items) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = items[:n].copy()
    for k in range(1, length):
        total *= np.uint64(_MULTIPLIER)
        total += items[k : k + n]
    return mix(total)


class TextBlock:
    """Some whole texts: `data` holds their bytes, text i being data[starts[i]:starts[i + 1]]."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
        self.starts = starts - starts[0]

    def replace(self, data: np.ndarray) -> TextBlock:
        """A block with other bytes in the same places."""
        other = object.__new__(TextBlock)
        other.data, other.starts = data, self.starts
        return other

    def __len__(self) -> int:
        return len(self.starts) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes that `inside` marks; none crosses two texts."""
        return spans(inside, self.starts)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words, which ASCII white space separates."""
        return self.spans(~SPACE[self.data])

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Text i has the words word_bounds[i] to word_bounds[i + 1]."""
        return np.searchsorted(self.words[0], self.starts)

    @cached_property
    def _prefix(self) -> np.ndarray:
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * _up(len(self.data)), out=total[1:])
        return total

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        raw = (self._prefix[ends] - self._prefix[starts]) * _down(len(self.data) + 1)[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def run_hashes(self, length: int) -> np.ndarray:
        """The hash of each run of `length` bytes, by its start; runs may cross texts."""
        n = max(0, len(self.data) - length + 1)
        raw = self._prefix[length : length + n] - self._prefix[:n]
        raw *= _down(n)
        return mix(raw + np.uint64(length))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    def word_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of `length` words of one text."""
        first = windows_within(self.word_bounds, length)
        return first, window_hashes(self.word_hashes, length)[first]


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of items that `inside` marks; none crosses two groups."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    after = np.concatenate([[False], inside])
    before = np.concatenate([inside, [False]])
    return np.flatnonzero(before & (~after | edge)), np.flatnonzero(after & (~before | edge))


def windows_within(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions at which `length` consecutive items of one group start; bounds as in `word_bounds`."""
    fits = np.zeros(bounds[-1] + 1, np.int32)
    long = np.diff(bounds) >= length
    np.add.at(fits, bounds[:-1][long], 1)
    np.add.at(fits, bounds[1:][long] - length + 1, -1)
    return np.flatnonzero(np.cumsum(fits[:-1]))


def group_of(bounds: np.ndarray) -> np.ndarray:
    """For each item, the number of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def covered(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Marks the items 0 to n that lie in one of the windows that start at `first`."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + length, -1)
    return np.cumsum(change[:-1]) > 0


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each group."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def cut(texts: pa.Array, block_bytes: int = _WORK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of `texts` with at most `block_bytes` each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    row = 0
    while row < len(ends):
        limit = (ends[row - 1] if row else 0) + block_bytes
        end = max(row + 1, int(np.searchsorted(ends, limit, "right")))
        yield texts.slice(row, end - row)
        row = end


def text_function(work: Callable[[TextBlock], pa.Array], returns: str) -> Callable[[Column], Column]:
    """A column function of a text column; `work` gives one value for each text of a block.

    A null text counts as empty.
    """

    def run(texts: pa.Array) -> pa.Array:
        parts = [work(TextBlock(part)) for part in cut(texts, _WORK_BYTES)] or [work(TextBlock(texts))]
        whole = pa.concat_arrays(parts)
        del parts
        pa.default_memory_pool().release_unused()  # a worker keeps it otherwise, also while later stages run
        return whole

    # Not declared deterministic, or Spark would run it again in each expression that uses its result.
    return lambda text: F.arrow_udf(run, returns).asNondeterministic()(text)


def struct(**columns: np.ndarray | pa.Array) -> pa.Array:
    """A struct array with these fields."""
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
