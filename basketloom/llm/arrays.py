"""Small NumPy and Arrow building blocks for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier (2^64 over the golden ratio), and the two of the SplitMix64 finaliser.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes start, followed by their total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``[start, start + size)``, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive runs of about equal size; none exceeds ``limit`` by more than its last item."""
    if not len(sizes):
        return
    offsets = sizes_to_offsets(sizes)
    runs = max(1, -(-int(offsets[-1]) // limit))
    cuts = np.unique(
        [*np.searchsorted(offsets, np.arange(runs) * (offsets[-1] / runs)), len(sizes)]
    ).tolist()
    yield from map(slice, cuts, cuts[1:])


def build_list_array(values: pa.Array, owners: np.ndarray, count: int) -> pa.ListArray:
    """``count`` lists that hold the ``values``, whose ascending ``owners`` say in which."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def buffer_to_strings(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The stretches of an array between consecutive byte offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def strings_to_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets that part them."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Different integers mapped to different, random-looking 64-bit numbers."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN_GAMMA)
    for shift, factor in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Log odds as probabilities, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class RollingHash:
    """Polynomial hashes of the windows of a sequence of integers, in constant time for any width."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), GOLDEN_GAMMA, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(values), pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix64(values) * powers, out=self._sums[1:])

    def at(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """The hashes of the windows that begin at ``starts``."""
        return (self._sums[starts + width] - self._sums[starts]) * self._inverses[
            starts
        ]


class StringHashes:
    """64-bit hashes of strings and of their first and last bytes, equal in every task and run."""

    def __init__(self, strings: pa.Array):
        data, offsets = strings_to_buffer(strings)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._rolling = RollingHash(np.append(data, np.uint8(0)))

    def whole(self) -> np.ndarray:
        """The hash of each string."""
        return mix64(self._rolling.at(self._starts, self._sizes))

    def prefix(self, size: int) -> np.ndarray:
        """The hash of each string's first ``size`` bytes, or of all if it has fewer."""
        return mix64(
            self._rolling.at(self._starts, np.minimum(self._sizes, size))
            + np.uint64(size)
        )

    def suffix(self, size: int) -> np.ndarray:
        """The hash of each string's last ``size`` bytes, or of all if it has fewer."""
        taken = np.minimum(self._sizes, size)
        return mix64(
            self._rolling.at(self._starts + self._sizes - taken, taken)
            - np.uint64(size)
        )
