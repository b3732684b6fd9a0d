"""Elias-Fano encoding of a non-decreasing sequence, with random access to its values.

n values up to u take about ``2 + log2(u / n)`` bits each. The low bits of each value are stored verbatim.
The high parts are stored in unary: value i sets bit ``high + i`` of a bit vector. Reading value i is a select query
on that vector, which finds the position of its i-th set bit. See Vigna, "Quasi-Succinct Indices" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from billrelay.llm.arrays import lengths_to_offsets

SPARK_TYPE = (
    "struct<count: int, low_width: int, low: binary, high: binary, ones_before: binary>"
)

_DIRECTORY_BLOCK_BITS = 256


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``ones_before`` is the select directory: a 32-bit count per 256 bits of ``high``."""

    count: int
    low_width: int
    low: bytes
    high: bytes
    ones_before: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if np.any(np.diff(values, prepend=0) < 0):
            raise ValueError("values must be non-negative and must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(count, 1)).bit_length() - 1)
        low_bits = (values[:, None] >> np.arange(low_width)) & 1

        num_blocks = ((max_value >> low_width) + count) // _DIRECTORY_BLOCK_BITS + 1
        high_bits = np.zeros((num_blocks, _DIRECTORY_BLOCK_BITS), bool)
        high_bits.flat[(values >> low_width) + np.arange(count)] = True
        ones_before = lengths_to_offsets(high_bits.sum(axis=1))[:-1].astype("<u4")
        low = np.packbits(low_bits).tobytes()
        high = np.packbits(high_bits).tobytes()
        return cls(count, low_width, low, high, ones_before.tobytes())

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``. Each lookup searches the directory and scans one bit vector block."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the sequence has {self.count} values")
        ones_before = np.frombuffer(self.ones_before, "<u4")
        block_ids = np.searchsorted(ones_before, indices, "right") - 1
        bits = np.unpackbits(
            np.frombuffer(self.high, np.uint8).reshape(len(ones_before), -1)[block_ids],
            axis=1,
        )
        rank_reached = (
            bits.cumsum(axis=1, dtype=np.int16)
            > (indices - ones_before[block_ids])[:, None]
        )
        high = block_ids * _DIRECTORY_BLOCK_BITS + rank_reached.argmax(axis=1) - indices

        shifts = np.arange(self.low_width)
        bit_offsets = indices[:, None] * self.low_width + shifts
        low_bits = (
            np.frombuffer(self.low, np.uint8)[bit_offsets >> 3]
            >> (7 - (bit_offsets & 7))
        ) & 1
        return (high << self.low_width) | (low_bits << shifts).sum(axis=1)

    @property
    def nbytes(self) -> int:
        """The size in bytes of the bit vectors and the select directory."""
        return len(self.low) + len(self.high) + len(self.ones_before)
