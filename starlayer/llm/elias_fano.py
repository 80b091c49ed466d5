"""Elias-Fano encoding: store n sorted integers up to u in about 2 + log2(u / n) bits each, with random access."""

from typing import NamedTuple

import numpy as np

# Sampling interval for the positions of set bits in the high bit vector. The samples cost half a bit per value.
SAMPLE_STEP = 64


class EliasFano(NamedTuple):
    """An encoded sequence of ``count`` integers, each split into ``low_width`` low bits and the remaining high bits.

    ``low`` holds the packed low bits. Value i sets bit ``i + (value >> low_width)`` of ``high``, so the position of
    the i-th set bit gives its high bits. ``samples`` holds 32-bit positions from which the scan for that bit starts.
    Bit order is little-endian throughout.
    """

    count: int
    low_width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if not len(values) or (np.diff(values, prepend=0) < 0).any():
            raise ValueError("Elias-Fano coding needs ascending numbers from 0 on")
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_positions = (values >> width) + np.arange(len(values))
        high = np.zeros(set_positions[-1] + 1, np.uint8)
        high[set_positions] = 1
        low = (values[:, None] >> np.arange(width)) & 1
        return cls(
            len(values),
            width,
            _pack_bits(low),
            _pack_bits(high),
            set_positions[::SAMPLE_STEP].astype("<u4").tobytes(),
        )

    def select(self, index: int, count: int = 1) -> np.ndarray:
        """Decode ``count`` values starting at ``index``, reading only the bits between the nearest samples."""
        if not 0 <= index < index + count <= self.count:
            raise IndexError(
                f"There are no {count} numbers from place {index} among {self.count}"
            )
        samples = np.frombuffer(self.samples, "<u4")
        start_block, offset = divmod(index, SAMPLE_STEP)
        end_block = (index + count - 1) // SAMPLE_STEP + 1
        start = int(samples[start_block])
        end = (
            int(samples[end_block]) if end_block < len(samples) else 8 * len(self.high)
        )
        set_positions = (
            start
            + np.flatnonzero(_bits(self.high, start, end))[offset : offset + count]
        )

        width = self.low_width
        low = _bits(self.low, index * width, (index + count) * width).reshape(
            count, width
        )
        return ((set_positions - np.arange(index, index + count)) << width) | (
            low @ (1 << np.arange(width))
        )


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits.ravel(), bitorder="little").tobytes()


def _bits(data: bytes, start: int, end: int) -> np.ndarray:
    byte_slice = np.frombuffer(data, np.uint8)[start // 8 : (end + 7) // 8]
    return np.unpackbits(byte_slice, bitorder="little")[
        start % 8 : start % 8 + end - start
    ]
