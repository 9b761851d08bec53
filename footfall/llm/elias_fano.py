"""Near-optimal compression of non-decreasing integers, after Elias (1974) and Fano (1971).

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits are stored verbatim. The high part of the
i-th value is stored as a set bit at position ``high + i`` in a bit vector of two to three bits per
value. Decoding a value requires finding the i-th set bit, which a sampled index limits to a local
scan.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Store the position of every 256th set bit in 32 bits, an overhead of 1/8 bit per value.
_SAMPLE_INTERVAL = 256

# Value count, bit width of the low parts, and byte sizes of the low and high arrays.
_HEADER_FORMAT = "<IIII"


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence of fewer than 2**29 integers."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if not 0 < len(values) < 2**29 or values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError("expected between 1 and 2**29 rising numbers from 0 on")
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(low_width) & 1).astype(np.uint8)
        positions = (values >> low_width) + np.arange(len(values))
        high = np.zeros(positions[-1] + 1, np.uint8)
        high[positions] = 1
        samples = positions[::_SAMPLE_INTERVAL].astype("<u4")
        return cls(len(values), low_width, np.packbits(low), np.packbits(high), samples)

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, unpacking only the surrounding bits."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no numbers {start} to {stop} among {self.count}")
        start_sample, n_skipped = divmod(start, _SAMPLE_INTERVAL)
        stop_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.high)
        )
        positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, stop_bit))[n_skipped:][
                : stop - start
            ]
        )
        low = _unpack_bits(self.low, start * self.low_width, stop * self.low_width)
        low = low.reshape(stop - start, self.low_width) @ (
            1 << np.arange(self.low_width)
        )
        return (positions - np.arange(start, stop)) << self.low_width | low

    def to_bytes(self) -> bytes:
        """Serialize as a header followed by the low bits, the high bits and the samples."""
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.low_width, len(self.low), len(self.high)
        )
        return b"".join(
            [header, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of :meth:`to_bytes` without decoding or copying the values."""
        count, low_width, low_size, high_size = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        low, high, samples = np.split(body, [low_size, low_size + high_size])
        return cls(count, low_width, low, high, samples.view("<u4"))


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)])[start % 8 :][
        : stop - start
    ]
