"""Golomb coding for near-optimal compression of sorted sets of random integers."""

import struct

import numpy as np

# Header fields: the number of values and the remainder width in bits.
GOLOMB_HEADER = "<IB"


def golomb_encode(values: np.ndarray) -> bytes:
    """Golomb-encode the deltas between ascending, non-negative 64-bit ``values``.

    The divisor is the mean delta rounded down to a power of two. All remainders are stored first,
    followed by all unary quotients, so that decoding both sections can be vectorized.
    """
    if not len(values):
        return struct.pack(GOLOMB_HEADER, 0, 0)
    deltas = np.diff(values, prepend=0).astype("<i8")
    width = max(int(values[-1]) // len(values), 1).bit_length() - 1
    delta_bytes = deltas.view(np.uint8).reshape(-1, 8)
    remainders = np.unpackbits(delta_bytes, axis=1, count=width, bitorder="little")
    stop_bit_indices = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_bit_indices[-1] + 1, dtype=np.uint8)
    quotients[stop_bit_indices] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(GOLOMB_HEADER, len(values), width) + np.packbits(bits).tobytes()


def golomb_decode(encoded: bytes) -> np.ndarray:
    count, width = struct.unpack_from(GOLOMB_HEADER, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(GOLOMB_HEADER))
    )
    padded = np.zeros((count, 64), dtype=np.uint8)
    padded[:, :width] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
