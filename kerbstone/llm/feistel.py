"""A keyed permutation of ``range(size)`` that needs no lookup table.

A Feistel network permutes all integers of an even bit width. Cycle walking reapplies it to
any out-of-range result until it is in range (Black and Rogaway, "Ciphers with arbitrary
finite domains", 2002). That takes at most four applications on average.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

N_ROUNDS = 6


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator to each value."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


@dataclass(frozen=True)
class FeistelPermutation:
    size: int
    seed: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, lambda values: self._network(values, self._keys()))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        seed = _splitmix64(np.array([self.seed % 2**64], dtype=np.uint64))
        return _splitmix64(seed + np.arange(N_ROUNDS, dtype=np.uint64))

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The halves end up swapped, so reversed keys give the inverse."""
        half_bits = np.uint64(max(((self.size - 1).bit_length() + 1) // 2, 1))
        mask = np.uint64((1 << int(half_bits)) - 1)
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (_splitmix64(right ^ key) & mask)
        return right << half_bits | left

    def _walk(
        self, inputs: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
