"""Number-theoretic transform (NTT) modulo a fixed prime, vectorized over many short rows.

Residues are integers stored as doubles and centered on zero. All products and sums stay below 2**53, so the arithmetic
is exact, and each radix stage of butterflies is a single matrix multiplication.
"""

from functools import cache

import numpy as np

PRIME, _GENERATOR = 7 * 2**20 + 1, 3

# Largest transform size for which the prime has roots of unity.
MAX_SIZE = 2**20

_RADIX = 64


def centered_mod(values: np.ndarray) -> np.ndarray:
    """Reduce values modulo the prime to the residues nearest zero. Multiples of the prime give exactly 0."""
    residues = np.rint(values * (1 / PRIME))
    residues *= -PRIME
    residues += values
    return residues


class NumberTheoreticTransform:
    """Forward and inverse NTT for power-of-two sizes. Twiddle factor tables are built lazily and cached."""

    def __init__(self) -> None:
        self._roots = cache(self._root_table)

    @staticmethod
    def _root_table(
        size: int, num_rows: int, num_columns: int, sign: int
    ) -> np.ndarray:
        """Build the matrix whose (i, j) entry is a root of unity of order ``size`` raised to the power ``i * j``."""
        root = pow(_GENERATOR, sign * (PRIME - 1) // size, PRIME)
        powers = np.ones(1, np.int64)
        while len(powers) < size:
            powers = np.append(powers, powers * pow(root, len(powers), PRIME) % PRIME)
        return centered_mod(
            powers[np.outer(np.arange(num_rows), np.arange(num_columns)) % size]
        )

    def forward(self, rows: np.ndarray) -> np.ndarray:
        """Return the spectrum of each row, in the digit-reversed order that ``inverse`` expects."""
        size = rows.shape[1]
        if size <= _RADIX:
            return centered_mod(rows @ self._roots(size, size, size, 1))
        radix = min(size // _RADIX, _RADIX)
        butterflies = centered_mod(
            self._roots(radix, radix, radix, 1)
            @ rows.reshape(len(rows), radix, size // radix)
        )
        twiddled = centered_mod(
            butterflies * self._roots(size, radix, size // radix, 1)
        )
        return self.forward(twiddled.reshape(-1, size // radix)).reshape(rows.shape)

    def inverse(self, spectra: np.ndarray) -> np.ndarray:
        """Return the unnormalized inverse transform: the original rows scaled by the transform size."""
        size = spectra.shape[1]
        if size <= _RADIX:
            return centered_mod(spectra @ self._roots(size, size, size, -1))
        radix = min(size // _RADIX, _RADIX)
        twiddled = self.inverse(spectra.reshape(-1, size // radix)).reshape(
            len(spectra), radix, size // radix
        )
        butterflies = centered_mod(
            twiddled * self._roots(size, radix, size // radix, -1)
        )
        return centered_mod(self._roots(radix, radix, radix, -1) @ butterflies).reshape(
            spectra.shape
        )
