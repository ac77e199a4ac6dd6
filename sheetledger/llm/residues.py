"""Exact integer matrix multiplication at float32 speed, using a residue number system.

Modulo a small prime, all components and partial sums are integers that float32 represents exactly. The true product is
reconstructed from the products modulo several primes by the Chinese remainder theorem. See Garner, "The Residue Number
System" (1959).
"""

import math
from dataclasses import dataclass

import numpy as np

# The largest primes that fit in one byte. Their product exceeds 2^64.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# Residues have magnitude at most 125, so a sum of this many products stays below 2^24.
_EXACT_TERMS = 1024


@dataclass(frozen=True)
class ResidueSystem:
    primes: tuple[int, ...]

    @classmethod
    def for_products(cls, left: np.ndarray, right: np.ndarray) -> "ResidueSystem":
        """Select the fewest primes that cover the Cauchy-Schwarz bound on inner products of the two matrices' rows."""
        bound = math.prod(
            float(np.linalg.norm(matrix, axis=1).max(initial=1))
            for matrix in (left, right)
        )
        if not bound < 2.0**63:
            raise OverflowError(
                "the vectors are so long that their inner products may not fit in 64 bits"
            )
        # One factor of two covers the sign. The other allows for quotient rounding, see ``_reduce_centred``.
        return cls(
            next(
                PRIMES[:n]
                for n in range(2, len(PRIMES) + 1)
                if math.prod(PRIMES[:n]) > 4 * bound
            )
        )

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Return the centred residues of an integer-valued matrix modulo each prime."""
        int_matrix = matrix.astype(np.int64)
        return np.stack(
            [
                _reduce_centred((int_matrix % prime).astype(np.float32), prime)
                for prime in self.primes
            ]
        )

    def inner_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the int64 inner product of each encoded row of ``left`` with each encoded row of ``right``."""
        digits: list[np.ndarray] = []
        for prime, left_residues, right_residues in zip(self.primes, left, right):
            digit = np.zeros((len(left_residues), len(right_residues)), np.float32)
            for start in range(0, left_residues.shape[1], _EXACT_TERMS):
                block = slice(start, start + _EXACT_TERMS)
                digit = _reduce_centred(
                    digit + left_residues[:, block] @ right_residues[:, block].T, prime
                )
            for lower_prime, lower_digit in zip(self.primes, digits):
                digit = _reduce_centred(
                    (digit - lower_digit) * pow(lower_prime, -1, prime), prime
                )
            digits.append(digit)
        # Centred mixed-radix digits represent negative numbers without a separate sign correction.
        products = np.zeros(digits[0].shape, np.int64)
        for prime, digit in zip(reversed(self.primes), reversed(digits)):
            products *= prime
            products += digit.astype(np.int64)
        return products


def _reduce_centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce to centred residues in place. A near tie may round to the farther multiple; the residue is still valid."""
    values -= prime * np.rint(values / prime)
    return values
