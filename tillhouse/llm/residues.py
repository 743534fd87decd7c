"""Exact integer matrix multiplication in float32, using a residue number system.

Float32 is the fast path of every BLAS, but it is exact only up to 2^24. The matrices are therefore
multiplied modulo a few small primes, which keeps all sums below that limit, and the exact products
are reconstructed from their residues by the Chinese remainder theorem. The result is the same on
every machine and for every summation order.
"""

from __future__ import annotations

import math

import numpy as np

# The largest primes below 256. Together they uniquely represent every 64-bit integer.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# A residue's magnitude is at most 125, so a sum of this many products stays below 2^24.
_TERMS_PER_SUM = 1024


def select_primes(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """Return the fewest primes that uniquely represent all row inner products of two matrices."""
    max_norms = (
        np.linalg.norm(m.astype(float), axis=1).max(initial=0) for m in (left, right)
    )
    # Cauchy-Schwarz bound on the inner products; the margin covers rounding error in the norms.
    bound = math.prod(max_norms) * (1 + 1e-9)
    if not bound < 2**63:
        raise OverflowError(
            "the inner products may not fit 64 bits; use a smaller scale"
        )
    n_primes = next(
        n for n in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:n]) > 2 * bound
    )
    return PRIMES[:n_primes]


def compute_residues(matrix: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Return the zero-centred residues of an integer matrix, as one float32 matrix per prime."""
    return np.stack(
        [_centred_mod(matrix % prime, prime).astype(np.float32) for prime in primes]
    )


def inner_products(
    left: np.ndarray, right: np.ndarray, primes: tuple[int, ...]
) -> np.ndarray:
    """Compute all pairwise row inner products, in int64, from two ``compute_residues`` results.

    Uses Garner's algorithm: each prime adds one digit of a mixed-radix number. The digits are
    zero-centred, so negative products need no special handling.
    """
    products = np.zeros((left.shape[1], right.shape[1]), np.int64)
    modulus = 1
    for prime, left_residues, right_residues in zip(primes, left, right, strict=True):
        delta = -products
        for start in range(0, left_residues.shape[1], _TERMS_PER_SUM):
            terms = slice(start, start + _TERMS_PER_SUM)
            delta += (left_residues[:, terms] @ right_residues[:, terms].T).astype(
                np.int64
            )
        products += modulus * _centred_mod(
            _centred_mod(delta, prime) * pow(modulus, -1, prime), prime
        )
        modulus *= prime
    return products


def _centred_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Return zero-centred residues. NumPy vectorises ``//`` by a constant, but not ``%``."""
    return values - (values + prime // 2) // prime * prime
