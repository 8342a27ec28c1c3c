"""Eigenvalues and eigenvectors of a symmetric matrix of whole numbers, from its exact characteristic polynomial.

The polynomial is computed modulo many primes, each on its own (reduction to Hessenberg
form), and put together by Chinese remaindering. A polynomial whose roots are all real has
exactly as many roots above a point as its coefficients, shifted there, change sign
(Descartes), so bisection isolates every root, also multiple ones, to any precision. A
root known that closely makes the shifted matrix almost singular, and inverse iteration in
decimals finds the vector of its null space.

The matrix must have no negative eigenvalues, which holds for every scatter matrix.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from decimal import Decimal

import numpy as np

#: Roots are found to multiples of 2**-FRACTION.
FRACTION = 128
#: Digits of the decimals in the inverse iteration.
DIGITS = 100


def primes(count: int) -> list[int]:
    """The largest ``count`` primes below 2**31, so that products modulo them fit into 64 bits."""
    divisors, found, number = np.arange(3, 46342, 2), [], 2**31 - 1
    while len(found) < count:
        if (number % divisors).all():
            found.append(number)
        number -= 2
    return found


def primes_needed(matrix: np.ndarray) -> int:
    """How many primes tell the coefficients apart.

    With d eigenvalues of at least 0, no coefficient exceeds (1 + trace / d) ** d.
    """
    size = len(matrix)
    mean = int(np.trace(matrix)) // size + 2
    return (size * mean.bit_length() + 1) // 30 + 1


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, from the constant on."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for step in range(size - 2):
        below = np.flatnonzero(h[step + 1 :, step])
        if not len(below):
            continue
        pivot, to = step + 1 + below[0], step + 1
        h[[pivot, to]] = h[[to, pivot]]
        h[:, [pivot, to]] = h[:, [to, pivot]]
        factors = h[to + 1 :, step] * pow(int(h[to, step]), -1, prime) % prime
        h[to + 1 :] = (h[to + 1 :] - factors[:, None] * h[to] % prime) % prime
        h[:, to] = (h[:, to] + (h[:, to + 1 :] * factors % prime).sum(axis=1)) % prime
    # Row k holds the polynomial of the leading k x k block.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        weights, chain = np.zeros(k + 1, np.int64), 1
        for row in range(k, -1, -1):
            weights[row] = int(h[row, k]) * chain % prime
            chain = chain * int(h[row, row - 1]) % prime if row else 0
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[: k + 1] % prime).sum(axis=0)) % prime
    return blocks[size]


def joined(remainders: dict[int, np.ndarray]) -> list[int]:
    """The whole numbers with these remainders for each prime, of smallest size (Chinese remainders)."""
    product = 1
    for prime in remainders:
        product *= prime
    totals = [0] * len(next(iter(remainders.values())))
    for prime, values in remainders.items():
        rest = product // prime
        factor = rest * pow(rest, -1, prime)
        totals = [(total + factor * int(value)) % product for total, value in zip(totals, values)]
    return [total - product if 2 * total > product else total for total in totals]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots lie above a point, if all roots are real."""
    shifted = coefficients[::-1]
    for end in range(len(shifted), 1, -1):
        for at in range(1, end):
            shifted[at] += point * shifted[at - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(one != other for one, other in zip(signs, signs[1:]))


def root(coefficients: list[int], number: int) -> tuple[int, int]:
    """The ``number``-th largest root, times 2**FRACTION and rounded up, and how many roots lie above that."""
    size = len(coefficients) - 1
    scaled = [value << FRACTION * (size - power) for power, value in enumerate(coefficients)]
    low, high, above_low, above_high = -1, -scaled[-2] if size else 0, size, 0
    while high - low > 1:
        middle = (low + high) // 2
        if above_low - above_high > 1:
            above = roots_above(scaled, middle)
        else:  # A single root is left: the sign tells its side.
            value = 0
            for coefficient in reversed(scaled):
                value = value * middle + coefficient
            above = above_high if value == 0 or (value > 0) == (above_high % 2 == 0) else above_low
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return high, above_high


def null_vectors(matrix: np.ndarray, scaled_root: int) -> Iterator[np.ndarray]:
    """Orthogonal unit vectors that the matrix multiplies by the root, as doubles."""
    with decimal.localcontext(prec=DIGITS):
        size = len(matrix)
        work = np.array([[Decimal(int(value)) for value in row] for row in matrix], dtype=object)
        work[np.diag_indices(size)] -= Decimal(scaled_root) / 2**FRACTION
        least = (abs(work).max() or 1) * Decimal(10) ** (20 - DIGITS)
        order = np.arange(size)
        for step in range(size):
            pivot = step + int(abs(work[step:, step]).argmax())
            work[[step, pivot]], order[[step, pivot]] = work[[pivot, step]], order[[pivot, step]]
            if abs(work[step, step]) < least:
                work[step, step] = least
            work[step + 1 :, step] /= work[step, step]
            work[step + 1 :, step + 1 :] -= np.outer(work[step + 1 :, step], work[step, step + 1 :])
    found: list[np.ndarray] = []
    while len(found) < size:
        with decimal.localcontext(prec=DIGITS):
            start = np.random.default_rng(len(found)).integers(1, 1000, size)
            vector = np.array([Decimal(int(value)) for value in start], dtype=object)
            for _ in range(3):
                vector = vector[order]
                for step in range(size):
                    vector[step] -= work[step, :step] @ vector[:step] if step else 0
                for step in range(size - 1, -1, -1):
                    vector[step] = (vector[step] - (work[step, step + 1 :] @ vector[step + 1 :] if step < size - 1 else 0)) / work[step, step]
                vector = vector / abs(vector).max()
                for known in found:
                    vector = vector - known * (known @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        yield vector.astype(np.float64)
