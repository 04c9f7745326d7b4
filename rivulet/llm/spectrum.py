"""Eigenvalues and eigenvectors of integer matrices by exact arithmetic.

The characteristic polynomial is found modulo many primes and put together by
Chinese remaindering.  Its roots, all real for a symmetric matrix, are then
told apart by counting those beyond a point, which the signs of its shifted
coefficients give exactly.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from math import comb

import numpy as np

LARGEST_PRIME = 2**31
DIGITS = 120
# Bits to which a root is found, counted from the largest possible one.
ROOT_BITS = 192


def is_prime(n: int) -> bool:
    """Whether an odd ``n`` below 2**32 is prime; these three bases settle it."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 7, 61):
        x = pow(base, odd, n)
        if x in (1, n - 1) or base % n == 0:
            continue
        if not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(trace: int, dims: int) -> list[int]:
    """Primes whose product exceeds twice any coefficient of a characteristic polynomial.

    With no negative eigenvalue, the sum over products of ``k`` eigenvalues is
    largest where all are equal.
    """
    bound = 2 * max(comb(dims, k) * (trace // dims + 1) ** k for k in range(dims + 1)) + 1
    primes, product, n = [], 1, LARGEST_PRIME - 1
    while product <= bound:
        if is_prime(n):
            primes.append(n)
            product *= n
        n -= 2
    return primes


def power(base: np.ndarray, exponent: np.ndarray, p: np.ndarray) -> np.ndarray:
    result, exponent = np.ones_like(base), exponent.copy()
    while exponent.any():
        result = np.where(exponent & 1, result * base % p, result)
        base, exponent = base * base % p, exponent >> 1
    return result


def hessenberg(matrices: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Similar matrices without entries below the first subdiagonal, each modulo its own prime."""
    h, every, dims = matrices.copy(), np.arange(len(p)), matrices.shape[1]
    for k in range(dims - 2):
        # A row with an entry to divide by moves up, and its column with it; without one nothing is left to clear.
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(1)
        h[every, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[every, pivot]
        h[every, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[every, :, pivot]
        inverse = power(h[:, k + 1, k], p - 2, p)
        factors = h[:, k + 2 :, k] * inverse[:, None] % p[:, None]
        h[:, k + 2 :] = (h[:, k + 2 :] - factors[:, :, None] * h[:, None, k + 1] % p[:, None, None]) % p[:, None, None]
        added = (h[:, :, k + 2 :] * factors[:, None] % p[:, None, None]).sum(2)
        h[:, :, k + 1] = (h[:, :, k + 1] + added) % p[:, None]
    return h


def characteristic_residues(matrices: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Coefficients of each matrix's characteristic polynomial, constant term first, modulo its prime."""
    h, dims = hessenberg(matrices, p), matrices.shape[1]
    found = np.zeros((len(p), dims + 1, dims + 1), np.int64)
    found[:, 0, 0] = 1
    factors = np.zeros((len(p), 0), np.int64)
    for k in range(dims):
        # Entry i of factors: the product of the subdiagonal from row i + 1 to row k.
        if k:
            factors = np.hstack([factors, np.ones((len(p), 1), np.int64)]) * h[:, k, k - 1, None] % p[:, None]
        weights = np.hstack([h[:, :k, k] * factors % p[:, None], h[:, k, k, None]])
        taken = (weights[:, :, None] * found[:, : k + 1] % p[:, None, None]).sum(1)
        found[:, k + 1, 1:] = found[:, k, :-1]
        found[:, k + 1] = (found[:, k + 1] - taken) % p[:, None]
    return found[:, dims]


def from_residues(residues: list[list[int]], primes: list[int]) -> list[int]:
    """The whole numbers of least size that have these remainders, one row of remainders a prime."""
    values, product = [0] * len(residues[0]), 1
    for row, p in zip(residues, primes, strict=True):
        inverse = pow(product, -1, p)
        values = [v + product * ((r - v) * inverse % p) for v, r in zip(values, row, strict=True)]
        product *= p
    return [v - product if v > product // 2 else v for v in values]


def roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, for a polynomial that has real roots only."""
    shifted = polynomial.copy()
    for done in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, done - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def value(polynomial: list[int], point: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * point + c
    return total


def largest_roots(polynomial: list[int], count: int, largest: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, falling and repeated as often as they occur, and a scale.

    All roots are real and none exceeds ``largest``.  A root is its whole
    number divided by two to the power of the scale.
    """
    dims = len(polynomial) - 1
    positive = dims - next(k for k, c in enumerate(polynomial) if c)
    scale = max(ROOT_BITS - largest.bit_length(), 8)
    fine = [c << scale * (dims - k) for k, c in enumerate(polynomial)]
    roots = []
    for place in range(min(count, positive)):
        low, high = 0, roots[-1] if roots else (largest + 1) << scale
        # Once no other root is near, the polynomial's sign tells on which side of a point this one lies.
        below, above = positive, place
        while high - low > 1:
            middle = (low + high) // 2
            if below - above == 1:
                beyond = above + (value(fine, middle) * (-1) ** below > 0)
            else:
                beyond = roots_beyond(fine, middle)
            if beyond > place:
                low, below = middle, beyond
            else:
                high, above = middle, beyond
        roots.append(high)
    return roots, scale


def eigenvectors(matrix: list[list[int]], roots: list[int], scale: int) -> Iterator[np.ndarray]:
    """A unit vector for each root, at right angles to those before, by inverse iteration with many digits."""
    dims, found, context = len(matrix), [], decimal.Context(prec=DIGITS, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)
    starts = np.random.default_rng(0)
    with decimal.localcontext(context):
        for place, root in enumerate(roots):
            if not place or root != roots[place - 1]:
                solve = solver([[decimal.Decimal((v << scale) - (root if i == j else 0)) for j, v in enumerate(row)] for i, row in enumerate(matrix)])
            x = np.array([decimal.Decimal(int(v)) for v in starts.integers(-1000, 1000, dims)])
            for _ in range(4):
                x = solve(x)
                for _ in range(2):
                    for other in found:
                        x = x - other * (x @ other)
                    x = x / (x @ x).sqrt()
            found.append(x)
            unit = x.astype(np.float64)
            yield unit * np.sign(unit[np.abs(unit).argmax()])


def solver(rows: list[list[decimal.Decimal]]):
    """Solve ``rows @ x = b`` for any ``b``; where the rows depend on each other, ``x`` grows along what they miss."""
    a, dims = np.array(rows, object), len(rows)
    smallest = max(abs(a).max(), decimal.Decimal(1)).scaleb(-DIGITS)
    order, factors = np.arange(dims), []
    for k in range(dims):
        pivot = k + int(abs(a[k:, k]).argmax())
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        for f in factors:
            f[[k, pivot]] = f[[pivot, k]]
        if abs(a[k, k]) < smallest:
            a[k, k] = smallest
        factor = np.array([decimal.Decimal(0)] * dims, object)
        factor[k + 1 :] = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k:] -= factor[k + 1 :, None] * a[None, k, k:]
        factors.append(factor)

    def solve(b: np.ndarray) -> np.ndarray:
        x = b[order]
        for k, factor in enumerate(factors):
            x = x - factor * x[k]
        for k in reversed(range(dims)):
            x[k] = (x[k] - a[k, k + 1 :] @ x[k + 1 :]) / a[k, k] if k + 1 < dims else x[k] / a[k, k]
        return x

    return solve
