"""MinHash hash families as column expressions.

Two families are supported:

``cyclic``  the legacy family: user positions x in 0..m-1 (dense, ascending user id),
            h_0(x) = x and h_i(x) = (i*x + i) mod m, every minimum capped at 10000.
            It is not a permutation when gcd(i, m) > 1, and user m-1 hashes to 0 for
            every i >= 1, so it collides far more than an ideal family.

``affine``  the default: h_i(u) = (a_i * (u mod p) + c_i) mod p with p = 2^31 - 1 on
            raw 64-bit ids, so no dense numbering is needed.  Ids are reduced mod p
            before multiplying, keeping every product below 2^62.

Coefficients are derived, not stored: H(t, i) is the first 15 hex digits of
SHA-256("{seed}:{t}:{i}"), a_i = 1 + H(a, i) mod (p - 1), c_i = H(c, i) mod p.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

MERSENNE_PRIME = 2**31 - 1
CYCLIC_CAP = 10000
DEFAULT_SEED = 42


def _h(seed: int, tag: str, i: int) -> int:
    return int(hashlib.sha256(f"{seed}:{tag}:{i}".encode()).hexdigest()[:15], 16)


def affine_coefficients(count: int, seed: int = DEFAULT_SEED) -> list[tuple[int, int]]:
    p = MERSENNE_PRIME
    return [(1 + _h(seed, "a", i) % (p - 1), _h(seed, "c", i) % p) for i in range(count)]


def affine_hashes(user: Column, count: int, seed: int = DEFAULT_SEED) -> list[Column]:
    """``count`` affine hash values of a 64-bit user id column."""
    p = F.lit(MERSENNE_PRIME).cast("long")
    u = F.pmod(user.cast("long"), p)
    return [F.pmod(F.lit(a).cast("long") * u + F.lit(c).cast("long"), p) for a, c in affine_coefficients(count, seed)]


def cyclic_hashes(position: Column, count: int, m: int) -> list[Column]:
    """``count`` legacy hash values of a dense user position ``x`` given ``m`` users."""
    x = position.cast("long")
    mm = F.lit(int(m)).cast("long")
    return [x if i == 0 else F.pmod(F.lit(i).cast("long") * x + F.lit(i).cast("long"), mm) for i in range(count)]
