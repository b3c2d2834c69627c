"""Exact similarity thresholds as integer comparisons.

Most qualifying pairs sit exactly on the threshold (k/(n1+n2-k) = 1/2 is common for small
rater sets), so scores are never compared as floating point.  A threshold t is turned into
a fraction x/y and the test is done on whole numbers of up to 38 digits:

* Jaccard  k/(n1+n2-k) >= x/y   <=>  y*k >= x*(n1+n2-k)
* cosine   k/sqrt(n1*n2) >= x/y <=>  y^2*k^2 >= x^2*n1*n2
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = ("jaccard", "cosine")

# Keeps y^2 * k^2 within 38 digits for up to ten billion shared raters.
MAX_DENOMINATOR = 10**9


def as_fraction(threshold) -> Fraction:
    """Exact fraction for a threshold given as float, string or Fraction; never rounded."""
    frac = threshold if isinstance(threshold, Fraction) else Fraction(str(threshold))
    if not 0 < frac <= 1:
        raise ValueError(f"similarity threshold must lie in (0, 1], got {threshold}")
    if frac.denominator > MAX_DENOMINATOR:
        raise ValueError(f"give the threshold {threshold} with nine decimals at most, or as a Fraction")
    return frac


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _whole(x) -> Column:
    """A count or a constant as a whole number of up to 38 digits."""
    return (F.lit(str(x)) if isinstance(x, int) else _c(x)).cast("decimal(38,0)")


def at_least(measure: str, k, n1, n2, threshold) -> Column:
    """True when the pair (k shared, sizes n1, n2) reaches ``threshold`` on ``measure``."""
    frac = as_fraction(threshold)
    x, y = frac.numerator, frac.denominator
    k, n1, n2 = _whole(k), _whole(n1), _whole(n2)
    if measure == "jaccard":
        test = _whole(y) * k >= _whole(x) * (n1 + n2 - k).cast("decimal(38,0)")
    elif measure == "cosine":
        test = _whole(y * y) * (k * k) >= _whole(x * x) * (n1 * n2)
    else:
        raise ValueError(f"unknown measure {measure!r}")
    return (k > 0) & test


def score(measure: str, k, n1, n2) -> Column:
    """The similarity value itself (null when its denominator is 0)."""
    k, n1, n2 = _c(k).cast("double"), _c(n1).cast("double"), _c(n2).cast("double")
    if measure == "jaccard":
        return F.try_divide(k, n1 + n2 - k)
    if measure == "cosine":
        return F.try_divide(k, F.sqrt(n1 * n2))
    raise ValueError(f"unknown measure {measure!r}")


def single_precision_cosine(k, n1, n2) -> Column:
    """The cosine as 32-bit arithmetic gives it: k / sqrt(n1) / sqrt(n2), rounded at each step.

    Two identical sets of 3 score 1.0000001.  A quotient of two floats taken in double
    precision and then rounded equals the 32-bit quotient.
    """
    root = lambda n: F.sqrt(_c(n).cast("double")).cast("float")
    return ((_c(k).cast("float") / root(n1)).cast("float") / root(n2)).cast("float")


def size_ratio_floor(measure: str, threshold) -> Fraction:
    """Smallest possible min(n1,n2)/max(n1,n2) of a qualifying pair.

    Jaccard >= t needs n_small >= t*n_large; cosine >= t needs n_small >= t^2*n_large.
    """
    frac = as_fraction(threshold)
    return frac if measure == "jaccard" else frac * frac


def sizes_compatible(measure: str, n1, n2, threshold) -> Column:
    """Length filter: pairs failing it can never reach the threshold."""
    r = size_ratio_floor(measure, threshold)
    n1, n2 = _whole(n1), _whole(n2)
    return _whole(r.denominator) * F.least(n1, n2) >= _whole(r.numerator) * F.greatest(n1, n2)


def min_overlap(measure: str, n, threshold) -> Column:
    """Fewest shared raters any qualifying partner of a set of size n must have.

    Jaccard: ceil(t*n); cosine: ceil(t^2*n).  Used for prefix filtering, where one too few is
    safe and one too many is not, so the product is rounded down by a hair first.
    """
    r = size_ratio_floor(measure, threshold)
    return F.ceil(_c(n).cast("double") * float(r) * (1 - 1e-12)).cast("long")
