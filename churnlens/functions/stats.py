"""P-values and small closed forms evaluated on the driver.

Spark computes one statistic per column (a handful of numbers); turning those
into p-values needs special functions that Spark SQL lacks, so they are
evaluated here with ``math`` and NumPy on the collected statistics only.
"""

from __future__ import annotations

import math

import numpy as np

EXACT_KS_SMALLER = 10_000  # values of the smaller sample up to which paths are counted
EXACT_KS_LARGER = 1_000_000  # a larger sample counts as this many; the p-value moves by less than 0.001


def normal_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def two_proportion_z_pvalue(p1: float, n1: int, p2: float, n2: int) -> float:
    """Two-sided p-value of the pooled two-proportion z-test."""
    pooled = (p1 * n1 + p2 * n2) / (n1 + n2)
    var = pooled * (1.0 - pooled) * (1.0 / n1 + 1.0 / n2)
    if var <= 0.0:
        return 1.0 if p1 == p2 else 0.0
    z = (p1 - p2) / math.sqrt(var)
    return 2.0 * normal_sf(abs(z))


def _gammq(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        # series for P(a, x)
        ap, total, delta = a, 1.0 / a, 1.0 / a
        for _ in range(10_000):
            ap += 1.0
            delta *= x / ap
            total += delta
            if abs(delta) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    # continued fraction for Q(a, x) (modified Lentz)
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi_square_pvalue(observed: list[float], expected: list[float]) -> float:
    """Pearson chi-square goodness-of-fit p-value with k - 1 degrees of freedom."""
    stat = 0.0
    for o, e in zip(observed, expected):
        if e == 0.0:
            if o != 0.0:
                return 0.0
            continue
        stat += (o - e) ** 2 / e
    return chi_square_tail(stat, len(observed) - 1)


def chi_square_tail(stat: float, dof: int) -> float:
    """Chance of a chi-square value of ``stat`` or more with ``dof`` degrees of freedom."""
    if dof <= 0:
        return 1.0
    return 0.0 if math.isinf(stat) else _gammq(dof / 2.0, stat / 2.0)


def _ks_exact_pvalue(d: float, n1: int, n2: int) -> float:
    """Exact two-sided two-sample KS p-value by counting lattice paths.

    A path from (0, 0) to (n1, n2) stays inside when |x/n1 - y/n2| < d at every
    step; the p-value is the share of paths that leave. Only the band inside is
    held; its columns are rescaled as they grow, and the scale is tracked in logs.
    """
    m, n = min(n1, n2), max(n1, n2)
    reach = d * m * n - 0.5 * math.gcd(m, n)  # inside: |n*x - m*y| <= reach; both sides are multiples of the divisor
    if reach < 0:
        return 1.0
    low, band, log_scale = 0, np.ones(1), 0.0
    for x in range(m + 1):
        first = max(0, math.ceil((n * x - reach) / m))
        last = min(n, math.floor((n * x + reach) / m))
        column = np.zeros(last - first + 1)
        kept = band[first - low:][:len(column)]
        column[:len(kept)] = kept
        band, low = np.cumsum(column), first
        if band[-1] == 0.0:
            return 1.0
        log_scale += math.log(band[-1])
        band /= band[-1]
    log_inside = log_scale - (math.lgamma(m + n + 1) - math.lgamma(m + 1) - math.lgamma(n + 1))
    return min(1.0, max(0.0, 1.0 - math.exp(min(0.0, log_inside))))


def kolmogorov_sf(lam: float) -> float:
    """Survival function of the limiting Kolmogorov distribution."""
    if lam <= 0.0:
        return 1.0
    total = 0.0
    for k in range(1, 200):
        term = 2.0 * (-1) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam)
        total += term
        if abs(term) < 1e-16:
            break
    return min(1.0, max(0.0, total))


def ks_2samp_pvalue(d: float, n1: int, n2: int) -> float:
    """Two-sided two-sample KS p-value.

    Exact if the smaller sample has up to 10,000 values; beyond that the
    asymptotic distribution with Stephens' small-sample correction, as also for
    distances so large that both are below 1e-7.
    """
    if n1 == 0 or n2 == 0:
        return 1.0
    s = math.sqrt(n1 * n2 / (n1 + n2))
    if min(n1, n2) <= EXACT_KS_SMALLER and s * d <= 3:
        return _ks_exact_pvalue(d, min(n1, n2), min(max(n1, n2), EXACT_KS_LARGER))
    return kolmogorov_sf((s + 0.12 + 0.11 / s) * d)


def js_distance(p: list[float], q: list[float]) -> float:
    """Jensen-Shannon distance (base 2) between two count or share vectors."""
    pa = np.asarray(p, dtype=float)
    qa = np.asarray(q, dtype=float)
    if pa.sum() == 0 or qa.sum() == 0:
        return 0.0
    pa, qa = pa / pa.sum(), qa / qa.sum()
    m = (pa + qa) / 2.0

    def kl(a):
        mask = a > 0
        return float(np.sum(a[mask] * np.log2(a[mask] / m[mask])))

    return math.sqrt(max(0.0, (kl(pa) + kl(qa)) / 2.0))
