"""Distribution tails used by the significance tests.

These run as Arrow-batched pandas UDFs on already aggregated rows (one row per
week or group), never on fact rows.  Spark SQL has no erfc or log-gamma.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_cdf_values(z: np.ndarray) -> np.ndarray:
    return np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) if v == v else np.nan for v in z])


@F.pandas_udf(T.DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    """Standard normal CDF, accurate in the far tails (via erfc)."""
    return pd.Series(normal_cdf_values(z.to_numpy(dtype="float64")))


@lru_cache(maxsize=None)
def _partition_series(parts: int) -> tuple[int, list[int]]:
    """(period, N) with N(q) / (1 - q^period)^(parts + 1) = 1 / ((1 - q) prod_{i=1..parts} (1 - q^i)).

    The coefficient of q^t counts the partitions of 0..t into at most ``parts`` parts.
    """
    period = math.lcm(*range(1, parts + 1))
    series = [1] + [0] * (period * (parts + 1) - 1)
    for step in (1, *range(1, parts + 1)):
        # Multiply by (1 - q^period) / (1 - q^step).
        for i in range(step, len(series)):
            series[i] += series[i - step]
        for i in range(len(series) - 1, period - 1, -1):
            series[i] -= series[i - period]
    return period, series


def rank_sum_exact_cdf(n1: int, n2: int, u: float) -> float:
    """P(U <= u) for the Mann-Whitney U of a sample of n1 against n2 without ties.

    With m the smaller and M the larger size, the orderings with U <= u number the
    coefficient of q^u in prod_{i=1..m} (1 - q^(M+i)) / ((1 - q) prod_{i=1..m} (1 - q^i)).
    The numerator has at most 2^m terms and the rest is periodic up to binomial
    factors, so the cost depends on m alone, never on the population.
    """
    m, big = min(n1, n2), max(n1, n2)
    top = math.floor(u)
    if top < 0:
        return 0.0
    if top >= m * big:
        return 1.0
    shifts = {0: 1}
    for i in range(1, m + 1):
        for shift, sign in list(shifts.items()):
            if shift + big + i <= top:
                shifts[shift + big + i] = shifts.get(shift + big + i, 0) - sign
    period, series = _partition_series(m)
    orderings = 0
    for shift, sign in shifts.items():
        left = top - shift
        orderings += sign * sum(series[j] * math.comb((left - j) // period + m, m)
                                for j in range(left % period, min(left + 1, len(series)), period))
    return orderings / math.comb(n1 + n2, m)


@F.pandas_udf(T.DoubleType())
def exact_rank_sum_p(n1: pd.Series, n2: pd.Series, u: pd.Series) -> pd.Series:
    """Exact lower-tail p-value of the Mann-Whitney U (small sample, no ties).

    Rows with a NULL input give NULL, so callers pass NULLs for groups that
    take the normal branch (a pandas UDF runs on every row, also under when()).
    """
    out = []
    for a, b, c in zip(n1, n2, u):
        if pd.isna(a) or pd.isna(b) or pd.isna(c):
            out.append(None)
        else:
            out.append(rank_sum_exact_cdf(int(a), int(b), float(c)))
    return pd.Series(out, dtype="float64")


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def hypergeom_upper_tail(N: int, K: int, n: int, k: int) -> float:
    """P(X >= k) for X hypergeometric: population N, K successes, n draws.

    Terms are summed from the lowest index upward, in blocks, each from the
    previous by the exact term ratio.  Past the mode the terms shrink at a
    shrinking ratio, so the remainder is bounded by a geometric series; summing
    stops once that bound cannot change the double result.
    """
    if k <= 0:
        return 1.0
    lo, hi = max(k, n + K - N), min(K, n)
    if lo > hi:
        return 0.0
    log_first = _log_choose(K, lo) + _log_choose(N - K, n - lo) - _log_choose(N, n)
    total = 0.0
    log_term = log_first
    i = lo
    block = 65536
    while i <= hi:
        j = np.arange(i, min(hi, i + block - 1) + 1, dtype="float64")
        ratio = np.log(K - j[:-1]) + np.log(n - j[:-1]) - np.log(j[:-1] + 1) \
            - np.log(N - K - n + j[:-1] + 1)
        logs = log_term + np.concatenate([[0.0], np.cumsum(ratio)])
        terms = np.exp(logs)
        total += float(terms.sum())
        last = int(j[-1])
        if last >= hi:
            break
        next_ratio = math.exp(math.log(K - last) + math.log(n - last) - math.log(last + 1)
                              - math.log(N - K - n + last + 1))
        log_term = float(logs[-1]) + math.log(next_ratio) if next_ratio > 0 else -math.inf
        remaining_bound = math.exp(log_term) / (1.0 - next_ratio) if next_ratio < 1 else math.inf
        if remaining_bound < total * 2.0 ** -60:
            break
        i = last + 1
    return float(min(1.0, total))


@F.pandas_udf(T.DoubleType())
def hypergeom_p(N: pd.Series, K: pd.Series, n: pd.Series, k: pd.Series) -> pd.Series:
    """Upper-tail hypergeometric p-value per row."""
    out = []
    for a, b, c, d in zip(N, K, n, k):
        if pd.isna(a) or pd.isna(b) or pd.isna(c) or pd.isna(d):
            out.append(None)
        else:
            out.append(hypergeom_upper_tail(int(a), int(b), int(c), int(d)))
    return pd.Series(out, dtype="float64")
