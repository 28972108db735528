"""Guarded statistical aggregates.

Spark's ``corr`` raises in ANSI mode when a side is constant; these forms return NULL instead and
keep partial (map-side) aggregation, because they are built from the ``regr_*`` aggregates.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Arrow UDFs on executors; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clamp_unit(c: Column) -> Column:
    """Clamp a correlation into [-1, 1] against floating rounding; NULL stays NULL (``least`` and
    ``greatest`` alone would skip it)."""
    return F.when(c.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), c)))


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over rows where both sides are non-null; NULL when either is constant
    or fewer than two rows remain."""
    y, x = y.cast("double"), x.cast("double")
    sxy = F.regr_sxy(y, x)
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return clamp_unit(F.try_divide(sxy, F.when(denom > 0, denom)))


def ols_slope(y: Column, x: Column) -> Column:
    """Least-squares slope of y on x; NULL when x is constant or fewer than two rows."""
    y, x = y.cast("double"), x.cast("double")
    sxx = F.regr_sxx(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0), F.regr_sxy(y, x) / sxx)


def ols_intercept(y: Column, x: Column) -> Column:
    """Least-squares intercept matching :func:`ols_slope`."""
    y, x = y.cast("double"), x.cast("double")
    return F.regr_avgy(y, x) - ols_slope(y, x) * F.regr_avgx(y, x)


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray, iters: int = 300) -> np.ndarray:
    """Continued fraction of the regularized incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def _lgamma(v: np.ndarray) -> np.ndarray:
    from math import lgamma
    return np.array([lgamma(float(z)) for z in np.atleast_1d(v)])


def betainc_reg(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularized incomplete beta I_x(a, b) for arrays, x in [0, 1]."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    out = np.full(x.shape, np.nan)
    ok = (x >= 0) & (x <= 1) & (a > 0) & (b > 0)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        lbt = _lgamma(am + bm) - _lgamma(am) - _lgamma(bm) + am * np.log(xm) + bm * np.log1p(-xm)
        bt = np.exp(lbt)
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty(xm.shape)
        if direct.any():
            res[direct] = bt[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
        if (~direct).any():
            nd = ~direct
            res[nd] = 1.0 - bt[nd] * _betacf(bm[nd], am[nd], 1.0 - xm[nd]) / bm[nd]
        out[mid] = res
    return out


def student_t_two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided p-value of Student's t: ``I_{df/(df+t^2)}(df/2, 1/2)``; NaN where undefined."""
    t, df = np.asarray(t, dtype=float), np.asarray(df, dtype=float)
    with np.errstate(invalid="ignore", divide="ignore"):
        x = df / (df + t * t)
    return betainc_reg(df / 2.0, np.full(df.shape, 0.5), x)


@F.pandas_udf(T.DoubleType())
def t_test_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """Arrow-batched two-sided p-value of Student's t; NULL where t or df is missing."""
    tv = t.astype("float64").to_numpy()
    dv = df.astype("float64").to_numpy()
    bad = np.isnan(tv) | np.isnan(dv) | (dv < 1)
    p = np.full(tv.shape, np.nan)
    if (~bad).any():
        p[~bad] = student_t_two_sided_p(tv[~bad], dv[~bad])
    return pd.Series(p)
