"""Distribution functions for test statistics, evaluated on the JVM.

Spark ships Apache Commons Math; ``reflect`` calls its special functions on the (small) result
tables of the statistical jobs, so p-values never need Python workers. Each helper returns NULL
when its inputs are NULL or out of domain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b)."""
    return _call(_BETA, "regularizedBeta", x, a, b)


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x) = 1 - P(a, x), the upper regularized incomplete gamma function."""
    return _call(_GAMMA, "regularizedGammaQ", a, x)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom: I_{df/(df+t^2)}(df/2, 1/2)."""
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t)
    x = df / (df + t * t)
    return F.when(ok, regularized_beta(x, df / F.lit(2.0), F.lit(0.5)))


def chi2_upper_p(chi2: Column, df: Column) -> Column:
    """Upper-tail p-value of a chi-square statistic with ``df`` degrees of freedom."""
    ok = chi2.isNotNull() & df.isNotNull() & (df > 0)
    return F.when(ok, regularized_gamma_q(df / F.lit(2.0), chi2 / F.lit(2.0)))


def correlation_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of Pearson r over n pairs (t = r*sqrt((n-2)/(1-r^2))); 0 when |r| = 1."""
    df = n - F.lit(2)
    perfect = F.abs(r) >= F.lit(1.0)
    t = r * F.sqrt(df / (F.lit(1.0) - r * r))
    return F.when(r.isNull() | (df <= 0), F.lit(None).cast("double")).when(perfect, F.lit(0.0)).otherwise(
        t_two_sided_p(t, df.cast("double"))
    )
