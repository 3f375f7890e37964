"""Tail probabilities of the t, F and chi-square distributions as Spark columns.

They call the regularized incomplete beta and gamma functions of Apache
Commons Math, which ships with Spark, through the built-in ``reflect``
function, so p-values are computed on the executors next to the statistic.
``reflect`` cannot take nulls, so invalid inputs are replaced by a harmless
value and the result is nulled afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); null when an argument is null or out of range."""
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (x >= 0) & (x <= 1) & (a > 0) & (b > 0)

    def safe(c: Column, default: float) -> Column:
        return F.when(ok, c).otherwise(F.lit(default))

    return F.when(ok, _call(_BETA, "regularizedBeta", safe(x, 0.5), safe(a, 1.0), safe(b, 1.0)))


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x), the regularized upper incomplete gamma; null when invalid."""
    ok = a.isNotNull() & x.isNotNull() & (a > 0) & (x >= 0)
    return F.when(
        ok,
        _call(_GAMMA, "regularizedGammaQ", F.when(ok, a).otherwise(F.lit(1.0)), F.when(ok, x).otherwise(F.lit(0.0))),
    )


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return regularized_beta(x, df / 2, F.lit(0.5))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    x = d2 / (d2 + d1 * f)
    return regularized_beta(x, d2 / 2, d1 / 2)


def chi2_upper_p(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for the chi-square distribution with ``dof`` degrees of freedom."""
    return regularized_gamma_q(dof / 2, stat / 2)
