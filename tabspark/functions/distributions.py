"""Distribution functions evaluated in the JVM.

Spark ships Apache Commons Math; ``try_reflect`` calls its static special
functions, so p-values never leave the executors.  ``try_reflect`` counts as
non-deterministic, so these columns belong in a projection after aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def chi2_upper(x: Column, dof: Column) -> Column:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom."""
    return F.when(x.isNotNull() & (dof > 0), _call(_GAMMA, "regularizedGammaQ", dof / 2.0, F.greatest(x, F.lit(0.0)) / 2.0))


def f_upper(f: Column, d1: Column, d2: Column) -> Column:
    """P(X >= f) for an F variable with ``d1`` and ``d2`` degrees of freedom."""
    return F.when(f.isNotNull() & (d1 > 0) & (d2 > 0),
                  _call(_BETA, "regularizedBeta", d2 / (d2 + d1 * F.greatest(f, F.lit(0.0))), d2 / 2.0, d1 / 2.0))


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function."""
    return 0.5 * _call(_ERF, "erfc", -z / math.sqrt(2.0))


def normal_quantile(p: Column) -> Column:
    """Inverse of the standard normal distribution function, for 0 < p < 1."""
    lower = -math.sqrt(2.0) * _call(_ERF, "erfcInv", 2.0 * p)
    upper = math.sqrt(2.0) * _call(_ERF, "erfcInv", 2.0 * (1.0 - p))
    return F.when(p <= 0.5, lower).otherwise(upper)


def normal_upper(z: Column) -> Column:
    """P(Z >= z) for a standard normal variable, accurate in the far tail."""
    return 0.5 * _call(_ERF, "erfc", z / math.sqrt(2.0))
