"""Student t, gamma and normal distributions as Spark column expressions.

Spark SQL has none of them. The two-sided t probability is the finite series of
Abramowitz & Stegun 26.7.3 (odd degrees of freedom) and 26.7.4 (even degrees of
freedom). Series are summed with a higher-order ``aggregate`` over a
``sequence``, so that everything stays a JVM expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_two_sided(t: Column, nu: Column) -> Column:
    """P(|T| >= |t|) for T ~ Student t with integer ``nu`` >= 1 degrees of freedom.

    With theta = atan(|t| / sqrt(nu)), m = nu mod 2 and
    a_0 = 1, a_k = a_{k-1} cos^2(theta) (2k - 1 + m) / (2k + m),
    S = sum of a_k for 0 <= k < floor(nu / 2):
    even nu gives 1 - S sin(theta); odd nu gives
    1 - (2 / pi) (theta + S sin(theta) cos(theta)). The result is clamped to [0, 1].
    """
    nu = nu.cast("long")
    theta = F.atan(F.abs(t) / F.sqrt(nu.cast("double")))
    c2 = F.pow(F.cos(theta), 2)
    m = (nu % 2).cast("double")
    terms = F.floor(nu / 2).cast("long")

    def step(acc: Column, k: Column) -> Column:
        kd = k.cast("double")
        a = F.when(k == 0, F.lit(1.0)).otherwise(
            acc["a"] * c2 * (F.lit(2.0) * kd - 1 + m) / (F.lit(2.0) * kd + m)
        )
        return F.struct(a.alias("a"), (acc["s"] + a).alias("s"))

    series = F.when(terms <= 0, F.lit(0.0)).otherwise(
        F.aggregate(
            F.sequence(F.lit(0).cast("long"), terms - 1),
            F.struct(F.lit(1.0).alias("a"), F.lit(0.0).alias("s")),
            step,
            lambda acc: acc["s"],
        )
    )
    even = F.lit(1.0) - series * F.sin(theta)
    odd = F.lit(1.0) - F.lit(2.0 / math.pi) * (theta + series * F.sin(theta) * F.cos(theta))
    p = F.when(nu % 2 == 0, even).otherwise(odd)
    return F.when(nu < 1, F.lit(None).cast("double")).otherwise(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def bound(value: Column, formula: Callable[[Column], Column]) -> Column:
    """``formula`` of a value that it uses many times: computed once, and written once into the plan."""
    return F.element_at(F.transform(F.array(value), formula), 1)


def _polynomial(coefficients: tuple[float, ...], x: Column) -> Column:
    """Polynomial with the lowest power first."""
    total = F.lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        total = total * x + F.lit(c)
    return total


def log_gamma(a: Column) -> Column:
    """Natural logarithm of the gamma function for ``a > 0``: Stirling's series at ``a + 8``, stepped back."""
    return bound(a, _log_gamma)


def _log_gamma(a: Column) -> Column:
    z = a + 8
    w = F.lit(1.0) / (z * z)
    series = _polynomial((1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188, -691 / 360360, 1 / 156), w) / z
    steps = a
    for k in range(1, 8):
        steps = steps * (a + k)
    return (z - 0.5) * F.ln(z) - z + F.lit(0.5 * math.log(2 * math.pi)) + series - F.ln(steps)


# Above this shape a gamma probability is taken from the normal distribution, to about 1e-6.
GAMMA_SERIES_SHAPE = 1e4


def gamma_probability(shape: Column, x: Column) -> Column:
    """P(X <= x) for X ~ Gamma(``shape``) with scale 1; 0 where ``x`` is not above 0.

    The series x^a e^-x / Gamma(a + 1) * sum of x^n / ((a + 1) ... (a + n)) has positive terms
    only, so nothing cancels. It takes about 9 sqrt(a) terms more than ``x`` exceeds ``a`` by.
    Beyond ``GAMMA_SERIES_SHAPE`` the probability is that of the normal value
    r + ln(v / r) / r, with r = sign(x - a) sqrt(2 (x - a - a ln(x / a))) and v = (x - a) / sqrt(a).
    """
    return bound(F.struct(shape.alias("shape"), x.alias("x")), lambda given: _gamma_probability(given["shape"], given["x"]))


def _gamma_probability(shape: Column, x: Column) -> Column:
    a = F.least(shape, F.lit(GAMMA_SERIES_SHAPE))
    end = a + F.sqrt(a) * 20 + 100  # what lies beyond has no weight that a double can show
    y = F.least(F.greatest(x, F.lit(0.0)), end)
    terms = (F.greatest(y - a, F.lit(0.0)) + F.sqrt(F.greatest(a, y)) * 9 + 40).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def step(state: Column, n: Column) -> Column:
        term = state["term"] * y / (a + n)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    total = F.aggregate(F.sequence(F.lit(1), terms), start, step, lambda state: state["sum"])
    series = F.exp(a * F.ln(y) - y - log_gamma(a + 1)) * total
    v = (x - shape) / F.sqrt(shape)
    r = F.signum(v) * F.sqrt(F.greatest((x - shape - shape * F.ln(x / shape)) * 2, F.lit(0.0)))
    near = F.abs(v) < 1e-3  # where v / r is too close to 1 to tell
    value = F.when(near, v - F.lit(1.0) / (F.sqrt(shape) * 3) * (v * v - 1)).otherwise(r + F.ln(v / r) / r)
    found = F.when(shape > GAMMA_SERIES_SHAPE, normal_probability(value)).otherwise(series)
    return F.when(x <= 0, F.lit(0.0)).when(x >= F.greatest(end, shape + F.sqrt(shape) * 20), F.lit(1.0)).otherwise(F.least(found, F.lit(1.0)))


def normal_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z and ``z >= 0``: a series up to 3, Laplace's continued fraction beyond."""
    return bound(z, _normal_tail)


def _normal_tail(z: Column) -> Column:
    density = F.exp(-z * z / 2) * (1 / math.sqrt(2 * math.pi))
    start = F.struct(z.alias("term"), z.alias("sum"))

    def step(state: Column, n: Column) -> Column:
        term = state["term"] * z * z / (n * 2 + 1)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    inner = F.lit(0.5) - density * F.aggregate(F.sequence(F.lit(1), F.lit(50)), start, step, lambda state: state["sum"])
    fraction = F.aggregate(F.sequence(F.lit(60), F.lit(1), F.lit(-1)), z, lambda below, n: z + n / below)
    return F.when(z < 3, inner).otherwise(density / fraction)


def normal_probability(z: Column) -> Column:
    """P(Z <= z) for a standard normal Z."""
    return bound(z, lambda z: F.when(z < 0, normal_tail(-z)).otherwise(F.lit(1.0) - normal_tail(z)))


# Coefficients of Wichura's algorithm AS 241 for the normal quantile: numerator and denominator near
# the middle, and in the tails (down to a probability of 1e-11).
_MIDDLE = ((3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
            4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3),
           (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3))
_TAILS = ((1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
           1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4),
          (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
           1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9))


def normal_quantile(p: Column, limit: float = 6.0) -> Column:
    """Standard normal value with cumulative probability ``p``, limited to [-``limit``, ``limit``], at most 6."""
    return F.greatest(F.least(bound(p, _normal_quantile), F.lit(limit)), F.lit(-limit))


def _normal_quantile(p: Column) -> Column:
    q = p - 0.5
    r = F.lit(0.180625) - q * q
    middle = q * _polynomial(_MIDDLE[0], r) / _polynomial(_MIDDLE[1], r)
    tail = F.sqrt(-F.ln(F.greatest(F.least(p, F.lit(1.0) - p), F.lit(1e-11)))) - 1.6
    outer = F.signum(q) * _polynomial(_TAILS[0], tail) / _polynomial(_TAILS[1], tail)
    return F.when(F.abs(q) <= 0.425, middle).otherwise(outer)
