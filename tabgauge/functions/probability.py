"""Tail probabilities of test statistics, which Spark SQL does not provide."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, log, sequence, signum, sqrt, when

NEGLIGIBLE_THRESHOLD = 1e-9

# Coefficients of the error function approximation in Abramowitz and Stegun, formula 7.1.26.
ERF_SCALE = 0.3275911
ERF_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

# Coefficients of Stirling's series, for the powers -1, -3, -5 and -7.
STIRLING_COEFFICIENTS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680)
STIRLING_SHIFT = 8


def zero_if_negligible(
    value: Column, threshold: float = NEGLIGIBLE_THRESHOLD
) -> Column:
    """Replace values whose magnitude is below ``threshold`` with zero."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def erf(x: Column) -> Column:
    """Approximate the error function to within 2e-7. Cheap enough to evaluate on every row."""
    t = 1 / (1 + ERF_SCALE * F.abs(x))
    return signum(x) * (1 - t * _evaluate_polynomial(ERF_COEFFICIENTS, t) * exp(-x * x))


def kolmogorov_tail(t: Column) -> Column:
    """Return the p-value of a scaled Kolmogorov-Smirnov statistic ``t``, assuming no drift."""
    series = aggregate(
        sequence(lit(1), lit(100)),
        lit(0.0),
        lambda acc, k: acc + F.pow(-1.0, k - 1) * exp(-2 * k * k * t * t),
    )
    # The series converges too slowly near zero, where the result is 1 to twelve digits.
    return when(t < 0.2, 1.0).otherwise(2 * series)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper tail probability of the chi-square distribution, or 1 when ``dof`` is 0.

    Evaluates the regularised incomplete gamma function using its power series below the mean and
    its continued fraction above it, which preserves precision for very small probabilities.
    """
    a, x = dof / 2, statistic / 2
    indices = sequence((100 + 10 * sqrt(a)).cast("int"), lit(1), lit(-1))
    series = aggregate(indices, lit(1.0), lambda acc, i: 1 + acc * x / (a + i))
    continued_fraction = aggregate(
        indices, lit(0.0), lambda acc, i: i * (a - i) / (x - a + 2 * i + 1 + acc)
    )
    prefactor = exp(a * log(x) - x - _log_gamma(a))
    return (
        when((dof == 0) | (statistic <= 0), 1.0)
        .when(x < a + 1, 1 - prefactor * series / a)
        .when(x >= a + 1, prefactor / (x - a + 1 + continued_fraction))
    )


def normal_two_sided_tail(z: Column) -> Column:
    """Return the two-sided tail probability of the standard normal distribution."""
    return chi_square_tail(z * z, lit(1))


def _log_gamma(a: Column) -> Column:
    shifted = a + STIRLING_SHIFT
    stirling = (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(math.tau) / 2
        + _evaluate_polynomial(STIRLING_COEFFICIENTS, F.pow(shifted, -2)) / shifted
    )
    offsets = sequence(lit(0), lit(STIRLING_SHIFT - 1))
    return aggregate(offsets, stirling, lambda acc, offset: acc - log(a + offset))


def _evaluate_polynomial(coefficients: tuple[float, ...], x: Column) -> Column:
    value = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        value = value * x + coefficient
    return value
