"""Spatial statistics formulas. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum z-score for a hot cell: two-sided significance at 5%.
HOT_Z = 1.96


def gi_star_z(
    num_cells: str, mean: str = "mean", sd: str = "sd", squared_weights: str = "w"
) -> Column:
    """Compute the Getis-Ord Gi* score of a neighbourhood with sum ``s`` and total weight ``w``.

    See Ord and Getis, Geographical Analysis 27(4), 1995. ``num_cells``, ``mean`` and ``sd`` describe
    the whole population. The score is null where the denominator is 0: when all cells are equal,
    or when the neighbourhood is the whole population.
    """
    variance_factor = f"try_divide(bigint({num_cells}) * {squared_weights} - bigint(w) * w, {num_cells} - 1)"
    return F.expr(f"try_divide(double(s) - {mean} * w, {sd} * sqrt({variance_factor}))")


def normal_upper_tail(z: str) -> Column:
    """Compute the probability that a standard normal value exceeds ``z``, to double precision.

    Spark SQL has no error function, so this calls the one in Commons Math, which Spark ships.
    """
    erfc = (
        f"java_method('org.apache.commons.math3.special.Erf', 'erfc', ({z}) / sqrt(2D))"
    )
    return F.expr(f"IF(({z}) IS NULL, NULL, double({erfc}) / 2)")


def mann_kendall_s(series: str) -> Column:
    """Compute an array's Mann-Kendall S statistic: increasing pairs minus decreasing pairs."""
    sign_sum = f"aggregate(slice({series}, 1, i), 0, (s, earlier) -> s + int(sign(later - earlier)))"
    return F.expr(
        f"aggregate(transform({series}, (later, i) -> {sign_sum}), 0, (s, m) -> s + m)"
    )


def poisson_llr(observed: str, expected: str, total: str) -> Column:
    """Compute Kulldorff's log likelihood ratio for a scan window with more events than expected."""
    return F.expr(
        f"{observed} * ln({observed} / {expected})"
        f" + ({total} - {observed}) * ln(({total} - {observed}) / ({total} - {expected}))"
    )
