"""Special functions that are not available in Spark SQL or NumPy."""

import numpy as np
from numpy.typing import ArrayLike


def chi_square_p_value(statistic: str, degrees_of_freedom: str) -> str:
    """Return a SQL expression for the probability that a chi-square variable exceeds ``statistic``.

    This calls Spark's bundled Commons Math library by reflection, so apply it to aggregates only.
    """
    gamma_class = "'org.apache.commons.math3.special.Gamma'"
    return f"double(java_method({gamma_class}, 'regularizedGammaQ', {degrees_of_freedom} / 2D, {statistic} / 2D))"


def digamma(counts: ArrayLike) -> np.ndarray:
    """Compute the digamma function for values >= 1, using eight recurrence steps and the asymptotic series."""
    x = np.asarray(counts, dtype=float) + 8
    series = (
        np.log(x) - 1 / (2 * x) - 1 / (12 * x**2) + 1 / (120 * x**4) - 1 / (252 * x**6)
    )
    return series - sum(1 / (x - step) for step in range(1, 9))
