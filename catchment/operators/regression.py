"""Least squares with several terms.

Spark reduces all rows to means and centred cross-products in one pass, a few numbers per outcome whatever the number
of rows. What is left is a system of as many equations as there are terms, solved here.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Smallest eigenvalue of the terms' correlations at which they still count as independent.
_INDEPENDENT = 1e-10

FIT_SCHEMA = "outcome string, term string, n bigint, coefficient double, std_error double, r_squared double"


def _solve(n: int, means: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray, float | None] | None:
    """Coefficients and standard errors (intercept first) and r squared from the means and centred cross-products of
    the terms and, last, the outcome; None if the terms are dependent."""
    spread = np.sqrt(np.diag(products))
    if n < len(means) + 1 or not spread[:-1].all():
        return None
    inner = products[:-1, :-1] / np.outer(spread[:-1], spread[:-1])
    if np.linalg.eigvalsh(inner)[0] < _INDEPENDENT:
        return None
    inverse = np.linalg.inv(inner) / np.outer(spread[:-1], spread[:-1])
    slopes = inverse @ products[:-1, -1]
    explained, total = slopes @ products[:-1, -1], products[-1, -1]
    variance = max(total - explained, 0.0) / (n - len(means))
    centre = means[:-1]
    errors = np.sqrt(variance * np.concatenate([[1 / n + centre @ inverse @ centre], np.diag(inverse)]))
    return np.concatenate([[means[-1] - slopes @ centre], slopes]), errors, explained / total if total else None


def linear_models(points: DataFrame, outcomes: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """Fit ``outcome = intercept + sum(coefficient * term)`` for each outcome, unweighted, over rows without a null.

    Returns one row per outcome and term, ``intercept`` included: ``n`` rows, ``coefficient``, its usual ``std_error`` and
    the fit's ``r_squared``. All three are null when the terms are linearly dependent, a constant one included, or no
    row more than coefficients is left; ``r_squared`` also when the outcome is constant.
    """
    aggregates = []
    for outcome in outcomes:
        columns = [*terms, outcome]
        complete = F.lit(True)
        for c in columns:
            complete = complete & F.col(c).isNotNull()
        values = [F.when(complete, F.col(c).cast("double")) for c in columns]
        aggregates.append(F.struct(
            F.count_if(complete).alias("n"), F.array(*map(F.avg, values)).alias("means"),
            F.array(*[F.max(v) > F.min(v) for v in values]).alias("varies"),
            F.array(*[F.covar_pop(a, b) for a in values for b in values]).alias("covariances")).alias(outcome))
    rows = []
    for outcome, found in points.agg(*aggregates).first().asDict().items():
        solved = None
        if found.n:
            varies = np.array(found.varies)
            products = found.n * np.array(found.covariances).reshape(len(varies), -1) * np.outer(varies, varies)
            solved = _solve(found.n, np.array(found.means), products)
        for i, term in enumerate(["intercept", *terms]):
            rows.append((outcome, term, found.n, float(solved[0][i]), float(solved[1][i]), None if solved[2] is None else float(solved[2]))
                        if solved else (outcome, term, found.n, None, None, None))
    return points.sparkSession.createDataFrame(rows, FIT_SCHEMA)
