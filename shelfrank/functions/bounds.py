"""Bounds on product scores over a bounding box in customer feature space."""

from itertools import product

import numpy as np
import pyarrow as pa

from shelfrank.functions import solver
from shelfrank.functions.ordering import SCORE_SCALE

# Negative eigenvalues within this distance of zero are treated as rounding error.
_FLOAT_TOLERANCE = 1e-14

# Minimum score gap for pruning; exceeds both floating-point error and score rounding.
_PRUNING_MARGIN = 1e-6


class ScoreBounds:
    """Concave lower and convex upper bounds on each product's score, built from ``score_weights``.

    A convex function minus a concave one attains its maximum at a corner. So if a product's upper
    bound is below other products' lower bounds at every corner, it scores lower throughout the box.
    """

    def __init__(self, weights: pa.Table, alpha: float, customer_size: int):
        linear_cols, quadratic_cols = solver.weight_names(customer_size)
        quad_form = np.zeros((len(weights), len(linear_cols), len(linear_cols)))
        for (i, j), name in quadratic_cols.items():
            quad_form[:, i, j] = weights[name].to_numpy()
        quad_form = np.nan_to_num(quad_form + quad_form.mT) / 2
        eigenvalues, eigenvectors = np.linalg.eigh(quad_form)
        self._alpha, self._variance = alpha, quad_form
        self._means = np.column_stack(
            [weights[name].to_numpy() for name in linear_cols]
        )
        # The variance is z^T (P - N) z with both P and N positive semidefinite.
        self._n = eigenvectors * np.maximum(-eigenvalues, 0)[:, None] @ eigenvectors.mT
        self._p = quad_form + self._n
        self._sound = eigenvalues[:, :1] > -_FLOAT_TOLERANCE

    def exact(self, customer_terms: np.ndarray) -> np.ndarray:
        """Compute exact scores, with one row per customer and one column per product."""
        z = np.column_stack([customer_terms, np.ones(len(customer_terms))])
        variance = _bilinear_form(self._variance, z, z).T
        return z @ self._means.T + self._alpha * np.sqrt(np.maximum(variance, 0))

    def at_corners(
        self, low: list[float], high: list[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute lower and upper bounds, with one row per product and one column per corner.

        When N is zero, as in any valid model, the uncertainty is a norm, so it is convex and lies
        above its tangent at the centre. Otherwise it is bounded by two constants, obtained by
        replacing P or N with its tangent. All bounds converge to the score as the box shrinks.
        """
        z = np.array(list(product(*zip(low, high, strict=True), [1.0])))
        centre = z.mean(axis=0, keepdims=True)
        p_corner = _bilinear_form(self._p, z, z)
        p_centre = _bilinear_form(self._p, centre, centre)
        p_slope = _bilinear_form(self._p, centre, z)
        min_var = (2 * p_slope - p_centre - _bilinear_form(self._n, z, z)).min(
            axis=1, keepdims=True
        )
        max_var = (p_corner - _bilinear_form(self._n, centre, 2 * z - centre)).max(
            axis=1, keepdims=True
        )
        lower = np.where(
            self._sound,
            p_slope / _safe_sqrt(p_centre + _FLOAT_TOLERANCE),
            _safe_sqrt(min_var),
        )
        upper = _safe_sqrt(np.where(self._sound, p_corner, max_var))
        expected = self._means @ z.T
        return expected + self._alpha * lower, expected + self._alpha * upper


def candidate_mask(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top-k candidate products, given their bounds from ``at_corners``.

    Pivots are the products with the highest mean or minimum lower bound and are always kept. Any
    other product is pruned if ``k`` pivots dominate it at every corner by the pruning margin.
    """
    criteria = (lower.mean(axis=1), lower.min(axis=1))
    pivots = np.unique([np.argsort(-criterion)[: 2 * k] for criterion in criteria])
    upper_by_corner = np.ascontiguousarray(upper.T)
    dominator_counts = np.zeros(len(upper), dtype=int)
    for threshold in lower[pivots] - _PRUNING_MARGIN:
        dominator_counts += (upper_by_corner <= threshold[:, None]).all(axis=0)
    dominator_counts[pivots] = 0
    return dominator_counts < k


def top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest rounded scores per row, breaking ties by lowest index."""
    quantized = np.rint(scores * float(SCORE_SCALE))
    kth_score = np.partition(quantized, -k, axis=1)[:, -k, None]
    above = quantized > kth_score
    tied = quantized == kth_score
    return above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))


def _bilinear_form(
    matrices: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute left^T M right for every matrix M and every pair of corresponding rows."""
    return np.tensordot(
        matrices, left[:, :, None] * right[:, None, :], axes=([1, 2], [1, 2])
    )


def _safe_sqrt(variance: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(variance, np.finfo(float).tiny))
