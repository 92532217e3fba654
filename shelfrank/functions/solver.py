"""Matrix inversion, the only step with no built-in Spark SQL function.

Inversion runs once per product, vectorised over Arrow batches. All computation per
customer-product pair stays in generated JVM code.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rounding error can make a singular matrix appear invertible, with a huge inverse. After scaling
# rows and columns to about 1, treat a matrix as singular if its inverse has an entry above this.
MAX_CONDITION_NUMBER = 1e14


def arrow_to_numpy(column: pa.Array, *shape: int) -> np.ndarray:
    """Convert an Arrow column of equally shaped, null-free arrays to one NumPy array."""
    values = column
    for _ in shape:
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def numpy_to_arrow(batch: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column; the inverse of ``arrow_to_numpy``."""
    column = pa.array(batch.ravel())
    for width in reversed(batch.shape[1:]):
        offsets = np.arange(0, len(column) + 1, width, dtype=np.int32)
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def invert(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverses of general matrices (zeros if singular) and a mask of singular ones."""
    with np.errstate(all="ignore"):
        row_scale = _equilibration_factors(matrices, axis=2)
        column_scale = _equilibration_factors(matrices * row_scale, axis=1)
        equilibrated = matrices * row_scale * column_scale
        singular = ~np.isfinite(np.linalg.slogdet(equilibrated).logabsdet)
        equilibrated[singular] = np.eye(matrices.shape[1])
        inverses = np.linalg.inv(equilibrated)
        singular |= ~(np.abs(inverses).max(axis=(1, 2)) < MAX_CONDITION_NUMBER)
        inverses *= column_scale.mT * row_scale.mT
    inverses[singular] = 0.0
    return inverses, singular


def _equilibration_factors(matrices: np.ndarray, axis: int) -> np.ndarray:
    """Return powers of two that scale each row or column to about 1 without rounding error."""
    _, exponent = np.frexp(np.abs(matrices).max(axis=axis, keepdims=True))
    return np.ldexp(1.0, -exponent)


def expected_rewards(models: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Compute x^T A^-1 b, or 0 if A is singular, for models [A | b] and contexts x.

    Inputs are batched along the last axis. Gaussian elimination of A from [[A, b], [x^T, 0]] leaves
    the negated result in the bottom-right entry without forming an inverse. The pivots of a trained
    model are at least 1; models with unreliable pivots fall back to ``invert``.
    """
    size = len(contexts)
    augmented = np.zeros((size + 1, *models.shape[1:]))
    augmented[:size], augmented[size, :size] = models, contexts
    with np.errstate(all="ignore"):
        for k in range(size):
            for row in augmented[k + 1 :]:
                row[k + 1 :] -= row[k] / augmented[k, k] * augmented[k, k + 1 :]
    rewards = -augmented[size, size]
    pivot_thresholds = 0.5 + 1e-9 * np.abs(models.diagonal())
    needs_fallback = ~(augmented[:size].diagonal() > pivot_thresholds).all(axis=1)
    fallback_models = np.moveaxis(models[:, :, needs_fallback], 2, 0)
    theta = np.matvec(
        invert(fallback_models[:, :, :size])[0], fallback_models[:, :, size]
    )
    rewards[needs_fallback] = np.vecdot(theta, contexts[:, needs_fallback].T)
    return rewards


def _to_struct_array(**fields: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [numpy_to_arrow(v) for v in fields.values()], list(fields)
    )


def solve(a: Column | str, b: Column | str, size: int) -> Column:
    """Return a struct of ``inverse`` (A^-1), ``theta`` (A^-1 b) and ``singular``.

    ``inverse`` and ``theta`` are zeros if A is singular.
    """

    @F.arrow_udf("inverse array<array<double>>, theta array<double>, singular boolean")
    def solve_models(matrices: pa.Array, vectors: pa.Array) -> pa.Array:
        inverse, singular = invert(arrow_to_numpy(matrices, size, size))
        theta = np.matvec(inverse, arrow_to_numpy(vectors, size))
        return _to_struct_array(inverse=inverse, theta=theta, singular=singular)

    return solve_models(a, b)


def diagnose(a: Column | str, size: int) -> Column:
    """Return a struct of diagnostics for the matrix A.

    Reports whether A is singular, symmetric and positive definite, along with its determinant and
    the trace of its inverse.
    """

    @F.arrow_udf(
        "singular boolean, symmetric boolean, definite boolean,"
        " determinant double, inverse_trace double"
    )
    def diagnose_models(matrices: pa.Array) -> pa.Array:
        batch = arrow_to_numpy(matrices, size, size)
        inverse, singular = invert(batch)
        return _to_struct_array(
            singular=singular,
            symmetric=(batch == batch.mT).all(axis=(1, 2)),
            definite=np.linalg.eigvalsh(np.nan_to_num(batch))[:, 0] > 0,
            determinant=np.linalg.det(batch),
            inverse_trace=np.linalg.trace(inverse),
        )

    return diagnose_models(a)


def weight_names(customer_size: int) -> tuple[list[str], dict[tuple[int, int], str]]:
    """Return the ``score_weights`` field names: linear, and quadratic keyed by index pair."""
    indexes = range(customer_size + 1)
    pairs = combinations_with_replacement(indexes, 2)
    return [f"mean_{i}" for i in indexes], {(i, j): f"spread_{i}_{j}" for i, j in pairs}


def score_weights(
    a: Column | str,
    b: Column | str,
    product_terms: Column,
    size: int,
    customer_size: int,
) -> Column:
    """Compute the coefficients of a product's score as two polynomials in z = (customer terms, 1).

    The product terms are the same for every customer, so x = Lz for a fixed L. This gives
    x^T A^-1 b = sum(mean_i * z_i) and x^T A^-1 x = sum(spread_i_j * z_i * z_j) over i <= j.
    """
    linear_cols, quadratic_cols = weight_names(customer_size)

    @F.arrow_udf(
        ", ".join(f"{name} double" for name in [*linear_cols, *quadratic_cols.values()])
    )
    def compute_weights(
        matrices: pa.Array, vectors: pa.Array, terms: pa.Array
    ) -> pa.Array:
        inverse, _ = invert(arrow_to_numpy(matrices, size, size))
        context_maps = build_context_maps(
            arrow_to_numpy(terms, size - customer_size), customer_size
        )
        linear_weights = np.matvec(
            context_maps.mT, np.matvec(inverse, arrow_to_numpy(vectors, size))
        )
        quad_form = context_maps.mT @ inverse @ context_maps
        quad_form = np.triu(quad_form) + np.triu(quad_form.mT, 1)
        return _to_struct_array(
            **{name: linear_weights[:, i] for i, name in enumerate(linear_cols)},
            **{name: quad_form[:, i, j] for (i, j), name in quadratic_cols.items()},
        )

    return compute_weights(a, b, product_terms)


def build_context_maps(product_terms: np.ndarray, customer_size: int) -> np.ndarray:
    """Build each product's matrix L, which maps z = (customer terms, 1) to the context x."""
    product_count, product_size = product_terms.shape
    context_maps = np.zeros(
        (product_count, customer_size + product_size, customer_size + 1)
    )
    context_maps[:, :customer_size, :customer_size] = np.eye(customer_size)
    context_maps[:, customer_size:, customer_size] = product_terms
    return context_maps
