"""Test the executor-side NumPy helpers against exact or brute-force computations."""

import subprocess
import sys
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark import cloudpickle

from shelfrank.functions import solver
from shelfrank.functions.bounds import ScoreBounds
from shelfrank.functions.inversions import count_inversions
from tests.support.plain_shop import ReferenceShop, is_complete

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)


def is_singular(matrix):
    """Check for singularity using Gaussian elimination with exact fractions."""
    rows = [[Fraction(value) for value in row] for row in matrix]
    while rows:
        pivot = next((row for row in rows if row[0]), None)
        if pivot is None:
            return True
        rows.remove(pivot)
        rows = [
            [
                value - row[0] / pivot[0] * p
                for value, p in zip(row, pivot, strict=True)
            ][1:]
            for row in rows
        ]
    return False


@hypothesis_settings
@given(arrays(np.int64, (6, 6), elements=st.integers(-2, 2), fill=st.nothing()))
def test_invert_returns_inverse_or_flags_singular_matrix(matrix):
    (inverse,), (singular,) = solver.invert(matrix[None] / 10)
    assert singular == is_singular(matrix.tolist())
    np.testing.assert_allclose(
        matrix / 10 @ inverse, np.eye(6) * (not singular), atol=1e-9
    )


@hypothesis_settings
@given(rng_strategy, st.integers(1, 9))
def test_detects_linearly_dependent_row_despite_rounding(rng, digits):
    unscaled = rng.integers(-(10**digits), 10**digits, (50, 6, 6))
    unscaled[:, 3] = unscaled[:, 0] - 2 * unscaled[:, 1] + unscaled[:, 5]
    assert solver.invert(unscaled / 1e6)[1].all()


def test_badly_scaled_matrix_is_not_singular():
    diagonal = np.array([9999.999999, 0.000001, 1, 1, 0.000001, 9999.999999])
    (inverse,), (singular,) = solver.invert(np.diag(diagonal)[None])
    assert not singular
    np.testing.assert_allclose(inverse, np.diag(1 / diagonal))


def test_singularity_of_stored_models_matches_exact_arithmetic(sample_dir, odd_dir):
    rows = [
        *ReferenceShop(sample_dir).products.values(),
        *ReferenceShop(odd_dir).products.values(),
    ]
    matrices = [row["a_i"] for row in rows if is_complete(row)]
    _, singular = solver.invert(np.array(matrices, dtype=float))
    assert singular.tolist() == [is_singular(matrix) for matrix in matrices]


@hypothesis_settings
@given(rng_strategy)
def test_expected_rewards_match_numpy_solve_for_spd_and_non_spd_models(rng):
    contexts = rng.random((9, 6))
    a = np.stack(
        [np.eye(6) + contexts.T @ contexts, rng.normal(size=(6, 6)), np.eye(6)[::-1]]
    )
    b, x = rng.random((2, 4, 6))
    expected = [*(x[n] @ np.linalg.solve(a[n], b[n]) for n in range(3)), 0]
    models = np.concatenate([[*a, np.ones((6, 6))], b[:, :, None]], axis=2)
    actual = solver.expected_rewards(np.moveaxis(models, 0, 2), x.T)
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-10)


@hypothesis_settings
@given(st.lists(st.integers(0, 40).flatmap(lambda n: st.permutations(range(1, n + 1)))))
def test_inversion_counts_match_brute_force(permutations):
    values = np.array(
        [value for perm in permutations for value in perm], dtype=np.int32
    )
    lengths = np.array([len(perm) for perm in permutations], dtype=np.int32)
    expected = [
        sum(left > right for left, right in combinations(perm, 2))
        for perm in permutations
    ]
    assert count_inversions(values, lengths).tolist() == expected


def test_inversion_count_does_not_overflow_on_long_reversed_list():
    size = 100_000
    counts = count_inversions(
        np.arange(size, 0, -1, dtype=np.int32), np.array([size], np.int32)
    )
    assert counts.tolist() == [size * (size - 1) // 2]


@hypothesis_settings
@given(rng_strategy, st.booleans())
def test_interpolated_corner_bounds_hold_within_bounding_box(rng, is_psd):
    linear_names, quadratic_names = solver.weight_names(2)
    linear = rng.normal(size=(20, 3))
    factors = rng.normal(size=(20, 3, 3))
    quadratic = factors @ factors.mT if is_psd else factors + factors.mT
    weights = {name: linear[:, i] for i, name in enumerate(linear_names)}
    weights |= {
        name: quadratic[:, i, j] * (1 + (i != j))
        for (i, j), name in quadratic_names.items()
    }
    low, high = np.sort(rng.uniform(-1, 2, (2, 2)), axis=0)
    lower, upper = ScoreBounds(pa.table(weights), 0.7, 2).at_corners(low, high)
    for p, q in rng.random((20, 2)):
        z = np.append(low + [p, q] * (high - low), 1)
        score = linear @ z + 0.7 * np.sqrt(np.maximum(z @ quadratic @ z, 0))
        corner_weights = np.outer([1 - p, p], [1 - q, q]).ravel()
        assert (lower @ corner_weights <= score + 1e-9).all()
        assert (upper @ corner_weights >= score - 1e-9).all()


def test_pickled_helpers_run_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        (solver.expected_rewards, np.ones((1, 2, 1)), np.ones((1, 1)))
    )
    script = (
        "import pickle, sys; sys.modules['shelfrank'] = None;"
        "helper, *arguments = pickle.load(sys.stdin.buffer); print(helper(*arguments))"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert output.strip() == b"[1.]"
