"""Helpers to read results and compare rows in any order, with tolerance for floats and decimals."""

import math
from contextlib import redirect_stdout
from decimal import Decimal
from io import StringIO
from types import NoneType

_INEXACT_TYPES = (float, Decimal)


def _sort_key(row):
    exact = [
        repr(value)
        for value in row
        if not isinstance(value, (*_INEXACT_TYPES, list, NoneType))
    ]
    return exact, [
        round(float(value), 4) for value in row if isinstance(value, _INEXACT_TYPES)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right, strict=False)
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, _INEXACT_TYPES) and isinstance(right, _INEXACT_TYPES):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def collect_tuples(df):
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df):
    """Return the physical plan as text (the final plan if the DataFrame has been collected)."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_stored_lists(store):
    """Return each customer's sorted ranking entries, or None where the stored map is null."""
    rows = store.read("user_product_rankings").collect()
    return {
        key: None if entries is None else sorted(entries.items())
        for key, entries in rows
    }


def read_stored_models(store, table="product_matrices"):
    """Return a model table's rows keyed by product code."""
    return {row.product_code: row.asDict() for row in store.read(table).collect()}


def read_logged_metrics(store):
    """Return the run log's metrics keyed by step, in version order."""
    return {
        row.step: row.figures for row in store.run_log().orderBy("version").collect()
    }


def columns_equal(left, right, *columns):
    """Check that two rows match on ``columns``. NaNs are equal; decimals compare as doubles."""
    return all(
        repr(left[name]) == repr(right[name])
        or _values_match(left[name], right[name], 1e-12)
        for name in columns
    )
