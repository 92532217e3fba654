"""Spark SQL expressions for small vectors and matrices. A matrix is an array of rows.

These helpers return SQL strings: an unrolled formula has dozens of operands, and a string is sent
to Spark in one call, whereas ``Column`` arithmetic needs one call per operand.
"""

from collections.abc import Iterable


def vector(cells: Iterable[str]) -> str:
    """Return SQL for an array of the given elements."""
    return f"array({', '.join(cells)})"


def matrix(rows: Iterable[Iterable[str]]) -> str:
    """Return SQL for a nested array with the given rows."""
    return vector(map(vector, rows))


def zeros(size: int) -> str:
    """Return SQL for the zero vector."""
    return vector(["0D"] * size)


def identity(size: int) -> str:
    """Return SQL for the identity matrix."""
    return matrix([f"{int(i == j)}D" for j in range(size)] for i in range(size))


def elements(array: str, size: int) -> list[str]:
    """Return SQL for each element of an array column: ``b_i[0]``, ``b_i[1]``, ..."""
    return [f"{array}[{i}]" for i in range(size)]


def product_of(*factors: str) -> str:
    """Return SQL for the product of the factors."""
    return " * ".join(factors)


def total(terms: Iterable[str]) -> str:
    """Return SQL for the sum of the terms, in parentheses."""
    return f"({' + '.join(terms)})"


def dot(left: Iterable[str], right: Iterable[str]) -> str:
    """Return SQL for the dot product of two vectors, given their elements."""
    return total(product_of(*pair) for pair in zip(left, right, strict=True))


def l2_norm(cells: list[str]) -> str:
    """Return SQL for the Euclidean norm of a vector, given its elements."""
    return f"sqrt{dot(cells, cells)}"


def add_vectors(left: str, right: str) -> str:
    """Return SQL for the element-wise sum of two vectors."""
    return f"zip_with({left}, {right}, (p, q) -> p + q)"


def add_matrices(left: str, right: str) -> str:
    """Return SQL for the element-wise sum of two matrices."""
    return f"zip_with({left}, {right}, (ps, qs) -> {add_vectors('ps', 'qs')})"


def round_half_even(expr: str, decimals: int) -> str:
    """Return SQL that rounds half to even, avoiding ``bround``'s per-value string conversion."""
    return f"rint({expr} * 1e{decimals}) / 1e{decimals}"


def round_vector(array: str, decimals: int) -> str:
    """Return SQL that applies ``round_half_even`` to every element of a vector."""
    return f"transform({array}, cell -> {round_half_even('cell', decimals)})"


def round_matrix(array: str, decimals: int) -> str:
    """Return SQL that applies ``round_half_even`` to every element of a matrix."""
    return f"transform({array}, cells -> {round_vector('cells', decimals)})"


def is_valid_vector(array: str, size: int) -> str:
    """Return a null-safe SQL check that the array has exactly ``size`` elements, none null."""
    return f"coalesce(size({array}) = {size} AND forall({array}, cell -> cell IS NOT NULL), false)"


def is_valid_matrix(array: str, size: int) -> str:
    """Return a null-safe SQL check that the array is a ``size`` x ``size`` matrix without nulls."""
    all_rows_valid = f"forall({array}, cells -> {is_valid_vector('cells', size)})"
    return f"coalesce(size({array}) = {size} AND {all_rows_valid}, false)"
