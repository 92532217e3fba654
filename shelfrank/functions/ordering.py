"""Canonical sort order for product rankings and stored ranked lists."""

# Compare scores at nine decimal places so floating-point error in a sum does not affect the rank.
SCORE_SCALE = "1e9"


def score_sort_keys(score: str, product: str = "product_code") -> list[str]:
    """Return ascending SQL sort keys: highest score first, then product code with nulls last."""
    return [f"0D - rint({score} * {SCORE_SCALE})", f"isnull({product})", product]


def rank_by(score: str, partition_by: str, *tiebreakers: str) -> str:
    """Return SQL for the 1-based rank of each row within its list or request, best score first."""
    order_by = ", ".join([*score_sort_keys(score), *tiebreakers])
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"


def sort_key_struct(score: str, *payload: str, product: str = "product_code") -> str:
    """Return SQL for a struct with ``product_code`` and ``payload`` that sorts in rank order."""
    return f"struct({', '.join([*score_sort_keys(score, product), *payload])})"


def sort_by_position(ranked_list: str) -> str:
    """Return SQL for a ranked list's entries sorted by position; map order is not guaranteed."""
    return f"sort_array(map_entries({ranked_list}))"


def as_ranked_list(products: str) -> str:
    """Return SQL that converts a product array to a map keyed by position, from 1 to n."""
    positions = f"slice(sequence(1, size({products}) + 1), 1, size({products}))"
    return f"map_from_arrays({positions}, {products})"
