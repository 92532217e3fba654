"""Test catalog search against brute force on a catalog large enough to trigger pruning."""

import numpy as np
import pytest

from shelfrank.operators import catalog_search, skew
from shelfrank.sources.shop import Shop
from tests.support.made_up import fixed, write_tables
from tests.support.plain_shop import ReferenceShop, group_by_key

SLOTS = 3


@pytest.fixture(
    scope="module", params=[(1, -0.1), (10, 1)], ids=["near 0 to 1", "from 1 to 11"]
)
def data_dir(request, tmp_path_factory):
    """Write synthetic products and customers: a third of each are identical, some are outliers."""
    scale, shift = request.param
    rng = np.random.default_rng(5)

    def make_product(index):
        if index % 3 == 0:
            return 0.5, 0.5, None, None
        contexts = rng.random((rng.integers(1, 4), 6))
        noise = rng.normal(size=(6, 6)) * (index % 20 == 1)
        a = np.eye(6) + contexts.T @ contexts + noise
        b = contexts[0]
        return *rng.random(2), fixed(a), fixed(b)

    def make_customer(index):
        return (
            rng.random(4) * (index % 3 > 0) * (5 if index % 10 == 1 else 1) * scale
            + shift
        )

    return write_tables(
        tmp_path_factory.mktemp("catalog"),
        product_matrices=[(f"p{index}", *make_product(index)) for index in range(450)],
        user_features=[(f"c{index}", *make_customer(index)) for index in range(60)],
    )


@pytest.mark.parametrize("alpha", [1, 0.5])
def test_pruning_preserves_top_products(spark, data_dir, monkeypatch, alpha):
    candidate_counts = []
    count_candidates = catalog_search._candidates_per_customer

    def count_candidates_spy(shortlists):
        candidate_counts.append(count_candidates(shortlists))
        return candidate_counts[-1]

    monkeypatch.setattr(
        catalog_search, "_candidates_per_customer", count_candidates_spy
    )
    monkeypatch.setattr(catalog_search, "PORTION_SIZE", 80)
    monkeypatch.setattr(catalog_search, "SHORT_ENOUGH", 4)
    monkeypatch.setattr(catalog_search, "BLOCK_SIZE", 20)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_LANE", 5)
    assert_top_products(spark, data_dir, alpha)
    assert len(candidate_counts) > 2 and candidate_counts[-1] <= 4 * SLOTS


def test_merges_chunks_of_long_shortlist(spark, data_dir, monkeypatch):
    monkeypatch.setattr(catalog_search, "PORTION_SIZE", 30)
    monkeypatch.setattr(catalog_search, "SHORT_ENOUGH", 1000)
    assert_top_products(spark, data_dir, 1)


def assert_top_products(spark, data_dir, alpha):
    shop = Shop(spark, data_dir)
    reference = ReferenceShop(data_dir)
    result_df = catalog_search.top_products(shop.customers, shop.models, SLOTS, alpha)
    by_customer = group_by_key(
        result_df.orderBy("slot").collect(), lambda row: row.customer_id
    )
    for customer in reference.customers:
        expected = reference.ordered(customer, reference.products, alpha=alpha)
        for row, (score, product) in zip(
            by_customer[customer], expected[:SLOTS], strict=True
        ):
            assert (row.product_code, row.ucb_score) == (
                product,
                pytest.approx(score, rel=1e-9),
            )
