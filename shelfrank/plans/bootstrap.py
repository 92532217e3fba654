"""Jobs that bootstrap a new shop's features, models and lists from its purchase history."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.ordering import score_sort_keys
from shelfrank.operators import purchases
from shelfrank.operators.clicks import PAIR
from shelfrank.operators.lists import pack_lists
from shelfrank.operators.models import with_default_model
from shelfrank.operators.scoring import (
    with_customer_terms,
    with_product_terms,
    with_default_score,
)
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import new_run_id
from shelfrank.sources.tables import CATALOG, CUSTOMERS, LISTS, MODELS


def build_user_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store each customer's scaled transaction count and mean value, offline and online.

    These are the customer features of the context vector. Purchase lines are deduplicated, refunds
    reduce the value, and other channels are excluded.
    """
    shop = Shop(spark, data_dir, store_dir)
    customers = purchases.compute_customer_features(
        purchases.clean_purchase_lines(shop.purchases)
    )
    step = f"{new_run_id()}/customer-features"
    shop.store.publish(step, replace={CUSTOMERS.name: CUSTOMERS.conform(customers)})
    return shop.customers


def build_product_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store each product's scaled popularity and co-occurrence.

    These are the product features of the context vector. Popularity is based on the receipts that
    contain the product, and co-occurrence on the other products on those receipts.
    """
    shop = Shop(spark, data_dir, store_dir)
    catalog = purchases.product_features(shop.purchases)
    step = f"{new_run_id()}/product-features"
    shop.store.publish(step, replace={CATALOG.name: CATALOG.conform(catalog)})
    return shop.catalog


def build_initial_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store an initial list of each customer's purchased products, ordered by units descending.

    Refunds count as negative units, and no list is truncated. Returns the entries with their units.
    """
    shop = Shop(spark, data_dir, store_dir)
    entries = purchases.rank_by_units(shop.purchases)
    lists = LISTS.conform(pack_lists(entries))
    shop.store.publish(f"{new_run_id()}/initial-lists", replace={LISTS.name: lists})
    return entries


def bootstrap_from_purchases(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the features, default models and scored lists required for a new shop's first round.

    The three tables are built from the offline and online purchase lines of identified customers
    and are published together. Returns the list entries with their scores.
    """
    shop = Shop(spark, data_dir, store_dir)
    lines = purchases.clean_purchase_lines(shop.purchases).filter(
        "product_code IS NOT NULL"
    )
    customers = purchases.compute_customer_features(lines)
    catalog = purchases.product_features(lines)
    purchased_pairs = with_product_terms(lines.select(*PAIR).distinct(), catalog)
    scored = with_default_score(
        with_customer_terms(purchased_pairs, customers, hot=True)
    )
    entries = purchases.build_initial_entries(
        scored.select(*PAIR, "ucb_score"), score_sort_keys("ucb_score")
    )
    shop.store.publish(
        f"{new_run_id()}/bootstrap",
        replace={
            CUSTOMERS.name: CUSTOMERS.conform(customers),
            MODELS.name: MODELS.conform(with_default_model(catalog)),
            LISTS.name: LISTS.conform(pack_lists(entries)),
        },
    )
    return entries
