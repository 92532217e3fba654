"""Jobs that keep the list and model tables complete, current and well formed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import algebra
from shelfrank.functions.context import SHOP_FEATURES, finite_or_null
from shelfrank.functions.ordering import as_ranked_list, sort_by_position
from shelfrank.operators import baskets
from shelfrank.operators.lists import get_newer_lists, repair
from shelfrank.operators.merge import ISSUE_ORDER, latest_per_key, merge
from shelfrank.operators.models import (
    flatten_by_dimension,
    initialize_model_table,
    solve_models,
)
from shelfrank.sources.files import materialize, scratch_tables
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import new_run_id
from shelfrank.sources.tables import (
    LIST_UPDATES,
    LIST_VERSIONS,
    LISTS,
    MODEL_UPDATES,
    MODELS,
    PRODUCT_FEATURES,
)

COEFFICIENTS = "model_coefficients"
REJECTED_LIST_UPDATES = "rejected_ranking_updates"


def initialize_models(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign the default model to new catalog products and products with an incomplete model.

    Rounds only update existing rows, so run this when the catalog grows. Returns the stored models
    flattened by dimension, with an outcome of 'inserted', 'reset' or 'kept'.
    """
    shop = Shop(spark, data_dir, store_dir)
    initialized = initialize_model_table(shop.models, shop.catalog)
    step = f"{new_run_id()}/initialize"
    shop.store.publish(step, replace={MODELS.name: initialized.drop("outcome")})
    stored_models = shop.models.join(
        initialized.select(MODELS.key, "outcome"), MODELS.key
    )
    return flatten_by_dimension(stored_models, "outcome")


def model_coefficients(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each product's coefficients and inverse matrix for external scoring systems.

    Returns one row per product and dimension. ``model_status`` is 'prior' if the default model was
    used as a fallback, 'singular' if the matrix has no inverse, and 'ok' otherwise.
    """
    shop = Shop(spark, data_dir, store_dir)
    status = "CASE WHEN NOT complete THEN 'prior' WHEN singular THEN 'singular' ELSE 'ok' END"
    coefficients = solve_models(shop.models).selectExpr(
        MODELS.key,
        f"{status} AS model_status",
        "theta",
        "if(singular, NULL, inverse) AS inverse",
    )
    shop.store.publish(
        f"{new_run_id()}/coefficients", replace={COEFFICIENTS: coefficients}
    )
    inverse_exprs = algebra.elements("inverse[index]", SHOP_FEATURES.size)
    return (
        shop.store.read(COEFFICIENTS)
        .selectExpr("* EXCEPT (theta)", "posexplode(theta) AS (index, theta)")
        .selectExpr(
            "product_code",
            "index + 1 AS dim",
            "model_status",
            "theta",
            *(f"{expr} AS inv{n}" for n, expr in enumerate(inverse_exprs, 1)),
        )
    )


def upsert_rankings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest list from upstream systems into the list table.

    An update overwrites the whole list as is, even if null or empty, unless this job or the stream
    has already applied that version or a newer one. Updates with a null customer go to the rejected
    updates table. Returns every stored list with an outcome of 'replaced', 'inserted' or 'kept'.
    """
    shop = Shop(spark, data_dir, store_dir)
    updates = shop.read(LIST_UPDATES)
    newer_lists = get_newer_lists(updates, shop.list_versions)
    merged = merge(shop.lists, newer_lists, LISTS.key, insert=True)
    all_versions = shop.list_versions.union(LIST_VERSIONS.conform(updates))
    shop.store.publish(
        f"{new_run_id()}/upsert",
        replace={
            LISTS.name: LISTS.conform(merged),
            LIST_VERSIONS.name: latest_per_key(all_versions, LISTS.key, ISSUE_ORDER),
            REJECTED_LIST_UPDATES: updates.filter("customer_id IS NULL"),
        },
    )
    return (
        shop.lists.join(merged.select(LISTS.key, "outcome", "update_id"), LISTS.key)
        .selectExpr("*", f"{sort_by_position('product_rankings')} AS entries")
        .selectExpr(
            "customer_id",
            "outcome",
            "update_id",
            "entries.key AS positions",
            "entries.value AS products",
        )
    )


def merge_weight_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each existing product with its latest externally trained model.

    The arrays are stored as is, even if malformed, and no product is inserted. Returns every
    stored model with the ID of its source update, if any.
    """
    shop = Shop(spark, data_dir, store_dir)
    latest_updates = latest_per_key(shop.read(MODEL_UPDATES), MODELS.key, ISSUE_ORDER)
    merged = merge(shop.models, latest_updates, MODELS.key, insert=False).select(
        *MODELS.columns
    )
    shop.store.publish(f"{new_run_id()}/merge-models", replace={MODELS.name: merged})
    stored_models = shop.models.join(
        latest_updates.select(MODELS.key, "update_id"), MODELS.key, "left"
    )
    return stored_models.select("product_code", "update_id", "a_i", "b_i")


def refresh_product_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync product features from the catalog to the model table, leaving model parameters intact.

    NaN and infinite features become null. Returns each stored product's features with a
    ``changed`` flag.
    """
    shop = Shop(spark, data_dir, store_dir)
    finite_features = {name: F.expr(finite_or_null(name)) for name in PRODUCT_FEATURES}
    previous_models = shop.models.withColumns(finite_features)
    merged = merge(
        previous_models,
        shop.catalog.withColumns(finite_features),
        MODELS.key,
        insert=False,
    )
    shop.store.publish(
        f"{new_run_id()}/refresh", replace={MODELS.name: merged.drop("outcome")}
    )
    features = algebra.vector(PRODUCT_FEATURES)
    return shop.models.join(
        previous_models.selectExpr(MODELS.key, f"{features} AS earlier"), MODELS.key
    ).selectExpr("product_code", *PRODUCT_FEATURES, f"{features} != earlier AS changed")


def repair_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remove invalid and duplicate products from every list and renumber its positions 1 to n.

    Drops null products first, then those in neither product table, then duplicates after the first
    occurrence. Returns each customer's products in their original order, and the number of entries
    dropped by each rule.
    """
    shop = Shop(spark, data_dir, store_dir)
    known_products = shop.models.select("product_code").union(
        shop.catalog.select("product_code")
    )
    repaired = materialize(repair(shop.lists, known_products), "repaired")
    lists = repaired.selectExpr(
        "customer_id", f"{as_ranked_list('products')} AS product_rankings"
    )
    shop.store.publish(
        f"{new_run_id()}/repair", replace={LISTS.name: LISTS.conform(lists)}
    )
    return repaired


def extend_lists_from_baskets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, slots: int = 5
) -> DataFrame:
    """Extend each list with the unlisted products most often co-purchased with a listed product.

    Re-ranking only reorders a list, so this job supplies new candidates to explore. ``affinity``
    is the Jaccard similarity of the two products' receipt sets. Returns the added entries.
    """
    if slots < 1:
        raise ValueError(f"slots must be at least 1, not {slots}")
    shop = Shop(spark, data_dir, store_dir)
    with scratch_tables() as write_scratch:
        neighbours = baskets.find_neighbours(
            shop.purchases,
            baskets.compute_neighbour_depths(shop.lists, slots),
            write_scratch,
        )
        additions = materialize(
            baskets.select_additions(shop.lists, neighbours, slots), "additions"
        )
    lists = LISTS.conform(baskets.extend_lists(shop.lists, additions))
    shop.store.publish(f"{new_run_id()}/extend", replace={LISTS.name: lists})
    return additions
