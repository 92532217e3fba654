"""Data quality jobs that audit the tables before a round runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import quality
from shelfrank.operators.models import compute_model_health
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import new_run_id
from shelfrank.sources.tables import CUSTOMERS, LISTS, MODELS

INPUT_FAULTS = "input_faults"


def validate_inputs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish and return all shape and range violations in a round's four input tables.

    A missing column, a type mismatch or a duplicate key raises ``InvalidTableError`` instead.
    """
    shop = Shop(spark, data_dir, store_dir)
    check_results = [
        quality.find_invalid_lists(shop.lists),
        quality.find_invalid_events(shop.events),
        quality.find_invalid_customers(shop.customers),
        quality.find_invalid_models(shop.models),
    ]
    lookup_tables = [(table, shop.read(table)) for table in (LISTS, CUSTOMERS, MODELS)]
    quality.require_unique_keys(*lookup_tables)
    violations = reduce(DataFrame.unionByName, check_results)
    shop.store.publish(
        f"{new_run_id()}/validate-inputs", replace={INPUT_FAULTS: violations}
    )
    return shop.store.read(INPUT_FAULTS)


def model_health(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag models that training could not have produced, and report convergence for the rest.

    Returns one row per product. As a valid model is trained, its determinant grows from 1 and the
    trace of its inverse falls towards 0.
    """
    return compute_model_health(Shop(spark, data_dir, store_dir).models)


def missing_references(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the orphan keys that a round would either fill with default values or drop.

    Returns one row per problem and raw key, with the number of list entries or events that it
    affects.
    """
    shop = Shop(spark, data_dir, store_dir)
    return quality.find_orphan_keys(
        shop.lists, shop.events, shop.customers, shop.models
    )
