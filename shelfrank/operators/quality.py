"""Data quality checks for the input tables: invalid rows, duplicate keys and orphan keys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.operators.lists import list_entries
from shelfrank.operators.models import is_complete_sql
from shelfrank.sources.tables import (
    CUSTOMERS,
    EVENTS,
    LISTS,
    MODELS,
    InvalidTableError,
    Table,
)


def require_unique_keys(*tables: tuple[Table, DataFrame]) -> None:
    """Raise ``InvalidTableError`` if any of the lookup tables has a duplicate key."""
    keys = (
        df.select(F.lit(table.name), table.key).toDF("name", "key")
        for table, df in tables
    )
    duplicates = (
        reduce(DataFrame.union, keys).groupBy("name", "key").count().filter("count > 1")
    )
    example = duplicates.selectExpr("min(struct(name, key))").first()[0]
    if example:
        raise InvalidTableError(
            f"{example.name} has several rows for the key {example.key!r}"
        )


def _run_checks(
    table: Table, df: DataFrame, checks: dict[str, str], count: str = "1L"
) -> DataFrame:
    """Return one row per key and failed check. A check fails when its SQL condition is true."""
    problems = ", ".join(
        f"if({check}, '{problem}', NULL)" for problem, check in checks.items()
    )
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"string({table.key}) AS row_key",
        f"explode(array({problems})) AS problem",
        f"{count} AS row_count",
    ).filter("problem IS NOT NULL")


def _build_feature_checks(columns: tuple[str, ...]) -> dict[str, str]:
    return {
        "feature_missing": " OR ".join(
            f"isnull({name}) OR isnan({name})" for name in columns
        ),
        "feature_range": " OR ".join(
            f"{name} < 0 OR ({name} > 1 AND NOT isnan({name}))" for name in columns
        ),
    }


def find_invalid_customers(
    customers: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Find customers with a feature that is missing or outside [0, 1]."""
    return _run_checks(CUSTOMERS, customers, _build_feature_checks(features.customer))


def find_invalid_models(
    models: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Find products with an invalid feature, a missing model, or a model of the wrong shape."""
    is_missing = "(isnull(a_i) OR isnull(b_i))"
    checks = {
        **_build_feature_checks(features.product),
        "model_missing": is_missing,
        "model_shape": f"NOT {is_missing} AND NOT {is_complete_sql(features)}",
    }
    return _run_checks(MODELS, models, checks)


def find_invalid_lists(lists: DataFrame) -> DataFrame:
    """Find lists that are empty, are not numbered 1 to n, or contain null or duplicate products."""
    list_stats = lists.selectExpr(
        "customer_id",
        "greatest(size(product_rankings), 0) AS entries",
        "map_keys(product_rankings) AS positions",
        "array_compact(map_values(product_rankings)) AS products",
    )
    checks = {
        "list_empty": "entries = 0",
        "list_positions": "array_min(positions) != 1 OR array_max(positions) != entries",
        "null_product": "entries > 0 AND size(products) < entries",
        "repeated_product": "size(array_distinct(products)) < size(products)",
    }
    return _run_checks(LISTS, list_stats, checks)


def find_invalid_events(events: DataFrame) -> DataFrame:
    """Find events with a missing user or item, or a duplicate event ID."""
    is_key_missing = "coalesce(user_id, '') = '' OR coalesce(item_id, '') = ''"
    event_stats = events.groupBy("event_id").agg(
        F.expr("count(*) AS copies"), F.expr(f"bool_or({is_key_missing}) AS keyless")
    )
    checks = {"key_missing": "keyless", "repeated_event": "copies > 1"}
    return _run_checks(EVENTS, event_stats, checks, count="copies")


def find_orphan_keys(
    lists: DataFrame, events: DataFrame, customers: DataFrame, models: DataFrame
) -> DataFrame:
    """Find orphan foreign keys, each with the number of entries or events ``affected``."""

    def find_orphans(
        problem: str, counts: DataFrame, parent: DataFrame, key: str
    ) -> DataFrame:
        orphans = counts.filter(f"{key} IS NOT NULL AND count > 0").join(
            parent, key, "left_anti"
        )
        return orphans.selectExpr(
            f"'{problem}' AS problem",
            f"{key} AS missing_key",
            "bigint(count) AS affected",
        )

    product_counts = list_entries(lists).groupBy("product_code").count()
    list_sizes = lists.selectExpr("customer_id", "size(product_rankings) AS count")
    event_counts = events.groupBy(F.col("user_id").alias("customer_id")).count()
    return (
        find_orphans("product_without_model", product_counts, models, "product_code")
        .unionByName(
            find_orphans(
                "customer_without_features", list_sizes, customers, "customer_id"
            )
        )
        .unionByName(
            find_orphans("user_without_list", event_counts, lists, "customer_id")
        )
    )


def summarize_lists(lists: DataFrame) -> DataFrame:
    """Return one row with the distinct customer count and the mean length of non-null lists."""
    return lists.selectExpr(
        "count(DISTINCT customer_id) AS total_customers",
        "avg(array_size(map_keys(product_rankings))) AS avg_products_per_customer",
    )
