"""Operators for ranked lists, as one position-to-product map per customer or one row per entry.

Each list is stored in a single row, so a window or ``collect_list`` over one customer's entries is
bounded by the size of that row, regardless of how many events the customer has.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.ordering import sort_by_position
from shelfrank.operators.merge import ISSUE_ORDER, latest_per_key
from shelfrank.operators.skew import PartialBroadcastTable, lookup_numbers
from shelfrank.session import session_settings

# Sample one in this many lists to estimate which products are listed most often.
LISTS_PER_SAMPLED = 8

# Matches non-empty lists with a customer ID. Plan branches with this same filter share one shuffle.
RANKABLE = "customer_id IS NOT NULL AND product_rankings IS NOT NULL AND size(product_rankings) > 0"


def repartition_by_customer(rows: DataFrame) -> DataFrame:
    """Repartition by ``customer_id`` before exploding lists or collecting entries into lists.

    Before an explode, this spreads the entries across the cluster instead of the few tasks that
    scanned the maps, and lets joins on the customer reuse the shuffle. Before collecting, it avoids
    a map-side sort that would not reduce the data.
    """
    return rows.repartition("customer_id")


def reuse_customer_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Let writes in this context reuse ``repartition_by_customer`` partitioning when joining clicks.

    Spark would otherwise reshuffle all entries for a join on customer and product. Use it with
    pre-aggregated or salted clicks, so the task holding a high-volume customer's list receives at
    most one row per product, or the rows of one salt bucket.
    """
    return session_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def never_broadcast(entries: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark estimates exploded lists at their pre-explode size."""
    return entries.hint("merge")


def filter_active_customers(table: DataFrame, activity: DataFrame) -> DataFrame:
    """Keep the rows of customers who appear in ``activity``, such as a batch of clicks."""
    return table.join(
        activity.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def list_entries(lists: DataFrame) -> DataFrame:
    """Explode lists into ``ranking`` and ``product_code`` rows, dropping null and empty maps."""
    entries = lists.selectExpr(
        "*", "explode(product_rankings) AS (ranking, product_code)"
    )
    return entries.drop("product_rankings")


def listed_products(lists: DataFrame) -> DataFrame:
    """Return one row per distinct non-null ``product_code`` in each list."""
    explode_sql = (
        "explode(array_distinct(map_values(product_rankings))) AS product_code"
    )
    return (
        lists.selectExpr("*", explode_sql)
        .drop("product_rankings")
        .filter("product_code IS NOT NULL")
    )


def sample_listed_products(lists: DataFrame) -> DataFrame:
    """Return ``listed_products`` for a sample of lists, for splitting a product table by frequency."""
    return listed_products(
        lists.filter(f"pmod(xxhash64(customer_id), {LISTS_PER_SAMPLED}) = 0")
    )


def lookup_listed(
    lists: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
    products: PartialBroadcastTable,
    value_cols: list[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join ``flatten(lists)`` to ``products`` and add the ``value_cols`` computed by ``transform``.

    Entries of infrequent products go through a shuffle join and are added back as single-entry
    lists. They are added with a join because Spark can lose a union's partitioning after planning
    has relied on it. The result keeps the partitioning of ``lists``, unless any list has a null
    ``customer_id`` and so cannot be joined back.
    """
    entries = flatten(lists)
    if not products.is_split or not lists.filter("customer_id IS NULL").isEmpty():
        return transform(products.lookup(entries)).select(*entries.columns, *value_cols)
    lists = lists.filter(RANKABLE)
    ranking = F.col("ranking") if "ranking" in entries.columns else F.lit(0)
    shuffled_entries = (
        repartition_by_customer(transform(products.moved(flatten(lists))))
        .groupBy("customer_id")
        .agg(
            F.collect_list(
                F.struct(ranking.alias("at"), "product_code", *value_cols)
            ).alias("moved")
        )
    )
    is_first_row = (
        "row_number() OVER (PARTITION BY customer_id ORDER BY customer_id) = 1"
    )
    rankings_sql = (
        "if(moved IS NULL, product_rankings, map(moved.at, moved.product_code))"
    )
    expanded_lists = (
        lists.join(never_broadcast(shuffled_entries), "customer_id", "left")
        .withColumn("moved", F.expr(f"if({is_first_row}, moved, NULL)"))
        .withColumn("moved", F.expr("explode_outer(concat(array(NULL), moved))"))
        .withColumn("product_rankings", F.expr(rankings_sql))
    )
    enriched = transform(
        products.in_place(flatten(expanded_lists)).filter(
            "at_hand OR moved IS NOT NULL"
        )
    )
    value_exprs = (
        f"if(at_hand, {name}, moved.{name}) AS {name}" for name in value_cols
    )
    return enriched.selectExpr(*entries.columns, *value_exprs)


def to_shown_lists(lists: DataFrame) -> DataFrame:
    """Convert each list to ``shown``, an array of (ranking, product_code) sorted by position."""
    entry_type = "struct<ranking:int,product_code:string>"
    return lists.selectExpr(
        "customer_id",
        f"cast({sort_by_position('product_rankings')} AS array<{entry_type}>) AS shown",
    )


def pack_lists(entries: DataFrame) -> DataFrame:
    """Collect entries into one map per customer, keeping null products; inverts ``list_entries``."""
    rankings_sql = (
        "map_from_entries(sort_array(collect_list(struct(ranking, product_code))))"
    )
    return entries.groupBy("customer_id").agg(
        F.expr(f"{rankings_sql} AS product_rankings")
    )


def get_latest_lists(updates: DataFrame) -> DataFrame:
    """Return each customer's latest list update with its ``issued_ts`` and ``update_id``."""
    updated_lists = updates.withColumnRenamed(
        "new_product_rankings", "product_rankings"
    )
    return latest_per_key(updated_lists, "customer_id", ISSUE_ORDER)


def get_newer_lists(updates: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the ``get_latest_lists`` rows newer than the customer's last applied version, if any."""
    version_sql = f"struct({', '.join(ISSUE_ORDER)})"
    applied_versions = versions.selectExpr("customer_id", f"{version_sql} AS applied")
    candidates = get_latest_lists(updates).join(applied_versions, "customer_id", "left")
    return candidates.filter(f"isnull(applied) OR {version_sql} > applied").drop(
        "applied"
    )


def slice_page(lists: DataFrame, first: int, last: int) -> DataFrame:
    """Return each list's ``positions`` and ``products`` from ``first`` to ``last``, inclusive."""
    page_sql = f"map_filter(product_rankings, (at, product) -> at >= {first:d} AND at <= {last:d})"
    return lists.selectExpr(
        "customer_id", f"{sort_by_position(page_sql)} AS page"
    ).selectExpr(
        "customer_id",
        "coalesce(page.key, array()) AS positions",
        "coalesce(page.value, array()) AS products",
    )


def repair(lists: DataFrame, known_products: DataFrame) -> DataFrame:
    """Drop and count each list's null, unknown and duplicate products, preserving list order."""
    entries = repartition_by_customer(lists).selectExpr(
        "customer_id", "explode_outer(product_rankings) AS (ranking, product_code)"
    )
    known_codes = (
        known_products.select("product_code")
        .distinct()
        .selectExpr("*", "true AS known")
    )
    return (
        repartition_by_customer(lookup_numbers(entries, known_codes, "product_code"))
        .groupBy("customer_id")
        .agg(
            F.expr(
                "collect_list(struct(ranking, product_code)) FILTER (WHERE known) AS usable"
            ),
            F.expr("count(ranking) - count(product_code) AS dropped_null"),
            F.expr("count(product_code) - count(known) AS dropped_unknown"),
        )
        .selectExpr("*", "array_distinct(sort_array(usable).product_code) AS products")
        .selectExpr(
            "customer_id",
            "products",
            "int(dropped_null) AS dropped_null",
            "int(dropped_unknown) AS dropped_unknown",
            "size(usable) - size(products) AS dropped_repeats",
        )
    )
