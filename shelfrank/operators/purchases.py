"""Build features and initial ranked lists from purchase transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import lookup, number_rows
from shelfrank.sources.files import materialize, scratch_table

CHANNELS = ("offline", "online")


def clean_purchase_lines(lines: DataFrame) -> DataFrame:
    """Add a trimmed, lowercase ``channel`` and keep lines with a customer and a known channel."""
    return lines.selectExpr("*", "lower(trim(sales_channel)) AS channel").filter(
        F.col("customer_id").isNotNull() & F.col("channel").isin(*CHANNELS)
    )


def min_max_scale(df: DataFrame, key: str) -> DataFrame:
    """Scale each non-key column to [0, 1] as ``norm_<name>``; a constant column becomes 0."""
    df = materialize(df, "measures")
    value_cols = [name for name in df.columns if name != key]
    bounds = df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in value_cols)
    ).first()
    scaled_cols = (
        (F.lit(0.0) if low == high else (F.col(name) - low) / (high - low)).alias(
            f"norm_{name}"
        )
        for name, (low, high) in zip(value_cols, bounds, strict=True)
    )
    return df.select(key, *scaled_cols)


def compute_customer_features(lines: DataFrame) -> DataFrame:
    """Compute each customer's scaled transaction count and average value per channel.

    Expects the output of ``clean_purchase_lines``.
    """
    # Integer cents keep sums exact, so equal averages are equal doubles; scaling cancels the unit.
    transactions = (
        lines.selectExpr(
            "transaction_id",
            "line_no",
            "customer_id",
            "channel",
            "bigint(amount * 100) AS cents",
        )
        .distinct()
        .groupBy("customer_id", "channel", "transaction_id")
        .agg(F.expr("sum(cents) AS cents"))
    )
    agg_exprs = []
    for channel in CHANNELS:
        count = f"count_if(channel = '{channel}')"
        spend = f"sum(cents) FILTER (WHERE channel = '{channel}')"
        agg_exprs.append(F.expr(f"{count} AS {channel}_transactions"))
        agg_exprs.append(
            F.expr(f"coalesce(try_divide({spend}, {count}), 0D) AS {channel}_atv")
        )
    return min_max_scale(
        transactions.groupBy("customer_id").agg(*agg_exprs), "customer_id"
    )


def product_features(lines: DataFrame) -> DataFrame:
    """Compute each product's scaled transaction count and co-occurrence count.

    Co-occurrence is derived from basket sizes, which avoids generating product pairs.
    """
    valid_lines = lines.filter("product_code IS NOT NULL")
    basket_items = valid_lines.select("transaction_id", "product_code").distinct()
    basket_sizes = basket_items.groupBy("transaction_id").agg(
        F.expr("count(*) AS products")
    )
    raw_features = (
        lookup(basket_items, basket_sizes, ["transaction_id"], "inner")
        .groupBy("product_code")
        .agg(
            F.expr("count(*) AS global_popularity"),
            F.expr("sum(products - 1) AS co_occurrence"),
        )
    )
    return min_max_scale(raw_features, "product_code")


def build_initial_entries(purchases: DataFrame, order: list[str]) -> DataFrame:
    """Materialize the customer-product pairs with a per-customer ``ranking`` by ``order``.

    A shared account can buy much of the catalog, so large groups are range-partitioned into slices
    and ranked in parallel.
    """
    with scratch_table(purchases, "bought") as pairs:
        ranked = number_rows(pairs, "customer_id", order, "ranking")
        other_cols = [name for name in pairs.columns if name != "customer_id"]
        entries = ranked.select(
            "customer_id", F.col("ranking").cast("int"), *other_cols
        )
        return materialize(entries, "first-entries")


def rank_by_units(lines: DataFrame) -> DataFrame:
    """Return each customer's products with a ``ranking`` by ``units`` purchased, descending."""
    units = (
        lines.filter("customer_id IS NOT NULL AND product_code IS NOT NULL")
        .select("transaction_id", "line_no", "customer_id", "product_code", "quantity")
        .distinct()
        .groupBy("customer_id", "product_code")
        .agg(F.expr("coalesce(sum(quantity), 0) AS units"))
    )
    return build_initial_entries(units, ["-units", "product_code"])
