"""Generate list candidates from products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.lists import (
    RANKABLE,
    repartition_by_customer,
    listed_products,
    lookup_listed,
    never_broadcast,
    sample_listed_products,
)
from shelfrank.operators.skew import (
    KeySalter,
    PartialBroadcastTable,
    lookup,
    lookup_numbers,
)
from shelfrank.sources.files import Materializer

# Receipts with more products than this are salted, so several tasks generate their pairs.
PRODUCTS_PER_SALT = 100

# A product on more receipts than this has its pairs counted by several tasks.
RECEIPTS_PER_PART = 20_000

# Target number of pairs counted per task.
PAIRS_PER_TASK = 1_000_000

# A product's neighbours are stored in pages of this size, nearest first.
PAGE_SIZE = 32


def compute_neighbour_depths(lists: DataFrame, slots: int) -> DataFrame:
    """Return each listed product's ``depth``: the maximum neighbour rank an addition can have.

    Among the neighbours of its nearest listed product, an addition can only be outranked by other
    listed products and other additions.
    """
    with_depth = lists.selectExpr(
        "*", f"size(product_rankings) + {slots - 1:d} AS depth"
    )
    return (
        listed_products(with_depth)
        .groupBy("product_code")
        .agg(F.max("depth").alias("depth"))
    )


def find_neighbours(
    line_items: DataFrame, depths: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return pages of each product's nearest neighbours by Jaccard similarity of their receipts.

    The similarity is stored negated, as ``distance``, and neighbours are truncated to the depths
    from ``compute_neighbour_depths``. The cost is the sum of the squared receipt lengths, because
    every pair on a receipt is counted.
    """

    def keep_nearest(pairs: DataFrame, partition_by: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY distance, candidate)"
        return pairs.withColumn("place", F.expr(rank_expr)).filter("place <= depth")

    valid_items = line_items.select("transaction_id", "product_code").dropna()
    baskets = materializer(valid_items.distinct(), "baskets")
    receipt_counts = baskets.groupBy("product_code").agg(F.count("*").alias("receipts"))
    receipt_counts = materializer(
        receipt_counts.join(depths, "product_code", "left"), "receipts"
    )
    salter = KeySalter(baskets, "transaction_id", lane_size=PRODUCTS_PER_SALT)
    with_counts = lookup_numbers(baskets, receipt_counts, "product_code")
    candidates = with_counts.selectExpr(
        "transaction_id", "product_code AS candidate", "receipts AS its"
    )
    num_pairs = (
        baskets.groupBy("transaction_id")
        .count()
        .selectExpr("sum(count * count)")
        .first()[0]
        or 0
    )
    num_partitions = max(
        num_pairs // PAIRS_PER_TASK,
        line_items.sparkSession.sparkContext.defaultParallelism,
    )
    salt_expr = (
        f"pmod(xxhash64(candidate), ceil(receipts / {RECEIPTS_PER_PART})) AS part"
    )
    distances = (
        salter.spread(with_counts.filter("depth IS NOT NULL"), by="product_code")
        .join(never_broadcast(salter.replicate(candidates)), ["transaction_id", "lane"])
        .filter("product_code != candidate")
        .selectExpr(
            "receipts + its AS summed", salt_expr, "depth", "product_code", "candidate"
        )
        .repartition(num_partitions, "product_code", "part")
        .groupBy("product_code", "part", "depth", "candidate")
        .agg(F.expr("-count(*) / (max(summed) - count(*)) AS distance"))
    )
    pages = (
        keep_nearest(keep_nearest(distances, "product_code, part"), "product_code")
        .groupBy("product_code", F.expr(f"int((place - 1) div {PAGE_SIZE}) AS page"))
        .agg(F.expr("sort_array(collect_list(struct(distance, candidate))) AS closest"))
    )
    return materializer(pages, "neighbours")


def select_additions(lists: DataFrame, pages: DataFrame, slots: int) -> DataFrame:
    """For each list, select the unlisted products that are most similar to any listed product.

    Neighbours are fetched only for the entries from ``_select_candidate_entries``, and only up to
    the list's distance threshold (``bar``).
    """
    rankable_lists = repartition_by_customer(lists.filter(RANKABLE))
    listed_expr = "array_compact(map_values(product_rankings)) AS listed"
    nearest = pages.filter("page = 0").selectExpr(
        "product_code",
        "closest[0].distance AS distance",
        "closest[0].candidate AS candidate",
    )
    nearest_table = PartialBroadcastTable(
        nearest, "product_code", sample_listed_products(lists)
    )
    with_nearest = lookup_listed(
        rankable_lists, listed_products, nearest_table, ["distance", "candidate"]
    )
    page_expr = f"explode(sequence(0, int((depth - 1) div {PAGE_SIZE}))) AS page"
    page_requests = _select_candidate_entries(with_nearest, slots).selectExpr(
        "*", page_expr
    )
    within_threshold = (
        f"filter(slice(closest, 1, depth - page * {PAGE_SIZE}), one -> one <= bar)"
    )
    neighbours = lookup(
        never_broadcast(page_requests), pages, ["product_code", "page"], "inner"
    )
    unlisted_expr = f"slice(filter(closest, one -> !array_contains(listed, one.candidate)), 1, {slots:d})"
    slot_expr = (
        "row_number() OVER (PARTITION BY customer_id ORDER BY affinity DESC, candidate)"
    )
    return (
        repartition_by_customer(
            neighbours.selectExpr("customer_id", f"{within_threshold} AS closest")
        )
        .join(
            never_broadcast(rankable_lists.selectExpr("customer_id", listed_expr)),
            "customer_id",
        )
        .selectExpr("customer_id", f"inline({unlisted_expr})")
        .groupBy("customer_id", "candidate")
        .agg(F.expr("-min(distance) AS affinity"))
        .selectExpr(
            "customer_id",
            f"{slot_expr} AS slot",
            "candidate AS product_code",
            "affinity",
        )
        .filter(f"slot <= {slots:d}")
    )


def _select_candidate_entries(with_nearest: DataFrame, slots: int) -> DataFrame:
    """Return the entries that may produce an addition, with their list's ``bar`` and ``depth``.

    If the entries' nearest neighbours alone fill a list's slots, the last one selected is the
    threshold ``bar``. No addition can be further away, so entries whose nearest neighbour is beyond
    it are pruned. Otherwise the threshold admits every neighbour.
    """
    entry_expr = "struct(struct(distance, candidate) AS neighbour, product_code)"
    sorted_entries = f"sort_array(collect_list({entry_expr}) FILTER (WHERE candidate IS NOT NULL)) AS firsts"
    last_selected = (
        f"get(array_except(firsts.neighbour.candidate, listed), {slots - 1:d})"
    )
    return (
        repartition_by_customer(with_nearest)
        .groupBy("customer_id")
        .agg(F.collect_list("product_code").alias("listed"), F.expr(sorted_entries))
        .selectExpr(
            "*",
            f"int(array_position(firsts.neighbour.candidate, {last_selected})) AS cut",
        )
        .selectExpr(
            "customer_id",
            f"size(listed) + {slots - 1:d} AS depth",
            "coalesce(get(firsts, cut - 1).neighbour, struct(0D distance, '' candidate)) AS bar",
            "slice(firsts.product_code, 1, coalesce(cut, size(firsts))) AS contenders",
        )
        .selectExpr(
            "customer_id", "depth", "bar", "explode_outer(contenders) AS product_code"
        )
    )


def extend_lists(lists: DataFrame, additions: DataFrame) -> DataFrame:
    """Append the output of ``select_additions`` after each list's last position, in slot order."""
    additions_by_customer = additions.groupBy("customer_id").agg(
        F.expr("map_from_entries(collect_list(struct(slot, product_code))) AS new")
    )
    appended = "map_concat(product_rankings, transform_keys(new, (slot, product) -> last + slot))"
    return (
        lists.selectExpr("*", "array_max(map_keys(product_rankings)) AS last")
        .join(additions_by_customer, "customer_id", "left")
        .selectExpr(
            "customer_id", f"coalesce({appended}, product_rankings) AS product_rankings"
        )
    )
