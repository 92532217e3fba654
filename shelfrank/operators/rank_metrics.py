"""Metrics that measure the effect of re-ranking on the lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.functions.inversions import inversions
from shelfrank.functions.ordering import sort_by_position
from shelfrank.operators.click_metrics import AVG_CLICK_POSITION, CTR
from shelfrank.operators.clicks import PAIR, with_matches
from shelfrank.operators.lists import repartition_by_customer, never_broadcast
from shelfrank.operators.models import solve_models
from shelfrank.operators.ranking import select_top_candidates
from shelfrank.operators.skew import lookup


def moves(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return each entry of the old lists with its ``new_ranking`` in the stored re-ranked lists.

    Both versions contain the same products, so sorting each by product aligns their entries.
    """

    def sort_by_product(lists: DataFrame, alias: str) -> DataFrame:
        entries = "arrays_zip(map_values(product_rankings), map_keys(product_rankings))"
        typed_entries = (
            f"cast({entries} AS array<struct<product_code:string,ranking:int>>)"
        )
        return repartition_by_customer(lists).selectExpr(
            "customer_id", f"sort_array({typed_entries}) AS {alias}"
        )

    old = sort_by_product(old_lists, "old")
    new = sort_by_product(new_lists, "new")
    pairs = old.join(new, "customer_id").selectExpr(
        "customer_id", "inline(arrays_zip(old, new))"
    )
    return pairs.selectExpr("customer_id", "old.*", "new.ranking AS new_ranking")


def compute_round_outcome(ranked: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute click metrics on the re-ranked lists for each clicked product.

    New positions are contiguous, so a match's position equals the number of entries examined. A
    click on a product listed k times earns k(k + 1)/2 rewards. ``takers`` counts the customers who
    clicked the product; each one's improvement is its best old position minus its best new one.
    """
    metrics = {
        "matches": "sum(clicks)",
        "position_sum": "sum(clicks * new_ranking)",
        "rewards": "sum(clicks) * (count(*) + 1) DIV 2",
        "improvement": "bigint(min(ranking)) - min(new_ranking)",
    }
    return (
        never_broadcast(ranked)
        .join(clicks, PAIR)
        .groupBy(*PAIR)
        .agg(*(F.expr(expr).alias(name) for name, expr in metrics.items()))
        .groupBy("product_code")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.expr("count(*) AS takers"),
            F.expr("count_if(improvement > 0) AS improved"),
            F.expr("count_if(improvement < 0) AS worsened"),
        )
    )


def aggregate_round_metrics(outcome: DataFrame) -> DataFrame:
    """Aggregate ``compute_round_outcome`` to one row: rewards, CTR, position and improvement."""
    sum_cols = ("rewards", "matches", "position_sum", "improvement", "takers")
    totals = outcome.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in sum_cols),
        "count_if(improved > 0) AS improved_products",
    )
    return totals.withColumn("examinations", F.col("position_sum")).selectExpr(
        "examinations AS interactions",
        "rewards AS positive_rewards",
        CTR,
        AVG_CLICK_POSITION,
        "try_divide(improvement, takers) AS avg_improvement",
        "improved_products",
    )


def count_rows_by_stage(
    ranked: DataFrame, clicks: DataFrame, customers: DataFrame, models: DataFrame
) -> DataFrame:
    """Return one row with the row count at each stage of a round."""
    max_match_rank = (
        "max(if(matches > 0, new_ranking, 0)) OVER (PARTITION BY customer_id)"
    )
    entry_stats = (
        with_matches(ranked, clicks)
        .selectExpr("*", f"new_ranking <= {max_match_rank} AS examined")
        .groupBy("product_code")
        .agg(
            F.expr("count_if(new_ranking = 1) AS lists_led"),
            F.expr("count(*) AS entries"),
            F.expr("sum(matches) AS matches"),
            F.expr("sum(matches * new_ranking) AS examinations"),
            F.expr("bool_or(examined) AS examined"),
        )
    )
    model_flags = models.selectExpr("product_code", "true AS modelled")
    product_counts = entry_stats.join(model_flags, "product_code", "full").selectExpr(
        "lists_led AS reranked_customers",
        "entries AS scored_entries",
        "int(entries > 0 AND product_code IS NOT NULL) AS listed_products",
        "0 AS active_feature_rows",
        "int(modelled) AS model_rows",
        "0 AS cart_events",
        "matches",
        "examinations",
        "int(modelled AND examined) AS products_updated",
    )
    customer_flags = customers.selectExpr("customer_id", "1 AS active_feature_rows")
    user_counts = (
        clicks.groupBy("customer_id")
        .agg(F.expr("sum(clicks) AS cart_events"))
        .join(customer_flags, "customer_id", "left")
    )
    return product_counts.unionByName(user_counts, allowMissingColumns=True).selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in product_counts.columns)
    )


def compute_rank_changes(ranked: DataFrame) -> DataFrame:
    """Compute each list's moved entry count, mean absolute rank change and inversion count."""
    return (
        ranked.groupBy("customer_id")
        .agg(
            F.expr("int(count(*)) AS entries"),
            F.expr("int(count_if(ranking != new_ranking)) AS moved"),
            F.expr("avg(abs(bigint(ranking) - new_ranking)) AS avg_rank_change"),
            F.expr(
                "sort_array(collect_list(struct(ranking, new_ranking))).new_ranking AS moves"
            ),
        )
        .withColumn("swapped_pairs", inversions("moves"))
        .drop("moves")
    )


def explain_top_picks(
    scored_candidates: DataFrame, models: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Return each customer's top product, its term contributions c1, c2, ... and the runner-up."""
    runner_up = (
        "lead(product_code) OVER (PARTITION BY customer_id ORDER BY slot) AS runner_up"
    )
    picks = (
        select_top_candidates(scored_candidates, 2)
        .selectExpr("*", runner_up)
        .filter("slot = 1")
    )
    coefficients = solve_models(models, features).selectExpr(
        "product_code", "theta", *features.clean_product()
    )
    contributions = (
        f"coalesce(theta[{i}] * {x}, 0D) AS c{i + 1}"
        for i, x in enumerate(features.terms)
    )
    return lookup(picks, coefficients, ["product_code"]).selectExpr(
        *PAIR, "runner_up", *contributions, "uncertainty"
    )


def compute_exposure_distribution(
    lists: DataFrame, scored_entries: DataFrame, products: DataFrame, slots: int
) -> DataFrame:
    """Measure how evenly the top slots of the 'stored' and 'reranked' lists cover the products.

    The Gini index is computed without pairwise comparisons, from the number of products with lower
    and higher exposure. Those counts come from a histogram with under √(2·exposures) + 1 rows.
    """
    top_products = f"slice({sort_by_position('product_rankings')}, 1, {slots:d}).value"
    stored = lists.selectExpr(
        f"explode({top_products}) AS product_code", "1 AS stored", "0 AS reranked"
    )
    top_candidates = select_top_candidates(scored_entries, slots)
    reranked = top_candidates.selectExpr("product_code", "0 AS stored", "1 AS reranked")
    exposure = (
        stored.unionByName(reranked)
        .groupBy("product_code")
        .agg(F.expr("sum(stored) AS stored"), F.expr("sum(reranked) AS reranked"))
    )
    unpivot_expr = (
        "stack(2, 'stored', coalesce(stored, 0), 'reranked', coalesce(reranked, 0))"
    )
    histogram = (
        products.select("product_code")
        .join(exposure, "product_code", "left")
        .selectExpr(f"{unpivot_expr} AS (list_order, exposure)")
        .groupBy("list_order", "exposure")
        .agg(F.expr("count(*) AS products"))
    )
    gini_weight_expr = """
        sum(products) OVER (PARTITION BY list_order ORDER BY exposure)
        - sum(products) OVER (PARTITION BY list_order ORDER BY exposure DESC) AS lead"""

    def summary_sql(list_order: str) -> str:
        def sum_sql(expr: str) -> str:
            return (
                f"coalesce(sum({expr}) FILTER (WHERE list_order = '{list_order}'), 0)"
            )

        exposures = sum_sql("products * exposure")
        differences = sum_sql("double(products) * exposure * lead")
        return f"""struct(
            '{list_order}' AS list_order,
            {exposures} AS exposures,
            {sum_sql("if(exposure > 0, products, 0)")} AS products_shown,
            try_divide({differences}, double({sum_sql("products")}) * {exposures}) AS gini)"""

    return (
        histogram.selectExpr("*", gini_weight_expr)
        .selectExpr(
            f"array({summary_sql('stored')}, {summary_sql('reranked')}) AS summaries"
        )
        .selectExpr("inline(summaries)")
    )
