"""The cascade click model: a customer reads a list from the top and stops at what they take.

A click matches every position that holds its product. Each match examines the entries at or before
that position, with reward 1 for the clicked product and 0 for the others.

``expand`` spells the examinations out. Everything else only counts them: the matches cut a list
into stretches, and all entries of a stretch are examined equally often. That work grows with the
lists and the distinct clicks, but not with how often or how deep anyone clicked.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.context import SHOP_FEATURES, Features
from shelfrank.operators.clicks import PAIR, with_matches
from shelfrank.operators.lists import (
    repartition_by_customer,
    never_broadcast,
    sample_listed_products,
    to_shown_lists,
)
from shelfrank.operators.scoring import with_customer_terms, with_product_terms
from shelfrank.operators.skew import KeySalter


def get_match_positions(shown: DataFrame, *carried: str) -> DataFrame:
    """Every place where a click can match, with the ``depth`` (entries examined) of that match."""
    entries = shown.selectExpr(
        "customer_id", *carried, "posexplode_outer(shown) AS (index, entry)"
    )
    places = entries.selectExpr(
        "customer_id",
        *carried,
        "entry.product_code",
        "entry.ranking AS click_position",
        "index + 1 AS depth",
    )
    return places.filter("product_code IS NOT NULL")


def match_clicks(
    shown: DataFrame, clicks: DataFrame, per: tuple[str, ...] = ()
) -> DataFrame:
    """The places that ``count_clicks`` hit, each with its ``matches`` and the ``rewards`` it earns.

    A product that is listed several times is rewarded at each place by its matches there and below.
    """
    at_or_below = f"row_number() OVER (PARTITION BY {', '.join([*PAIR, *per])} ORDER BY depth DESC)"
    # A filter on both sides keeps this a left join, which can never broadcast the exploded lists.
    matched = with_matches(get_match_positions(shown), clicks).filter(
        "matches * depth > 0"
    )
    return matched.selectExpr("*", f"matches * {at_or_below} AS rewards")


def get_examined_segments(
    lists: DataFrame, clicks: DataFrame, per: tuple[str, ...] = (), **aggregates: str
) -> DataFrame:
    """Per matched place, the ``stretch`` of entries down to it from below the match above.

    The stretch is examined by the matches at or below that place. ``examinations`` counts them, and
    each named SQL aggregate is taken over them as well. Clicks that differ in the ``per`` columns
    cut the list separately.
    """
    upwards = f"PARTITION BY {', '.join(['customer_id', *per])} ORDER BY depth DESC"
    running = (
        f"{aggregate} OVER ({upwards} ROWS UNBOUNDED PRECEDING) AS {name}"
        for name, aggregate in {"examinations": "sum(matches)", **aggregates}.items()
    )
    shown = to_shown_lists(repartition_by_customer(lists))
    return (
        match_clicks(shown, clicks, per)
        .selectExpr("*", *running, f"lead(depth, 1, 0) OVER ({upwards}) AS depth_above")
        .join(shown, "customer_id")
        .selectExpr(
            "customer_id",
            *per,
            "click_position",
            "matches",
            "rewards",
            "examinations",
            *aggregates,
            "slice(shown, depth_above + 1, depth - depth_above) AS stretch",
        )
    )


def explode_segments(stretches: DataFrame) -> DataFrame:
    """One row per entry of each stretch; the matches and rewards belong to its last entry."""
    entries = stretches.selectExpr("* EXCEPT (stretch)", "inline_outer(stretch)")
    return entries.selectExpr(
        "* EXCEPT (click_position, matches, rewards)",
        "if(ranking = click_position, matches, 0) AS matches",
        "if(ranking = click_position, rewards, 0) AS rewards",
        "if(ranking = click_position, matches * ranking, 0) AS position_sum",
    )


def get_examined_entries(
    lists: DataFrame, clicks: DataFrame, **aggregates: str
) -> DataFrame:
    """The entries that were looked at, with their ``examinations``, ``matches`` and ``rewards``."""
    return explode_segments(get_examined_segments(lists, clicks, **aggregates))


def aggregate_pair_feedback(lists: DataFrame, clicks: DataFrame) -> DataFrame:
    """How often each customer looked at and took each product, a null product included.

    ``matched_events`` counts a click once, however often its product is listed.
    """
    summed = ("examinations", "rewards", "matches", "position_sum")
    totals = [F.sum(name).alias(name) for name in summed]
    totals.append(F.max("matches").alias("matched_events"))
    return get_examined_entries(lists, clicks).groupBy(*PAIR).agg(*totals)


def get_last_examinations(lists: DataFrame, clicks: DataFrame) -> DataFrame:
    """Like ``examined_entries``, but with only each product's last examination.

    Examinations are ordered by click sequence, customer, matched position and examined position.
    ``clicks`` must have each pair's greatest ``click_sequence``.
    """
    last_match = "max(struct(click_sequence, click_position, product_code))"
    examination = """struct(
        last.click_sequence, customer_id, last.click_position, ranking,
        bigint(last.product_code <=> product_code) AS rewards,
        bigint(last.click_position = ranking) AS matches)"""
    return (
        get_examined_entries(lists, clicks, last=last_match)
        .groupBy("product_code")
        .agg(F.expr(f"max({examination}) AS last"))
        .select("product_code", "last.*")
        .selectExpr(
            *PAIR,
            "1L AS examinations",
            "rewards",
            "matches",
            "matches * ranking AS position_sum",
        )
    )


def explode_examinations(
    clicks: DataFrame, shown: DataFrame, lanes: KeySalter
) -> DataFrame:
    """One row per examination: the click, its ``click_position``, the entry and its ``reward``.

    ``clicks`` has one row per event and ``shown`` comes from ``shown_lists`` or ``shown_contexts``.
    Each match reads just the head of the list that it examined. ``lanes`` are those of the events'
    ``customer_id``, so that a busy account is expanded by many tasks.
    """
    own_list = ["customer_id", "lane"]
    shown = lanes.replicate(shown).repartition(*own_list)
    # With the same columns in both of their joins, the lists are shuffled only once.
    terms = [name for name in shown.columns if name not in {*own_list, "shown"}]
    return (
        lanes.spread(clicks, by="event_id")
        .join(
            never_broadcast(get_match_positions(shown, "lane", *terms)),
            [*own_list, "product_code"],
        )
        .join(shown, [*own_list, *terms])
        .withColumnRenamed("product_code", "clicked_product")
        .selectExpr("* EXCEPT (shown, depth, lane)", "inline(slice(shown, 1, depth))")
        .selectExpr("*", "int(product_code <=> clicked_product) AS reward")
    )


def build_shown_contexts(
    lists: DataFrame, customers: DataFrame, features: Features = SHOP_FEATURES
) -> DataFrame:
    """Like ``shown_lists``, with the customer's terms on each row."""
    return with_customer_terms(to_shown_lists(lists), customers, features).drop(
        "has_customer_row"
    )


def build_examination_contexts(
    clicks: DataFrame,
    lists: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    features: Features = SHOP_FEATURES,
) -> DataFrame:
    """Like ``expand``, with the whole context x of each examination.

    The product's terms are added last, so the lists are shuffled without them and entries that
    nobody looked at need none.
    """
    shown = build_shown_contexts(lists, customers, features)
    examinations = explode_examinations(clicks, shown, KeySalter(clicks, "customer_id"))
    return with_product_terms(
        examinations, products, features, sample=sample_listed_products(lists)
    )
