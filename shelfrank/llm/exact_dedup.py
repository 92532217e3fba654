"""Exact deduplication that keeps highly frequent texts (hot keys) out of the shuffle.

A Misra-Gries summary finds candidate heavy-hitter digests. One exact aggregation verifies them and
selects their canonical rows, which are broadcast so that hot keys are joined without a shuffle.
All remaining digests are known to be infrequent and go through a regular shuffle.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.columns import WHITE_SPACE, or_empty
from shelfrank.operators.skew import lookup
from shelfrank.sources.files import materialize

# Number of counters per summary, which also caps the number of broadcast digests.
DEFAULT_COUNTERS = 4095

# Number of inputs (rows, or counters of earlier summaries) that a summary merges per counter.
FAN_IN = 4


def mark_exact_duplicates(
    documents: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty.
    Each group keeps its longest text, with ties broken by smallest doc_id (nulls last). Identical
    rows are all counted, and exactly one row per group is marked ``kept``. Empty input gives empty
    output, and columns other than doc_id and text are ignored.
    """
    return _flag_duplicates(documents, ["doc_id"], num_counters).select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged."""
    return (
        _flag_duplicates(documents, documents.columns, num_counters)
        .filter("kept")
        .select("row.*")
    )


def find_heavy_hitters(df: DataFrame, row_count: int, num_counters: int) -> DataFrame:
    """Return at most ``num_counters`` candidate heavy hitters from the ``key`` column.

    Every key that occurs in more than 1/(num_counters + 1) of the rows is included. Rows are
    summarised in ``row_no`` ranges and the summaries are tree-merged, which preserves the
    single-pass guarantee (Agarwal et al., "Mergeable summaries", 2012).
    """
    rows_per_part = FAN_IN * (num_counters + 1)
    summaries = _merge_summaries(
        df.selectExpr(f"row_no div {rows_per_part} AS part", "key", "1L AS weight"),
        num_counters,
    )
    num_parts = max(math.ceil(row_count / rows_per_part), 2)
    while num_parts > 1:
        num_parts = math.ceil(num_parts / FAN_IN**4)
        regrouped = summaries.withColumn("part", F.pmod(F.xxhash64("part"), num_parts))
        summaries = _merge_summaries(regrouped, num_counters)
    return summaries.select("key")


def _merge_summaries(weights: DataFrame, num_counters: int) -> DataFrame:
    """Per part, sum weights by key, subtract the (num_counters + 1)th largest and keep positives."""
    totals = (
        weights.repartition("part")
        .groupBy("part", "key")
        .agg(F.sum("weight").alias("weight"))
    )
    weight_window = (
        Window.partitionBy("part")
        .orderBy(F.desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.zeroifnull(
        F.nth_value("weight", num_counters + 1).over(weight_window)
    )
    return totals.withColumn("weight", F.col("weight") - decrement).filter("weight > 0")


def _digest(text: Column) -> Column:
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text
    )
    return F.sha2(normalized, 256)


def _select_canonical_rows(df: DataFrame) -> DataFrame:
    sort_key = F.struct(
        -F.col("characters"), F.isnull("row.doc_id"), "row.doc_id", "row_no"
    )
    return (
        df.groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), F.min(sort_key).alias("best"))
        .selectExpr(
            "text_sha256",
            "group_size",
            "best.doc_id AS keep_id",
            "best.row_no AS keep_no",
        )
    )


def _flag_duplicates(
    documents: DataFrame, passthrough_cols: Sequence[str], num_counters: int
) -> DataFrame:
    # Materialize so that texts are hashed only once and row numbers are stable across task retries.
    hashed = materialize(
        documents.select(
            F.struct(*(f"`{name}`" for name in passthrough_cols)).alias("row"),
            F.monotonically_increasing_id().alias("row_no"),
            F.length(or_empty("text")).alias("characters"),
            _digest(or_empty("text")).alias("text_sha256"),
        ),
        "digests",
    )
    row_count = hashed.count()
    keyed = hashed.withColumn("key", F.xxhash64("text_sha256"))
    candidate_keys = F.broadcast(find_heavy_hitters(keyed, row_count, num_counters))
    verified = _select_canonical_rows(
        keyed.join(candidate_keys, "key", "left_semi")
    ).filter(F.col("group_size") > max(1, row_count // (num_counters + 1)))
    heavy_hitters = F.broadcast(materialize(verified, "heavy-digests"))

    non_skewed = hashed.join(heavy_hitters, "text_sha256", "left_anti")
    shuffle_joined = lookup(
        non_skewed, _select_canonical_rows(non_skewed), ["text_sha256"], "inner"
    )
    combined = hashed.join(heavy_hitters, "text_sha256").unionByName(shuffle_joined)
    return combined.withColumn("kept", F.col("row_no") == F.col("keep_no"))
