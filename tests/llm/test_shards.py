"""Test that blocks stay small and no rows are lost when duplicates skew the input."""

from collections import Counter

from pyspark.sql import functions as F

from shelfrank.llm import shards
from tests.llm.support import table


def test_duplicate_texts_with_distinct_ids_are_balanced_across_blocks(spark):
    partitioned_df = shards.partition_into_blocks(
        table(spark, [(doc_id, "same") for doc_id in range(400)]), 4
    )
    block_sizes = Counter(row.block for row in partitioned_df.collect())
    assert block_sizes.total() == 400 and max(block_sizes.values()) < 130


def test_duplicate_rows_are_collapsed_and_fully_restored(spark, monkeypatch):
    monkeypatch.setattr(shards, "UNFOLD_ROWS", 10)
    row_counts = {
        (None, "flood"): 400,
        (None, None): 11,
        (1, "ba"): 12,
        (1, "do"): 2,
        (2, "fi"): 1,
    }
    partitioned_df = shards.partition_into_blocks(
        table(spark, list(Counter(row_counts).elements())), 4
    )
    assert sorted(row.repeats for row in partitioned_df.collect()) == sorted(
        row_counts.values()
    )

    rows = (
        shards.expand_repeats(partitioned_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in rows) == row_counts
    assert max(Counter(row.task for row in rows).values()) < 300
