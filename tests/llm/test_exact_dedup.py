"""Tests for exact deduplication, covering both heavy hitters and infrequent keys."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shelfrank.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.support import (
    WORD_PATTERN,
    TextGenerator,
    to_sorted_tuples,
    table,
    with_conflicting_columns,
)

LONG_TEXT = TextGenerator(1).text(200_000)
ROWS = [
    *((doc_id, "a third  of all" + " " * (doc_id % 4)) for doc_id in range(100, 160)),
    *((doc_id, TextGenerator(doc_id // 2).text(8)) for doc_id in range(200, 300)),
    *[
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "\xa0"),
        (5, "A b"),
        (6, "a b"),
        (7, "ab"),
    ],
    *[
        (8, "tie 😀"),
        (9, "t ie😀"),
        (None, "ti e😀"),
        (None, "no id"),
        (10, "twice"),
        (10, "twice"),
    ],
    *[(11, LONG_TEXT), (12, LONG_TEXT + "\n"), (13, LONG_TEXT + "!")],
]


def expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(WORD_PATTERN.findall(text or ""))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(group))
    ]


@pytest.mark.parametrize("counters", [3, 4095])
def test_matches_brute_force_regardless_of_heavy_hitter_split(spark, counters):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(table(spark, ROWS), "keep_id"), counters
    )
    assert to_sorted_tuples(marked_df.collect()) == to_sorted_tuples(
        expected_dedup_rows(ROWS)
    )


def test_heavy_hitters_are_bounded_and_include_all_frequent_keys(spark):
    keys = [int(random.Random(seed).paretovariate(0.6)) for seed in range(20_000)]
    keys_df = table(spark, list(enumerate(keys)), row_no=pa.int64(), key=pa.int64())
    heavy_hitters = {
        row.key for row in find_heavy_hitters(keys_df, len(keys), 15).collect()
    }
    frequent_keys = {
        key for key, count in Counter(keys).items() if count > len(keys) / 16
    }
    assert (
        len(frequent_keys) > 1
        and frequent_keys <= heavy_hitters
        and len(heavy_hitters) <= 15
    )


def test_drop_exact_duplicates_keeps_canonical_rows_and_preserves_columns(spark):
    documents_df = with_conflicting_columns(table(spark, ROWS), "text_sha256")
    deduplicated_df = drop_exact_duplicates(documents_df)
    expected_ids = Counter(
        doc_id for doc_id, _, _, is_kept, _ in expected_dedup_rows(ROWS) if is_kept
    )
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert (
        Counter(
            row.doc_id for row in deduplicated_df.filter("kept = 'own kept'").collect()
        )
        == expected_ids
    )


def test_empty_input(spark):
    assert mark_exact_duplicates(table(spark, [])).collect() == []
