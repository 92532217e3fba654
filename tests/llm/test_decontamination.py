"""Tests for benchmark leak detection against a brute-force comparison of all windows and items."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import arrays, decontamination
from shelfrank.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    drop_leaks,
    find_leaks,
    simhashes,
)
from shelfrank.llm.words import NORMALIZED_WORD
from tests.llm.support import TextGenerator, table, with_conflicting_columns

TEXT_GENERATOR = TextGenerator(8)
BENCHMARK_ITEMS = [
    (item_id, TEXT_GENERATOR.text(length))
    for item_id, length in enumerate((14, 20, 20, 35, 60))
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def collect_leaks(df):
    return {row.doc_id: [tuple(leak) for leak in row.leaks] for row in df.collect()}


def expected_leaks(text, threshold):
    word_counts = Counter(word for _, item in BENCHMARK_ITEMS for word in item.split())

    def compute_trigram_weights(words):
        bits = [
            min(12, math.ceil(math.log2(word_counts.total() / word_counts.get(w, 1))))
            for w in words
        ]
        weights = Counter()
        for i in range(len(words) - 2):
            weights[tuple(words[i : i + 3])] += sum(bits[i : i + 3])
        return weights

    word_matches = list(NORMALIZED_WORD.finditer(text))
    for item_id, item in BENCHMARK_ITEMS:
        item_weights = compute_trigram_weights(item.split())
        window_size = len(item.split())
        best_match = None
        for start in range(max(len(word_matches) - window_size, 0) + 1):
            window = word_matches[start : start + window_size]
            window_weights = compute_trigram_weights(
                [word[0].casefold() for word in window]
            )
            similarity = (window_weights & item_weights).total() / (
                window_weights | item_weights
            ).total()
            if similarity >= threshold and (
                best_match is None or similarity > best_match[3]
            ):
                best_match = item_id, window[0].start(), window[-1].end(), similarity
        if best_match:
            yield best_match


def generate_edited_leaks(count, max_edits):
    generator = TextGenerator(9)
    for doc_id in range(count):
        leak = generator.edited(
            generator.choice(BENCHMARK_ITEMS)[1], generator.randint(0, max_edits)
        )
        prefix = generator.text(generator.randrange(20))
        suffix = generator.text(generator.randrange(9))
        yield doc_id, f"{prefix} {leak} {suffix}"


def test_matches_brute_force_at_max_radius(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_ENTRIES", 500)
    rows = [
        *generate_edited_leaks(60, 6),
        (60, BENCHMARK_ITEMS[4][1].rsplit(" ", 5)[0]),
        (61, BENCHMARK_ITEMS[1][1] * 3),
    ]
    result_df = find_leaks(
        table(spark, rows), make_benchmark_df(spark), MatchConfig(radius=64, blocks=16)
    )
    assert collect_leaks(result_df) == {
        doc_id: list(expected_leaks(text, 0.6)) for doc_id, text in rows
    }


def test_default_radius_has_high_recall(spark):
    rows = list(generate_edited_leaks(300, 4))
    leaks_by_doc = collect_leaks(
        find_leaks(table(spark, rows), make_benchmark_df(spark))
    )
    flagged_ids = {doc_id for doc_id, leaks in leaks_by_doc.items() if leaks}
    expected_ids = {doc_id for doc_id, text in rows if list(expected_leaks(text, 0.6))}
    assert (
        flagged_ids <= expected_ids
        and len(flagged_ids) >= 0.98 * len(expected_ids) > 100
    )


def test_hamming_index_returns_exactly_the_fingerprints_within_radius():
    rng = np.random.default_rng(1)
    fingerprints = arrays.mix64(np.arange(1, 201, dtype=np.uint64))
    lengths = np.arange(200) % 3 + 10
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: 10 + n % 7])
        for n in range(200)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    is_near = (np.bitwise_count(queries[:, None] ^ fingerprints) <= 14) & (
        lengths[:, None] == lengths
    )
    matches = HammingIndex(fingerprints, lengths, MatchConfig()).near(queries, lengths)
    assert (
        matches == set(map(tuple, np.argwhere(is_near).tolist())) and len(matches) > 100
    )


def test_simhash_is_weighted_bitwise_majority():
    word_hashes = np.array([7, 0b0011, 0b0101, 0b1001], np.uint64)
    weights = np.array([9, 1, 1, 3], np.int32)
    fingerprints = simhashes(word_hashes, weights, np.array([1, 1]), np.array([3, 4]))
    assert fingerprints.tolist() == [0b0001, 0b1001]


@pytest.mark.parametrize("index_entries", [decontamination.INDEX_ENTRIES, 2000])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, monkeypatch, index_entries
):
    monkeypatch.setattr(decontamination, "INDEX_ENTRIES", index_entries)
    item = BENCHMARK_ITEMS[0][1]
    padding = TextGenerator(10).text(150_000)
    noisy_text = "😀 “" + "!! ".join(item.upper().split()) + "”"
    halves = item[: len(item) // 2], item[len(item) // 2 :]
    rows = [
        (1, None),
        (2, ""),
        (3, noisy_text),
        (3, noisy_text),
        (None, f"{padding} {item}"),
    ]
    documents_df = with_conflicting_columns(
        table(spark, [*rows, *enumerate(halves, 4)]), "leaks"
    )
    benchmark_df = make_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[0],
            (9, item),
            (10, None),
            (11, ""),
            (12, "ba do"),
        ],
    )
    end = len(padding) + 1 + len(item)
    assert collect_leaks(
        find_leaks(documents_df.coalesce(1).orderBy("doc_id"), benchmark_df)
    ) == {
        **dict.fromkeys((1, 2, 4, 5), []),
        3: [(item_id, 3, len(noisy_text) - 1, 1.0) for item_id in (0, 9)],
        None: [(item_id, len(padding) + 1, end, 1.0) for item_id in (0, 9)],
    }
    clean_df = drop_leaks(documents_df, benchmark_df)
    assert clean_df.dtypes == documents_df.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 4, 5]


def test_partitioned_benchmark_does_not_copy_corpus(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_ENTRIES", 1000)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    long_text = TextGenerator(10).text(150_000)
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    documents_df = table(
        spark, [(1, " ".join([long_text, *(item for _, item in BENCHMARK_ITEMS)]))]
    )
    assert len(
        collect_leaks(find_leaks(documents_df, make_benchmark_df(spark)))[1]
    ) == len(BENCHMARK_ITEMS)
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert sum(file.stat().st_size for file in new_files) < len(long_text) / 20


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])]
)
def test_empty_tables(spark, rows, items):
    result_df = find_leaks(table(spark, rows), make_benchmark_df(spark, items))
    assert collect_leaks(result_df) == {doc_id: [] for doc_id, _ in rows}
