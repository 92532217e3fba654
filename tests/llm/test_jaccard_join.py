"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from concurrent.futures import ThreadPoolExecutor, wait
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest

from shelfrank.llm import arrays, jaccard_join, shards
from shelfrank.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm.support import (
    WORD_PATTERN,
    TextGenerator,
    reference_connected_components,
    to_sorted_tuples,
    lower_ascii,
    table,
    with_conflicting_columns,
)


def make_corpus():
    generator = TextGenerator(5)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "two one",
        "Été",
        "été",
        "x " * 50,
        "x " * 9,
    ]
    for length in (12, 30, 60, 200):
        base_text = generator.text(length)
        texts += [
            generator.edited(base_text, generator.randrange(1 + length // 25))
            for _ in range(25)
        ]
    revision = generator.text(150)
    for _ in range(20):
        texts.append(revision := generator.edited(revision, 2))
    # Each text is a prefix of the next, with sizes on both sides of the thresholds and band limits.
    for sizes in (
        (17, 20),
        (16, 19),
        (15, 19),
        (84, 100),
        (85, 100),
        (40, 47, 55, 64, 75, 88, 110),
    ):
        words = [f"w{len(texts)}-{i}" for i in range(120)]
        texts += [" ".join(words[: size + 3]) for size in sizes]
    shared_prefix = generator.text(80)
    long_text = generator.text(60_000)
    texts += [
        f"{shared_prefix} {generator.text(generator.randrange(1, 30))}"
        for _ in range(40)
    ]
    texts += [
        long_text,
        generator.edited(long_text, 500),
        long_text[: len(long_text) // 2] + generator.text(30_000),
    ]
    generator.shuffle(texts)
    return [
        *enumerate(texts),
        (7, texts[7]),
        (8, "the same id, another text"),
        (None, "one"),
    ]


def find_all_similar_pairs(rows, width, threshold):
    """Return each row's shingle set and the similarity of every pair that meets the threshold."""

    def build_shingles(words):
        starts = range(max(len(words) - width, 0) + bool(words))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [
        build_shingles(WORD_PATTERN.findall(lower_ascii(text))) for _, text in rows
    ]
    edges = {}
    for i, j in combinations(range(len(rows)), 2):
        if overlap := len(shingle_sets[i] & shingle_sets[j]):
            similarity = Fraction(
                overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
            )
            if similarity >= Fraction(str(threshold)):
                edges[i, j] = float(similarity)
    return shingle_sets, edges


def expected_clusters(rows, width, threshold):
    shingle_sets, edges = find_all_similar_pairs(rows, width, threshold)
    labels = reference_connected_components(len(rows), edges)
    return [
        (row[0], len(shingles), rows[label][0])
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (2, 0.5)])
def test_matches_brute_force(spark, monkeypatch, no_broadcast, width, threshold):
    monkeypatch.setattr(jaccard_join, "SIDE_SETS", 4)
    monkeypatch.setattr(shards, "BLOCK_BYTES", 150_000)
    rows = make_corpus()
    documents_df = with_conflicting_columns(
        table(spark, rows), "n_shingles", "component_id"
    )
    clusters = cluster_near_duplicates(documents_df, width, threshold).collect()
    assert to_sorted_tuples(clusters) == to_sorted_tuples(
        expected_clusters(rows, width, threshold)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SIDE_SETS", 4)
    rows = make_corpus()
    shingle_sets, edges = find_all_similar_pairs(rows, 5, 0.8)
    canonical_ids = [
        rows[shingle_sets.index(shingles) if shingles else i][0]
        for i, shingles in enumerate(shingle_sets)
    ]
    degrees = [sum(i in edge for edge in edges) for i in range(len(rows))]
    pairs = {
        (*sorted(canonical_ids[i] for i in edge), similarity)
        for edge, similarity in edges.items()
    }
    result = find_similar_pairs(table(spark, rows))
    assert to_sorted_tuples(result.pairs.collect()) == to_sorted_tuples(
        p for p in pairs if p[2] < 1
    )
    doc_ids = [doc_id for doc_id, _ in rows]
    assert to_sorted_tuples(result.documents.collect()) == to_sorted_tuples(
        zip(doc_ids, canonical_ids, degrees)
    )


def test_heavy_duplication_preserves_all_rows_and_edges(spark):
    text = TextGenerator(6).text(100)
    rows = [
        (1, f"{text} more"),
        (2, "other words"),
        *[(3, text)] * 40,
        *[(None, text)] * 30,
    ]
    documents_df = table(spark, rows)
    clusters = cluster_near_duplicates(documents_df).collect()
    assert to_sorted_tuples(clusters) == to_sorted_tuples(
        expected_clusters(rows, 5, 0.8)
    )
    expected_rows = [(1, 1, 70), (2, 2, 0), *[(3, 3, 70)] * 40, *[(None, 3, 70)] * 30]
    assert to_sorted_tuples(
        find_similar_pairs(documents_df).documents.collect()
    ) == to_sorted_tuples(expected_rows)


def test_lost_shuffle_output_does_not_change_clusters(spark):
    """Simulate executor loss by repeatedly unregistering map outputs while the job runs."""
    rows = make_corpus()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    documents_df = table(spark, rows)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: cluster_near_duplicates(documents_df).collect())
        for _ in range(30):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            wait([future], timeout=0.2)
    assert to_sorted_tuples(future.result()) == to_sorted_tuples(
        expected_clusters(rows, 5, 0.8)
    )


def test_bitmap_filter_prunes_dissimilar_sets_without_false_negatives():
    def make_row(component, start, size):
        bitmap = jaccard_join._bitmap(
            arrays.mix64(np.arange(start, start + size, dtype=np.uint64))
        )
        sizes = {"n_shingles": size, "shared": size}
        return SimpleNamespace(component=component, host=True, bitmap=bitmap, **sizes)

    rows = [
        make_row(0, 0, 500),
        make_row(1, 0, 588),
        make_row(2, 250, 500),
        make_row(3, 9000, 520),
    ]
    assert list(jaccard_join._candidate_pairs(rows, Fraction(85, 100))) == [(0, 1, 500)]


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = TextGenerator(6).text(200)
    rows = [
        (4, text),
        (2, text + " more"),
        (3, text.upper()[:20]),
        (5, None),
        (6, None),
    ]
    rows.append((None, text))
    documents_df = with_conflicting_columns(table(spark, rows), "component_id")
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert to_sorted_tuples(deduplicated_df.select("doc_id").collect()) == [
        (2,),
        (3,),
        (5,),
        (6,),
        (None,),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_or_empty_text(spark, rows):
    clusters = cluster_near_duplicates(table(spark, rows)).collect()
    assert to_sorted_tuples(clusters) == [(doc_id, 0, doc_id) for doc_id, _ in rows]
