"""Test line deduplication against an all-pairs comparison, and check LSH band recall."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from shelfrank.llm import line_dedup
from shelfrank.llm.line_dedup import MinHasher, dedup_lines
from shelfrank.session import session_settings
from tests.llm.support import (
    TextGenerator,
    reference_connected_components,
    to_sorted_tuples,
    lower_ascii,
    table,
    with_conflicting_columns,
)


def make_corpus():
    generator = TextGenerator(7)
    footer = generator.text(60)
    notice = generator.text(25)
    long_line = generator.text(30_000)
    lines = [footer] * 60 + [generator.edited(footer, 1) for _ in range(50)]
    lines += [generator.edited(notice, generator.randrange(5)) for _ in range(40)]
    lines += [generator.text(generator.randrange(1, 40)) for _ in range(150)]
    lines += [
        "",
        "  ",
        "",
        "Hi",
        " hi\r",
        "HI!",
        "Été",
        "été",
        "😀" * 9,
        "😀" * 30,
        "-" * 50_000,
    ]
    lines += [long_line, generator.edited(long_line, 40)]
    generator.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    duplicate_lines = "within one text\nWithin one text\n"
    return [
        *enumerate([*texts, None, "", "\n", footer, duplicate_lines]),
        (None, f"{footer}\nits own"),
    ]


def expected_dedup_rows(rows):
    lines = [
        (row_idx, line_idx, lower_ascii(line).strip(" \t\v\f\r"))
        for row_idx, (_, text) in enumerate(rows)
        for line_idx, line in enumerate((text or "").split("\n"))
    ]
    lines = [line for line in lines if line[2]]
    shingles = [
        {line[i : i + 7] for i in range(max(len(line) - 6, 1))} for *_, line in lines
    ]
    edges = (
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if 9 * len(shingles[i] & shingles[j])
        >= 4 * (len(shingles[i]) + len(shingles[j]))
    )
    removed = {
        lines[i][:2]
        for i, root in enumerate(reference_connected_components(len(lines), edges))
        if root != i
    }
    for row_idx, (doc_id, text) in enumerate(rows):
        doc_lines = [] if text is None else text.split("\n")
        retained = [
            line
            for line_idx, line in enumerate(doc_lines)
            if (row_idx, line_idx) not in removed
        ]
        yield doc_id, text and "\n".join(retained), len(doc_lines), len(
            doc_lines
        ) - len(retained)


def test_dedup_matches_brute_force(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(line_dedup, "SIDE_LINES", 4)
    monkeypatch.setattr(line_dedup, "_MATRIX_CELLS", 1000)
    monkeypatch.setattr(line_dedup, "KEYS_AT_ONCE", 1000)
    rows = make_corpus()
    assert to_sorted_tuples(
        dedup_lines(table(spark, rows)).collect()
    ) == to_sorted_tuples(expected_dedup_rows(rows))


def test_file_count_depends_on_line_count_not_shuffle_partitions(spark, monkeypatch):
    file_counts = []
    write_parquet = DataFrameWriter.parquet

    def write_and_count_files(writer, path, **options):
        write_parquet(writer, path, **options)
        file_counts.append(len(spark.read.parquet(path).inputFiles()))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_files)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    rows = make_corpus()
    with session_settings(spark, shuffle_conf):
        actual = dedup_lines(table(spark, rows)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected_dedup_rows(rows))
    assert max(file_counts[1:]) <= spark.sparkContext.defaultParallelism


def test_handles_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "first line\nsecond"),
        (1, "first line\nsecond"),
        (1, "other"),
        (2, "second\nnew"),
    ]
    documents_df = with_conflicting_columns(table(spark, rows), "n_lines")
    result_df = dedup_lines(documents_df)
    assert result_df.columns == [*documents_df.columns, "n_removed"]
    assert to_sorted_tuples(
        result_df.select("doc_id", "text", "n_lines", "lines").collect()
    ) == [
        *[(1, "first line\nsecond", 2, "own lines")] * 2,
        (1, "other", 1, "own lines"),
        (2, "new", 2, "own lines"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " \n")]])
def test_handles_empty_input_and_blank_text(spark, rows):
    assert to_sorted_tuples(dedup_lines(table(spark, rows)).collect()) == list(
        expected_dedup_rows(rows)
    )


@pytest.mark.parametrize("shingles", [5, 20, 50, 200, 1000])
def test_lsh_recall_at_similarity_threshold(shingles):
    generator = TextGenerator(shingles)
    alphabet = "abcdefghijklmnopqrstuvwxyzé "
    lines = ["".join(generator.choices(alphabet, k=shingles + 6)) for _ in range(2000)]
    prefixes = [line[: shingles * 4 // 5 + 6] for line in lines]
    hasher = MinHasher(shingle_chars=7, bins=126)
    matches = hasher.signatures(lines) == hasher.signatures(prefixes)
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert np.mean(matches.reshape(-1, 6, 21).all(axis=1).any(axis=1)) >= 0.99
