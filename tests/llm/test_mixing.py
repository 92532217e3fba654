"""Test source mixing: per-source targets, unbiased shard sampling and text reconstruction."""

import statistics
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shelfrank.llm import mixing
from shelfrank.llm.mixing import materialize_mix, plan_mix, split_quotas
from shelfrank.llm.queries import cycling_weights
from shelfrank.session import session_settings
from tests.llm.support import (
    WORD_PATTERN,
    TextGenerator,
    to_sorted_tuples,
    table,
    with_conflicting_columns,
)

TEXT_GENERATOR = TextGenerator(13)
SOURCES = ["web"] * 12 + ["Books"] * 4 + ["news", "news", "é", None]
ROWS = [
    (
        n,
        TEXT_GENERATOR.choice(SOURCES),
        TEXT_GENERATOR.text(TEXT_GENERATOR.randrange(90)),
    )
    for n in range(200)
]
ROWS += [
    (200, "web", f" \n{TEXT_GENERATOR.text(3000)}\t"),
    (201, "web", None),
    (202, "void", " "),
]
ROWS += [
    (203, "tiny", "two\n\nwords"),
    (None, "news", "no id"),
    *[(204, "é", "said twice")] * 2,
]
OPTIONS = {"block_words": 32, "shard_blocks": 35}


def documents(spark, rows=ROWS):
    return table(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())


def expected_targets():
    sizes = Counter()
    for _, source, text in ROWS:
        sizes[source] += len(WORD_PATTERN.findall(text or ""))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def mixed(spark):
    documents_df = with_conflicting_columns(documents(spark), "target", "pieces")
    mix = plan_mix(documents_df, cycling_weights(), **OPTIONS)
    return mix.documents.collect(), materialize_mix(documents_df, mix).collect()


def test_each_source_meets_its_target(mixed):
    report, _ = mixed
    sampled_words = Counter()
    for row in report:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size
    assert Counter(row.doc_id for row in report) == Counter(row[0] for row in ROWS)
    assert {row.source: row.target for row in report} == pytest.approx(
        expected_targets()
    )
    assert dict(sampled_words) == pytest.approx(expected_targets(), abs=0.5)
    assert (
        max(
            Counter(
                row.source for row in report if row.taken % (row.size or 1)
            ).values()
        )
        == 1
    )


def test_chunks_reconstruct_original_texts(mixed):
    report, chunks = mixed
    reconstructed = defaultdict(str)
    word_counts = Counter()
    texts = {row[0]: row[2] for row in ROWS}
    for chunk in sorted(chunks, key=lambda chunk: chunk.first_word):
        assert len(WORD_PATTERN.findall(chunk.text)) == chunk.n_words
        word_counts[chunk.doc_id] += chunk.n_words
        reconstructed[chunk.doc_id, chunk.epoch] += chunk.text
    for row in (row for row in report if row.doc_id != 204 and row.size):
        assert word_counts[row.doc_id] == row.taken
        for epoch in range(row.taken // row.size):
            assert reconstructed[row.doc_id, epoch] == texts[row.doc_id]
    assert word_counts[204] == sum(row.taken for row in report if row.doc_id == 204) > 4


def test_shards_are_balanced_and_contain_full_blocks_in_order(mixed):
    _, chunks = mixed
    block_sizes, last_positions = Counter(), {}
    for chunk in chunks:
        assert chunk.offset == block_sizes[chunk.shard, chunk.position]
        assert chunk.position - last_positions.get(chunk.shard, 0) in (0, 1)
        block_sizes[chunk.shard, chunk.position] += chunk.n_words
        last_positions[chunk.shard] = chunk.position
    assert (
        len(last_positions) > 8
        and max(last_positions.values()) - min(last_positions.values()) <= 1
    )
    assert sum(size != 32 for size in block_sizes.values()) <= len(expected_targets())


def test_mix_is_deterministic_regardless_of_partitioning(spark, mixed):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        df = documents(spark, ROWS[::-1]).coalesce(1)
        actual = materialize_mix(
            df, plan_mix(df, cycling_weights(), **OPTIONS)
        ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(mixed[1])


def test_quotas_are_exact_disjoint_and_hypergeometric(spark):
    quotas = [60_000, 0, 30_000, 10_000]
    num_shards = 500
    blocks_per_shard = 200
    sources_df = table(
        spark, list(enumerate(quotas)), source_no=pa.int32(), blocks=pa.int64()
    )
    allocations = (
        split_quotas(sources_df, sum(quotas), num_shards, seed=1)
        .orderBy("shard")
        .collect()
    )
    shard_totals, source_totals = Counter(), Counter()
    for allocation in allocations:
        assert allocation.first == source_totals[allocation.source_no]
        shard_totals[allocation.shard] += allocation.quota
        source_totals[allocation.source_no] += allocation.quota
    assert shard_totals == dict.fromkeys(range(num_shards), blocks_per_shard)
    assert [source_totals[source_no] for source_no in range(4)] == quotas
    for source_no in (0, 2, 3):
        fraction = quotas[source_no] / sum(quotas)
        variance = statistics.variance(
            a.quota for a in allocations if a.source_no == source_no
        )
        assert variance == pytest.approx(
            blocks_per_shard * fraction * (1 - fraction), rel=0.2
        )


def test_targets_from_explicit_weights_are_capped_by_max_repeats(spark):
    mix = plan_mix(documents(spark), {"news": 1, None: 0.5}, share=5, max_repeats=1.5)
    for row in mix.documents.collect():
        assert row.target == (
            1.5 * row.source_size if row.source in ("news", None) else 0
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    mix = plan_mix(documents(spark, rows), cycling_weights())
    assert to_sorted_tuples(mix.documents.collect()) == [(1, None, 0, 0, 0.0, 0)] * len(
        rows
    )
    assert materialize_mix(documents(spark, rows), mix).collect() == []


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        plan_mix(documents(spark), cycling_weights())
