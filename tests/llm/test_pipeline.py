"""Test that each pipeline stage removes its injected bad data and preserves everything else."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, TextGenerator

TEXT_GENERATOR = TextGenerator(21)
ITEM = "\n".join(map(TEXT_GENERATOR.text, (12, 30, 4)))
BOOK = TEXT_GENERATOR.text(40_000)
CLEAN_DOCS = {
    doc_id: f"{TEXT_GENERATOR.text(60)}\n{TEXT_GENERATOR.text(70)}"
    for doc_id in range(150)
}
# "grox" is a synthetic insult used only for testing.
TOXIC_DOCS = {
    doc_id: f"{TEXT_GENERATOR.text(40)} grox {TEXT_GENERATOR.text(9)} grox"
    for doc_id in range(200, 230)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[0],
    301: f"{TEXT_GENERATOR.edited(CLEAN_DOCS[1].splitlines()[1], 1)}\nits own line",
    302: CLEAN_DOCS[2].replace("\n", " "),
    303: f"{TEXT_GENERATOR.text(50)} {ITEM.upper()} {TEXT_GENERATOR.text(50)}",
    304: f"{TEXT_GENERATOR.text(50)} {ITEM} {TEXT_GENERATOR.text(50)}",
}
EDGE_CASE_DOCS = {400: None, 401: "", 402: BOOK, None: "no id at all"}
EXTRA_COLUMNS = [*CONFLICTING_COLUMNS, "n_lines", "toxicity", "leaks"]


def write_tables(folder, rows):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")

    def to_string_array(values):
        return pa.array(values, pa.string())

    write_table(
        "documents",
        doc_id=pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        text=to_string_array([text for _, text in rows]),
        source=to_string_array(
            [("web", "news", None)[i % 3] for i in range(len(rows))]
        ),
        n_chars=pa.array([text and len(text) or None for _, text in rows], pa.int64()),
        **{name: to_string_array([name] * len(rows)) for name in EXTRA_COLUMNS},
    )
    labelled_ids = [doc_id for doc_id in (*CLEAN_DOCS, *TOXIC_DOCS) if doc_id % 2]
    write_table(
        "labels",
        doc_id=labelled_ids,
        toxic=[int(doc_id in TOXIC_DOCS) for doc_id in labelled_ids],
    )
    write_table("benchmark", item_id=[1], text=[ITEM])
    return str(folder)


@pytest.fixture
def inputs(monkeypatch):
    """Capture the input schema and rows of each stage."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def capture_and_run(spark, docs, sf_dir):
            stage_inputs[name] = docs.dtypes, docs.collect()
            return stage(spark, docs, sf_dir)

        return name, capture_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_removes_only_expected_documents(spark, tmp_path, inputs):
    input_rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS | EDGE_CASE_DOCS).items(),
        (5, CLEAN_DOCS[5]),
    ]
    chunks = corpus_pipeline.run(spark, write_tables(tmp_path, input_rows)).collect()

    schemas, stage_rows = zip(*inputs.values())
    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_rows]
    assert all(schema == schemas[0] for schema in schemas)
    assert [set(before - after) for before, after in zip(id_counts, id_counts[1:])] == [
        set(TOXIC_DOCS),
        {300},
        {302},
        {303, 304},
    ]
    retained_texts = {row.doc_id: row.text for row in stage_rows[-1]}
    assert retained_texts == CLEAN_DOCS | EDGE_CASE_DOCS | {301: "its own line"}
    assert all(row.n_chars == len(row.text) for row in stage_rows[-1] if row.text)
    assert all(row[name] == name for row in stage_rows[-1] for name in EXTRA_COLUMNS)

    expected_word_count = sum(len((row.text or "").split()) for row in stage_rows[-1])
    assert sum(chunk.n_words for chunk in chunks) == pytest.approx(
        expected_word_count, abs=2
    )
    assert all(chunk.text in retained_texts[chunk.doc_id] for chunk in chunks)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "shelfrank")
    assert not [
        *scratch_dir.glob("toxicity-*"),
        *scratch_dir.glob("lines-*"),
        *scratch_dir.glob("profiles-*"),
    ]


def test_cli_writes_one_sorted_file_per_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    texts = CLEAN_DOCS | EDGE_CASE_DOCS
    output_dir = tmp_path / "shards"
    corpus_pipeline.main(
        ["--data", write_tables(tmp_path, texts.items()), "--output", str(output_dir)]
    )

    files = list(output_dir.glob("shard=*/*.parquet"))
    assert len(files) == len({file.parent for file in files}) == 8
    word_count = 0
    for chunks in (pq.read_table(file).to_pylist() for file in files):
        assert chunks == sorted(
            chunks, key=lambda chunk: (chunk["position"], chunk["offset"])
        )
        word_count += sum(len(chunk["text"].split()) for chunk in chunks)
    expected_word_count = sum(len((text or "").split()) for text in texts.values())
    assert word_count == pytest.approx(expected_word_count, abs=2)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
