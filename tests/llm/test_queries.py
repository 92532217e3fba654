"""Test report schemas, SQL equivalence, accuracy and query plans on the sample tables."""

import hashlib
import re
from functools import cache

import duckdb
import pytest

from shelfrank.llm import queries
from shelfrank.llm.words import NORMALIZED_WORD
from tests.llm.support import table
from tests.support.compare import assert_same_rows, get_physical_plan, collect_tuples

EXPECTED_SCHEMAS = {
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string, "
    "host_words array<string>, block_chance double",
    "jaccard_classes": "doc_id bigint, n_shingles bigint, component_id bigint",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, "
    "source string",
    "exact_copies": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, "
    "text_sha256 string",
    "katz_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    "deduplicated_lines": "doc_id bigint, text string, n_lines bigint, n_removed bigint",
    "benchmark_leaks": "doc_id bigint, contaminated boolean, n_items bigint, similarity double, "
    "spans string",
    "secret_spans": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
}


@pytest.fixture(scope="module")
def report(spark, sample_dir):
    return cache(lambda name: getattr(queries, name)(spark, sample_dir))


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        for name in "documents", "labels", "pages", "benchmark":
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_report_has_expected_schema_and_one_row_per_input_row(report, database, name):
    result_df = report(name)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[name]
    key = result_df.columns[0]
    ids = database.sql(
        f"SELECT {key} FROM {'pages' if key == 'page_id' else 'documents'}"
    )
    assert_same_rows([row[:1] for row in collect_tuples(result_df)], ids.fetchall())


@pytest.mark.parametrize("name", ["exact_copies", "jaccard_classes", "katz_scores"])
def test_report_matches_reference_sql(report, database, name):
    expected = database.sql(queries.reference_sql(name))
    assert report(name).columns == expected.columns
    assert_same_rows(collect_tuples(report(name)), expected.fetchall())


def test_katz_model_outperforms_unigram_baseline_on_held_out_texts(report):
    held_out_rows = report("katz_scores").where("held_out").collect()
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_held_out_labels_have_no_effect_on_toxicity(spark, report, database, tmp_path):
    held_out_ids = [
        row.doc_id for row in report("toxicity_scores").where("held_out").collect()
    ]
    flip_labels_sql = f"SELECT doc_id, if(doc_id IN {held_out_ids}, 1 - toxic, toxic) AS toxic FROM labels"
    database.sql(flip_labels_sql).write_parquet(str(tmp_path / "labels.parquet"))
    projected_docs = database.sql("SELECT doc_id, text FROM documents")
    projected_docs.write_parquet(str(tmp_path / "documents.parquet"))
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert_same_rows(
        collect_tuples(rescored_df), collect_tuples(report("toxicity_scores"))
    )


def test_flags_exactly_the_documents_containing_benchmark_items(report, database):
    def load_normalized_texts(table_name):
        rows = database.sql(f"SELECT #1, text FROM {table_name}").fetchall()
        return {
            key: " ".join(NORMALIZED_WORD.findall(text)).casefold()
            for key, text in rows
        }

    items = load_normalized_texts("benchmark").values()
    expected_ids = {
        key
        for key, text in load_normalized_texts("documents").items()
        if any(i in text for i in items)
    }
    flagged_rows = report("benchmark_leaks").where("contaminated").collect()
    assert expected_ids and expected_ids == {row.doc_id for row in flagged_rows}


def test_digest_covers_pattern_matched_secrets(report):
    for row in report("secret_spans").collect():
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        assert len(pattern_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials used only for testing.
    text = f"😀 Token = '{'5e' * 12}' password=short API_KEY:abcdef"
    table(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35,assign:52:66"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert collect_tuples(queries.secret_spans(spark, str(tmp_path))) == [
        (1, 2, 0, 1, digest, spans)
    ]


@pytest.mark.parametrize("name", ["source_mix", "exact_copies", "secret_spans"])
def test_native_reports_run_no_python_on_executors(
    spark, sample_dir, written_plans, name
):
    plans = [
        get_physical_plan(getattr(queries, name)(spark, sample_dir)),
        *written_plans,
    ]
    assert not re.findall(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    "name", ["page_texts", "toxicity_scores", "benchmark_leaks", "secret_spans"]
)
def test_map_only_reports_do_not_shuffle(report, name):
    assert "Exchange" not in get_physical_plan(report(name))


def test_source_mix_does_not_broadcast_blocks(report):
    assert not re.search(
        r"BroadcastHashJoin.*\nLeft keys.*block#",
        get_physical_plan(report("source_mix")),
    )
