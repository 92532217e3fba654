"""Test recovery and idempotency of jobs that fail, are stopped or are rerun on the same store."""

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import pytest

from shelfrank.jobs import JOBS
from shelfrank.plans import named, phases, rounds
from shelfrank.sources.store import Store, StoreConflictError
from shelfrank.sources.tables import EVENTS, LISTS, InvalidTableError
from tests.support.by_hand import ExpectedResults
from tests.support.compare import (
    assert_same_rows,
    read_logged_metrics,
    collect_tuples,
    read_stored_lists,
)
from tests.support.made_up import (
    generate_edge_case_tables,
    write_parquet_file,
    write_tables,
)


@pytest.fixture
def run(spark, odd_dir, store_dir):
    return lambda name, **options: JOBS[name](spark, odd_dir, store_dir, **options)


def test_round_completes_exactly_once_after_learning_failure(
    spark, run, tmp_path, store_dir, expected, monkeypatch
):
    original_feedback = phases.list_feedback

    def failing_feedback(*args):
        return original_feedback(*args).filter(
            "if(rewards > 0, raise_error('disk full'), true)"
        )

    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        patched.setattr(phases, "list_feedback", failing_feedback)
        run("run_round", run_id="monday")
    assert list(read_logged_metrics(Store(spark, store_dir))) == [
        "monday/load",
        "monday/rerank",
    ]
    assert Store(spark, store_dir).tables() == [LISTS.name]

    assert_same_rows(
        collect_tuples(run("run_round", run_id="monday")), expected.run_round()
    )
    files_before = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        collect_tuples(run("run_round", run_id="monday")), expected.run_round()
    )
    assert sorted(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("name", ["backfill_daily_rounds", "cascade_rewards"])
def test_lost_shuffle_output_does_not_change_rows_or_metrics(
    spark, run, expected, no_broadcast, name
):
    """Simulate executor loss by repeatedly unregistering map outputs while the job runs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: collect_tuples(run(name)))
        for _ in range(30):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            wait([future], timeout=0.15)
    assert_same_rows(future.result(), getattr(expected, name)())


def test_missing_column_fails_round_before_any_commit(spark, tmp_path, store_dir):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables())
    write_parquet_file(
        tmp_path / f"{EVENTS.name}.parquet", replace(EVENTS, columns={"id": "int"}), []
    )
    with pytest.raises(InvalidTableError, match="lacks the column event_id"):
        JOBS["run_round"](spark, data_dir, store_dir)
    assert read_logged_metrics(Store(spark, store_dir)) == {}


@pytest.mark.parametrize("option", ["update_rule", "stop_after"])
def test_invalid_option_fails_round_before_any_commit(spark, run, store_dir, option):
    with pytest.raises(ValueError, match=option):
        run("run_round", **{option: "lats"})
    assert read_logged_metrics(Store(spark, store_dir)) == {}


@pytest.mark.parametrize("alpha", [1.0, 0.0])
def test_reports_describe_completed_round_without_rescoring(
    spark, run, odd_dir, monkeypatch, alpha
):
    expected = ExpectedResults(odd_dir)
    expected.alpha = alpha
    run("round_report", run_id="monday", alpha=7)
    run("run_round", run_id="monday", alpha=alpha)
    run("run_round", run_id="tuesday")
    monkeypatch.delattr(rounds, "score_entries")
    for name in "round_report", "round_stage_counts":
        assert_same_rows(
            collect_tuples(run(name, run_id="monday")), getattr(expected, name)()
        )
    with pytest.raises(StoreConflictError, match=f"alpha = {alpha}, not 7"):
        run("round_report", run_id="monday", alpha=7)


def write_tables_with_filtered_events(data_dir, predicate):
    tables = generate_edge_case_tables()
    return write_tables(
        data_dir, **tables | {EVENTS.name: list(filter(predicate, tables[EVENTS.name]))}
    )


def test_rejects_reused_run_id_with_different_events_or_options(
    spark, run, tmp_path, store_dir
):
    run("run_round", run_id="monday", stop_after="load")
    subset_dir = write_tables_with_filtered_events(
        tmp_path / "fewer", lambda event: event[0] % 2
    )
    with pytest.raises(StoreConflictError, match="cart_events"):
        JOBS["run_round"](spark, subset_dir, store_dir, run_id="monday")
    with pytest.raises(StoreConflictError, match="update_rule"):
        run("run_round", run_id="monday", update_rule="last")


@pytest.mark.parametrize(
    "earlier, complaint",
    [
        (lambda event: event[4].day == 7 and event[4].hour < 12, "had cart_events"),
        (lambda event: event[4].day == 8, "later days than 2025-03-07"),
    ],
)
def test_backfill_fails_instead_of_skipping_events(
    spark, run, tmp_path, store_dir, earlier, complaint
):
    JOBS["backfill_daily_rounds"](
        spark,
        write_tables_with_filtered_events(tmp_path / "earlier", earlier),
        store_dir,
    )
    with pytest.raises(StoreConflictError, match=complaint):
        run("backfill_daily_rounds")


def test_named_tables_remain_readable_after_failed_phase(
    spark, run, expected, monkeypatch
):
    options = {"namespace": "serving", "run_id": "monday"}
    original_feedback = named.list_feedback

    def failing_feedback(*args):
        return original_feedback(*args).filter(
            "if(rewards > 0, raise_error('disk full'), true)"
        )

    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        patched.setattr(named, "list_feedback", failing_feedback)
        run("publish_named_tables", **options)
    assert spark.table("serving.product_matrices").count() == len(expected.products)
    assert (
        spark.table(named.PENDING_LISTS).count() == expected.round_stage_counts()[0][0]
    )

    for _ in range(2):
        result_df = run("publish_named_tables", **options)
        assert_same_rows(collect_tuples(result_df), expected.publish_named_tables())
    assert (
        spark.table(named.PENDING_MODELS).count()
        == expected.round_stage_counts()[0][-1]
    )
    run("publish_named_tables", namespace="serving", run_id="tuesday", alpha=0.5)
    monday, tuesday = collect_tuples(
        spark.sql("SELECT * FROM serving.round_metrics ORDER BY round_id")
    )
    assert_same_rows([monday], [("monday", 1.0, *expected.round_report()[0])])
    assert tuesday[:2] == ("tuesday", 0.5)


def test_paused_backfill_resumes_from_next_day(run, expected):
    first_day, *_ = expected_rows = expected.backfill_daily_rounds()
    assert_same_rows(
        collect_tuples(run("backfill_daily_rounds", until=first_day[0])), [first_day]
    )
    assert_same_rows(collect_tuples(run("backfill_daily_rounds")), expected_rows)


@pytest.mark.parametrize(
    "name", ["round_report", "learn_and_store", "learn_with_new_products"]
)
def test_rerun_with_same_run_id_is_idempotent(run, expected, name):
    run(name, run_id="monday")
    assert_same_rows(
        collect_tuples(run(name, run_id="monday")), getattr(expected, name)()
    )


@pytest.mark.parametrize(
    "name, change",
    [
        ("initialize_models", "outcome != 'kept'"),
        ("refresh_product_features", "changed"),
        ("repair_lists", "dropped_null + dropped_unknown + dropped_repeats > 0"),
        ("upsert_rankings", "outcome = 'inserted'"),
        ("seed_untrained_models", "seeded"),
    ],
)
def test_second_run_is_noop(run, name, change):
    assert not run(name).filter(change).isEmpty()
    assert run(name).filter(change).isEmpty()


def test_reranking_all_customers_is_idempotent(spark, run, store_dir, expected):
    for run_id in "first", "second":
        run("rerank_and_store", run_id=run_id, active_only=False)
    store = Store(spark, store_dir)
    assert read_stored_lists(store) == expected.reranked(expected.lists, expected.lists)
    assert read_logged_metrics(store)["second/rerank"]["changed_lists"] == 0


def test_incremental_batches_match_full_run(spark, tmp_path, store_dir, expected):
    tables = generate_edge_case_tables()
    for batch_index in 0, 1:
        batch_tables = tables | {EVENTS.name: tables[EVENTS.name][batch_index::2]}
        data_dir = write_tables(tmp_path / f"half-{batch_index}", **batch_tables)
        models_df = JOBS["learn_and_store"](spark, data_dir, store_dir)
        reach_df = JOBS["approx_product_reach"](spark, data_dir, store_dir)
    expected_rows = [row[:-1] for row in expected.learn_and_store()]
    assert_same_rows(collect_tuples(models_df.drop("examinations")), expected_rows)
    assert sum(row.customers for row in reach_df.collect()) == len(
        expected.pair_exposure_counts()
    )


def test_round_runs_after_bootstrap_from_purchases(spark, run, store_dir):
    def read_listed_products():
        lists = read_stored_lists(Store(spark, store_dir))
        return {
            key: sorted(product for _, product in entries)
            for key, entries in lists.items()
        }

    run("bootstrap_from_purchases")
    products_before = read_listed_products()
    run("run_round", run_id="first")
    assert read_listed_products() == products_before
    assert (
        read_logged_metrics(Store(spark, store_dir))["first/learn"]["products_updated"]
        > 0
    )
