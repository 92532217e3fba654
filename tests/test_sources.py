"""Tests for reading declared tables, publishing steps, and scratch table storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from shelfrank.jobs import JOBS
from shelfrank.sources.files import (
    HadoopFolder,
    materialize,
    new_scratch_uri,
    scratch_table,
)
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import (
    BACKLOG_THRESHOLD,
    Store,
    StoreConflictError,
    observe_sums,
)
from shelfrank.sources.tables import (
    MINIMAL_EVENTS,
    CATALOG,
    CUSTOMERS,
    EVENTS,
    LISTS,
    MODELS,
    InvalidTableError,
    read_table,
    with_row_id,
)
from tests.support.compare import assert_same_rows, read_logged_metrics, collect_tuples
from tests.support.made_up import (
    generate_edge_case_tables,
    write_parquet_file,
    write_tables,
)


def pairs(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(repr, rows))} AS t(key, value)")


class TestReading:
    @pytest.mark.parametrize(
        "columns, complaint",
        [
            ({"product_code": "string"}, "lacks the column norm_global_popularity"),
            (
                CATALOG.columns | {"product_code": "int"},
                "product_code is int, expected string",
            ),
        ],
    )
    def test_rejects_invalid_schema(self, spark, tmp_path, columns, complaint):
        write_parquet_file(
            tmp_path / f"{CATALOG.name}.parquet", replace(CATALOG, columns=columns), []
        )
        with pytest.raises(InvalidTableError, match=complaint):
            read_table(spark, str(tmp_path), CATALOG)

    def test_drops_extra_columns(self, spark, tmp_path):
        extended_table = replace(CATALOG, columns={"note": "string"} | CATALOG.columns)
        write_parquet_file(
            tmp_path / f"{CATALOG.name}.parquet",
            extended_table,
            [("new", "tea", 0.5, 1.0)],
        )
        assert collect_tuples(read_table(spark, str(tmp_path), CATALOG)) == [
            ("tea", 0.5, 1.0)
        ]

    def test_duplicate_key_fails_validation(self, spark, tmp_path, store_dir):
        data_dir = write_tables(
            tmp_path, user_product_rankings=[("c1", []), ("c1", None)]
        )
        with pytest.raises(
            InvalidTableError, match="user_product_rankings has several rows .* 'c1'"
        ):
            JOBS["validate_inputs"](spark, data_dir, store_dir)
        assert Store(spark, store_dir).tables() == []

    def test_reads_tables_from_catalog(self, spark, odd_dir, expected):
        spark.sql("CREATE DATABASE shop")
        for table in (LISTS, EVENTS):
            read_table(spark, odd_dir, table).write.saveAsTable(f"shop.{table.name}")
        assert (
            "row_id" in with_row_id(read_table(spark, "catalog:shop", EVENTS)).columns
        )
        actual_df = JOBS["cascade_rewards"](spark, "catalog:shop")
        assert_same_rows(collect_tuples(actual_df), expected.cascade_rewards())

    def test_round_runs_on_views(self, spark, odd_dir, expected):
        spark.sql("CREATE DATABASE mapped")
        for table in (LISTS, EVENTS, CUSTOMERS, MODELS):
            parquet_source = f"parquet.`{odd_dir}/{table.name}.parquet`"
            spark.sql(
                f"CREATE VIEW mapped.{table.name} AS SELECT * FROM {parquet_source}"
            )
        for job_name in "run_round", "click_sequences":
            actual_df = JOBS[job_name](spark, "catalog:mapped")
            assert_same_rows(collect_tuples(actual_df), getattr(expected, job_name)())

    def test_round_accepts_minimal_event_schema(self, spark, tmp_path, expected):
        data_dir = write_tables(tmp_path, **generate_edge_case_tables())
        minimal_events = [
            event[1:3] for event in generate_edge_case_tables()[EVENTS.name]
        ]
        write_parquet_file(
            tmp_path / f"{EVENTS.name}.parquet", MINIMAL_EVENTS, minimal_events
        )
        actual_df = JOBS["run_round"](spark, data_dir, bare_events=True)
        assert_same_rows(collect_tuples(actual_df), expected.run_round())
        actual_df = JOBS["publish_named_tables"](spark, data_dir)
        assert_same_rows(collect_tuples(actual_df), expected.publish_named_tables())

    def test_views_show_latest_published_version(self, spark, odd_dir, store_dir):
        shop = Shop(spark, odd_dir, store_dir)
        shop.store.publish(
            "trim", replace={LISTS.name: shop.lists.filter("customer_id = 'single'")}
        )
        shop.create_views(LISTS)
        assert collect_tuples(spark.sql("SELECT * FROM user_product_rankings")) == [
            ("single", {2: "P4"})
        ]


class TestStore:
    def test_completed_step_is_not_reapplied(self, spark, store_dir):
        for step, value in ("a", 1), ("b", 2), ("a", 3):
            Store(spark, store_dir).publish(
                step, append={"t": pairs(spark, (step, value))}
            )
        assert sorted(collect_tuples(Store(spark, store_dir).read("t"))) == [
            ("a", 1),
            ("b", 2),
        ]

    def test_failed_step_leaves_tables_unchanged(self, spark, store_dir):
        store = Store(spark, store_dir)
        store.publish("first", replace={"t": pairs(spark, ("a", 1))})
        failing_df = spark.range(9).selectExpr(
            "if(id = 8, raise_error('disk full'), id) AS id"
        )
        with pytest.raises(Exception, match="disk full"):
            store.publish(
                "second", replace={"t": pairs(spark, ("a", 2)), "u": failing_df}
            )
        reopened = Store(spark, store_dir)
        assert not reopened.finished("second")
        assert reopened.tables() == ["t"]
        assert collect_tuples(reopened.read("t")) == [("a", 1)]

    def test_replaced_snapshot_stays_readable_and_is_reported_unused(
        self, spark, store_dir
    ):
        store = Store(spark, store_dir)
        store.publish("first", replace={"t": pairs(spark, ("a", 1))})
        snapshot_df = store.read("t")
        store.publish(
            "second", replace={"t": snapshot_df.selectExpr("key", "value + 1 AS value")}
        )
        (unused_dir,) = store.unused_folders()
        assert collect_tuples(store.read("t")) == [("a", 2)]
        assert (
            collect_tuples(snapshot_df)
            == collect_tuples(spark.read.parquet(unused_dir))
            == [("a", 1)]
        )

    def test_publishing_previous_snapshot_rolls_back_step(self, spark, store_dir):
        store = Store(spark, store_dir)
        store.publish("good", replace={"t": pairs(spark, ("a", 1))})
        store.publish("bad", patch={"t": pairs(spark, ("a", 2), ("b", 2))})
        store.publish(
            "undo", replace={"t": Store(spark, store_dir, before="bad").read("t")}
        )
        assert collect_tuples(Store(spark, store_dir).read("t")) == [("a", 1)]

    def test_writes_to_different_tables_do_not_conflict(self, spark, store_dir):
        first_writer = Store(spark, store_dir)
        stale_writer = Store(spark, store_dir)
        first_writer.publish("quick", replace={"t": pairs(spark, ("a", 1))})
        stale_writer.publish("slow", replace={"u": pairs(spark, ("a", 2))})
        assert Store(spark, store_dir).tables() == stale_writer.tables() == ["t", "u"]

    def test_stale_write_to_same_table_raises_conflict(self, spark, store_dir):
        first_writer = Store(spark, store_dir)
        stale_writer = Store(spark, store_dir)
        first_writer.publish("quick", replace={"t": pairs(spark, ("a", 1))})
        with pytest.raises(StoreConflictError, match="another job changed t"):
            stale_writer.publish("slow", replace={"t": pairs(spark, ("a", 2))})
        assert collect_tuples(Store(spark, store_dir).read("t")) == [("a", 1)]

    def test_latest_patch_takes_precedence(self, spark, store_dir):
        expected_values = {"always": -1, "never": -1}
        Store(spark, store_dir).publish(
            "whole", replace={"t": pairs(spark, *expected_values.items())}
        )
        for version in range(6):
            updates = {"always": version, f"only {version}": version}
            patch_df = pairs(spark, *updates.items())
            Store(spark, store_dir).publish(str(version), patch={"t": patch_df})
            expected_values |= updates
            actual_df = Store(spark, store_dir).read("t")
            assert sorted(collect_tuples(actual_df)) == sorted(expected_values.items())

    def test_long_commit_log_is_read_in_bulk(self, spark, store_dir, monkeypatch):
        store = Store(spark, store_dir)
        steps = [f"batch/{n}" for n in range(BACKLOG_THRESHOLD + 5)]
        store.publish("first", replace={"t": pairs(spark, ("a", 1))})
        stale_store = Store(spark, store_dir)
        for step in steps:
            store.publish(step)
        store.publish("last", append={"t": pairs(spark, ("b", 2))})

        monkeypatch.delattr(HadoopFolder, "read_text")
        assert stale_store.catch_up() == {"t"}
        assert (
            stale_store.steps("")
            == Store(spark, store_dir).steps("")
            == ["first", *steps, "last"]
        )
        assert sorted(collect_tuples(stale_store.read("t"))) == [("a", 1), ("b", 2)]
        assert Store(spark, store_dir, before="batch/3").steps("batch") == steps[:3]

    def test_task_retry_does_not_duplicate_rows_or_metrics(self, spark, store_dir):
        def fail_on_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the machine went away")

        observed_df, metrics = observe_sums(
            spark.range(100).repartition(2, "id"), rows="1"
        )
        flaky_df = observed_df.mapInArrow(fail_on_first_attempt, observed_df.schema)
        store = Store(spark, store_dir)
        store.publish("step", replace={"t": flaky_df}, figures=metrics)
        assert store.read("t").count() == 100
        assert read_logged_metrics(store) == {"step": {"rows": 100}}


class TestScratch:
    def test_materialize_writes_to_checkpoint_dir(self, spark):
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        files = materialize(spark.range(3), "numbers").inputFiles()
        assert files and all(checkpoint_dir in file for file in files)

    def test_scratch_table_deletes_only_its_own_files_on_error(self, spark):
        materialized_df = materialize(spark.range(3), "numbers")
        with pytest.raises(ZeroDivisionError), scratch_table(
            materialized_df, "numbers"
        ) as scratch_df:
            table_dir = Path(scratch_df.inputFiles()[0].removeprefix("file://")).parent
            assert table_dir.exists() and scratch_df.count() == 3
            raise ZeroDivisionError
        assert not table_dir.exists()
        assert materialized_df.count() == 3

    def test_cluster_requires_checkpoint_dir(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_uri(
                SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
            )
