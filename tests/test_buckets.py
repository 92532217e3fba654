"""Test rounds on a shop large enough to use bucketed tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shelfrank.jobs import JOBS
from shelfrank.session import session_settings
from shelfrank.sources import shop
from shelfrank.sources.store import Store
from tests.support.compare import assert_same_rows, get_physical_plan, collect_tuples


@pytest.fixture
def shuffled(spark, odd_dir, store_dir, expected, monkeypatch):
    """Provide a job runner that checks results and returns shuffled columns per bucketed table."""
    monkeypatch.setattr(shop, "MIN_LISTS_PER_BUCKET", 1)
    columns = []
    original_save = DataFrameWriter.saveAsTable

    def save_spy(writer, *args, **kwargs):
        columns.append(
            " ".join(
                re.findall(
                    r"\) Exchange\nInput.*?: (.*)", get_physical_plan(writer._df)
                )
            )
        )
        original_save(writer, *args, **kwargs)

    def run_job(name):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "150"}):
            result = collect_tuples(JOBS[name](spark, odd_dir, store_dir))
        assert_same_rows(result, getattr(expected, name)())
        return columns

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_spy)
    return run_job


def test_backfill_shuffles_lists_models_and_customers_only_once(shuffled):
    shuffled_columns = shuffled("backfill_daily_rounds")
    assert len(shuffled_columns) > 4
    assert [
        i
        for i, columns in enumerate(shuffled_columns)
        if "norm_offline_atv#" in columns
    ] == [0]
    assert [
        i
        for i, columns in enumerate(shuffled_columns)
        if "product_rankings#" in columns
    ] == [1]
    assert [i for i, columns in enumerate(shuffled_columns) if "a_i#" in columns] == [2]


@pytest.mark.parametrize("name", ["run_round", "round_resume"])
def test_learning_phase_does_not_reshuffle_lists_or_clicks(shuffled, name):
    click_columns, *_, learning_columns = shuffled(name)
    assert "clicks#" in click_columns
    assert not re.search(r"\b(clicks|product_rankings)#", learning_columns)


def test_learning_from_requests_does_not_read_lists_table(shuffled, monkeypatch):
    monkeypatch.delattr(shop.Shop, "lists")
    assert shuffled("learn_from_requests") == []


def test_bucketed_tables_persist_across_sessions_as_plain_parquet(spark, tmp_path):
    store_path = str(tmp_path / "the shop's store")
    df = spark.range(50).selectExpr("nullif(string(id % 20), '0') AS key", "id")
    tables_before = spark.catalog.listTables()
    Store(spark, store_path).publish("fill", replace={"rows": df}, buckets=3)
    assert spark.catalog.listTables() == tables_before

    store = Store(spark.newSession(), store_path)
    counts_df = store.read("rows").groupBy("key").count()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert dict(counts_df.collect()) == dict(df.groupBy("key").count().collect())
    parquet_df = spark.read.parquet(f"{store_path}/{store.location('rows')}")
    assert_same_rows(collect_tuples(parquet_df), collect_tuples(df))
