"""Test cases small enough to verify by hand.

The single customer has features (1, 0, 0, 0) and the ranked list tea, jam, oat. The products have
features (0, 0), (1, 0) and (0, 1), so their context vectors have squared norms 1, 2 and 2.
"""

from math import sqrt

import pytest

from shelfrank.functions.context import Features
from shelfrank.jobs import JOBS
from shelfrank.operators.clicks import count_clicks
from shelfrank.operators.learning import learn, list_feedback
from shelfrank.operators.lists import list_entries
from shelfrank.operators.merge import merge
from shelfrank.operators.models import round_models, with_default_model
from shelfrank.operators.ranking import rerank
from tests.support.compare import collect_tuples
from tests.support.made_up import START_TIME, write_tables


@pytest.fixture
def run(spark, tmp_path, store_dir):
    def run_job(name, clicked=(), ranked=("tea", "jam", "oat"), **options):
        features = {"tea": (0.0, 0.0), "jam": (1.0, 0.0), "oat": (0.0, 1.0)}
        data_dir = write_tables(
            tmp_path / name,
            user_product_rankings=[("c1", list(enumerate(ranked, 1)))],
            user_features=[("c1", 1.0, 0.0, None, float("nan"))],
            product_matrices=[
                (code, *vector, None, None) for code, vector in features.items()
            ],
            add_to_cart_data=[
                (n, "c1", code, START_TIME, START_TIME)
                for n, code in enumerate(clicked)
            ],
        )
        return sorted(JOBS[name](spark, data_dir, store_dir, **options).collect())

    return run_job


def scores_by_product(rows):
    return {row.product_code: row.ucb_score for row in rows}


def test_untrained_score_is_context_norm_and_ties_break_by_product_code(run):
    top_slots = run("top_slots")
    assert [row.product_code for row in top_slots] == ["jam", "oat", "tea"]
    assert scores_by_product(top_slots) == pytest.approx(
        {"jam": sqrt(2), "oat": sqrt(2), "tea": 1}
    )


def test_click_updates_models_at_or_above_clicked_rank(run):
    scores = scores_by_product(run("learn_then_rerank", clicked=["jam"], alpha=0.25))
    assert scores == pytest.approx(
        {"tea": sqrt(1 / 2) / 4, "jam": 2 / 3 + sqrt(2 / 3) / 4, "oat": sqrt(2) / 4}
    )


@pytest.mark.parametrize(
    "rule, jam", [("sum", 4 / 5 + sqrt(2 / 5)), ("last", 2 / 3 + sqrt(2 / 3))]
)
def test_repeated_clicks_accumulate_only_under_sum_rule(run, rule, jam):
    run("learn_and_store", clicked=["jam", "jam", "not listed"], update_rule=rule)
    assert scores_by_product(run("ucb_scores"))["jam"] == pytest.approx(jam)


def test_product_listed_twice_matches_twice(run):
    counts = run(
        "pair_exposure_counts", clicked=["jam"], ranked=["jam", "tea", "jam", "oat"]
    )
    assert counts == [("c1", "jam", 3, 3), ("c1", "tea", 1, 0)]


def test_report_evaluates_click_against_reranked_list(run):
    # Oat moves from rank 3 to rank 2, behind jam.
    assert run("round_report", clicked=["oat"]) == [(2, 1, 50.0, 2.0, 1.0, 1)]


@pytest.mark.parametrize("alpha", [-1, float("nan"), float("inf")])
def test_rejects_invalid_alpha(run, alpha):
    with pytest.raises(ValueError, match="alpha"):
        run("ucb_scores", alpha=alpha)


def test_round_models_rounds_half_to_even(spark):
    model = spark.sql(
        "SELECT array(array(0.0078125D)) AS a_i, array(0.0234375D) AS b_i"
    )
    assert collect_tuples(round_models(model)) == [([[0.007812]], [0.023438])]


def test_supports_custom_features_and_key_types(spark):
    features = Features(customer=("age",), product=("price", "size"))
    lists = spark.sql(
        "SELECT 7L AS customer_id, map(1, 10L, 2, 20L) AS product_rankings"
    )
    customers = spark.sql("SELECT 7L AS customer_id, 1D AS age")
    products = spark.sql(
        "VALUES (10L, 1D, 1D), (20L, 0D, 0D) AS t(product_code, price, size)"
    )
    clicks = count_clicks(spark.sql("SELECT 7L AS user_id, 20L AS item_id"))
    feedback = list_feedback(lists, clicks, customers, features=features)
    models = learn(with_default_model(products, features), feedback, features)
    # Product 20 now scores 1/2 + sqrt(1/2), while product 10 scores only sqrt(3/4).
    entries = list_entries(rerank(lists, customers, models, features=features))
    assert collect_tuples(entries.select("ranking", "product_code")) == [
        (1, 20),
        (2, 10),
    ]


class TestMerge:
    @pytest.fixture
    def target(self, spark):
        return spark.sql(
            "VALUES (1, 'old', 'a'), (2, 'old', 'b'), (3, 'old', 'c') AS t(k, v, w)"
        )

    @pytest.mark.parametrize("insert", [True, False])
    def test_updates_matched_rows_even_with_null_source_values(
        self, spark, target, insert
    ):
        source = spark.sql(
            "VALUES (1, 'new'), (2, NULL), (4, 'new'), (NULL, 'new') AS t(k, v)"
        )
        expected_rows = [
            (1, "new", "a", "replaced"),
            (2, None, "b", "replaced"),
            (3, "old", "c", "kept"),
        ]
        expected_rows += [(4, "new", None, "inserted")] if insert else []
        assert (
            sorted(collect_tuples(merge(target, source, "k", insert=insert)))
            == expected_rows
        )

    def test_rejects_duplicate_source_keys(self, spark, target):
        source = spark.sql("VALUES (1, 'one'), (1, 'other') AS t(k, v)")
        with pytest.raises(Exception, match="several source rows have the k 1"):
            merge(target, source, "k", insert=True).collect()
