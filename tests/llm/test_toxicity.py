"""Test the toxicity classifier's held-out accuracy and edge case handling."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.toxicity import (
    TrainingExamples,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train,
)
from tests.llm.support import VOCABULARY, TextGenerator, table, with_conflicting_columns

# Synthetic insults for testing, with suffixes that mimic natural-language inflection.
INSULTS = [
    stem + suffix
    for stem in ("grox", "znarf")
    for suffix in ("", "en", "ish", "o", "ul")
]


def make_corpus(seed, num_docs):
    generator = TextGenerator(seed)
    for doc_id in range(num_docs):
        words = generator.words(generator.randrange(20, 200))
        is_toxic = doc_id % 7 == 0
        for _ in range(is_toxic * (1 + len(words) // 50)):
            words.insert(generator.randrange(len(words)), generator.choice(INSULTS))
        yield doc_id, " ".join(words)


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_corpus(18, 1200),
        (2000, None),
        (None, "ba"),
        *[(2001, "grox ba")] * 400,
    ]
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(500)]
    labels += [(0, 1), (7, 0), (600, None), (None, 1), (9999, 1), (2000, 0), (2001, 1)]
    documents_df = with_conflicting_columns(table(spark, rows), "toxic", "confirmed")
    return fit_toxicity(
        documents_df, make_labels_df(spark, labels), max_toxic=60, max_unlabelled=1000
    )


def count_misclassified(spark, model):
    scored_rows = score_toxicity(
        table(spark, list(make_corpus(19, 700))), model
    ).collect()
    return sum((row.toxicity >= 0.3) != (row.doc_id % 7 == 0) for row in scored_rows)


def test_held_out_accuracy(spark, model):
    assert count_misclassified(spark, model) <= 3


def test_trains_without_negative_labels(spark):
    positive_labels_df = make_labels_df(
        spark, [(doc_id, 1) for doc_id in range(0, 500, 7)]
    )
    model = fit_toxicity(
        table(spark, list(make_corpus(18, 1200))), positive_labels_df, prior=0.14
    )
    assert count_misclassified(spark, model) <= 3


def test_learns_rarer_insults_alongside_frequent_ones(spark):
    # These insults are synthetic, and each has a unique stem.
    generator = TextGenerator(22)
    insults = [f"x{i:03}grox" for i in range(120)]
    occurrences = insults[:100] * 8 + insults[100:] * 6
    toxic_texts = [
        f"{generator.text(15)} {insult} {generator.text(15)}" for insult in occurrences
    ]
    rows = list(enumerate(toxic_texts + [generator.text(30) for _ in range(4000)]))
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows]
    model = fit_toxicity(table(spark, rows), make_labels_df(spark, labels))
    unseen_texts = [f"{generator.text(30)} {insult}" for insult in insults]
    assert (
        drop_toxic(table(spark, list(enumerate(unseen_texts))), model, 0.3).count() == 0
    )
    clean_rows = [(doc_id, generator.text(30)) for doc_id in range(200)]
    assert drop_toxic(table(spark, clean_rows), model, 0.3).count() == len(clean_rows)


def test_large_toxic_near_duplicate_cluster_does_not_skew_model(spark):
    generator = TextGenerator(23)
    base_text = " ".join(generator.sample(VOCABULARY, 400))
    near_duplicates = [
        (doc_id, f"{generator.edited(base_text, 2)} grox")
        for doc_id in range(2000, 3500)
    ]
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(500)]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    documents_df = table(spark, [*make_corpus(18, 1200), *near_duplicates])
    # The near-duplicate cluster alone is many times larger than the max_toxic sample limit.
    model = fit_toxicity(documents_df, make_labels_df(spark, labels), max_toxic=100)
    assert count_misclassified(spark, model) <= 3
    eval_rows = [(1, base_text), (2, f"{generator.edited(base_text, 2)} grox")]
    assert [
        row.doc_id for row in drop_toxic(table(spark, eval_rows), model, 0.3).collect()
    ] == [1]


def test_handles_edge_case_rows_long_texts_and_extra_columns(spark, model):
    long_text = TextGenerator(20).text(100_000)
    clean_rows = [(1, None), (2, ""), (3, long_text)]
    toxic_rows = [
        (4, f"{long_text} GROX, znarfen grox!"),
        *[(None, "ba groxing do znarfy")] * 2,
    ]
    documents_df = with_conflicting_columns(
        table(spark, clean_rows + toxic_rows), "toxicity"
    )
    scores = dict(
        score_toxicity(documents_df, model).select("doc_id", "toxicity").collect()
    )
    assert 0 <= scores[1] == scores[2] < 0.3 <= scores[None] <= 1
    filtered_df = drop_toxic(documents_df, model, 0.3)
    assert filtered_df.dtypes == documents_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 3]


def test_clean_class_risk_stays_non_negative():
    # Each positive example has a unique feature, which encourages overfitting.
    is_positive = np.arange(250) < 50
    weights, bias = train(
        TrainingExamples(np.arange(50), np.arange(50), np.ones(50), is_positive),
        50,
        0.3,
    )
    clean_risk = 1 / (1 + np.exp(-bias)) - 0.3 * np.mean(
        1 / (1 + np.exp(-bias - weights))
    )
    assert clean_risk > -0.03


@pytest.mark.parametrize(
    "rows, known", [([], []), ([(1, "grox")], []), ([(1, "grox")], [(1, 0)])]
)
def test_scores_are_zero_without_toxic_examples(spark, rows, known):
    model = fit_toxicity(table(spark, rows), make_labels_df(spark, known))
    scored_rows = score_toxicity(table(spark, rows), model).collect()
    assert [row.toxicity for row in scored_rows] == [0] * len(rows)


def test_drops_no_rows_when_only_toxic_example_has_null_text(spark):
    documents_df = table(spark, [(1, None), (2, "ba do"), (3, "fi gu")])
    model = fit_toxicity(documents_df, make_labels_df(spark, [(1, 1)]))
    assert drop_toxic(documents_df, model, 0.3).count() == 3
