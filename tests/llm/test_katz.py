"""Test the Katz backoff model against a recursive reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from shelfrank.llm import katz, shards
from shelfrank.llm.katz import KatzModel, fit_katz, good_turing_discounts, score_katz
from tests.llm.support import (
    WORD_PATTERN,
    TextGenerator,
    lower_ascii,
    table,
    with_conflicting_columns,
)

END_TOKEN = " "
TEXT_GENERATOR = TextGenerator(11)
TRAINING_TEXTS = [TEXT_GENERATOR.text(TEXT_GENERATOR.randrange(60)) for _ in range(80)]
TRAINING_TEXTS += [
    None,
    "",
    "Ba BA ba",
    "Ba BA ba",
    "always together " * 9,
    TEXT_GENERATOR.text(20_000),
]
UNSEEN_TEXTS = [
    TEXT_GENERATOR.text(40),
    "never seen before",
    "always apart",
    "É é",
    TEXT_GENERATOR.text(20_000),
]


def tokens(text):
    return [*WORD_PATTERN.findall(lower_ascii(text)), END_TOKEN]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.discounts = [
            good_turing_discounts(
                Counter(
                    c
                    for h, counts in self.after.items()
                    if len(h) == n
                    for c in counts.values()
                )
            )
            for n in range(order)
        ]
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def steps(self, text):
        padded = [END_TOKEN, *tokens(text)]
        for i in range(1, len(padded)):
            yield tuple(padded[max(i - self.order + 1, 0) : i]), padded[i]

    def seen(self, history):
        counts = self.after[history]
        discounts = self.discounts[len(history)]
        total = counts.total()
        return {
            token: (c - discounts[min(c, 6)]) / total for token, c in counts.items()
        }

    def backoff(self, history):
        seen = self.seen(history)
        lower_order_mass = (
            sum(self.chance(history[1:], token) for token in seen) if history else 0
        )
        return (1 - sum(seen.values())) / (1 - lower_order_mass)

    def chance(self, history, token):
        if token in self.seen(history):
            return self.seen(history)[token]
        return self.backoff(history) * (
            self.chance(history[1:], token) if history else 1
        )

    def row(self, text):
        unigram_counts = self.after[()]
        text_tokens = tokens(text)
        denominator = unigram_counts.total() + len(unigram_counts) + 1
        return (
            len(text_tokens),
            sum(token in unigram_counts for token in text_tokens),
            sum(
                math.log10((unigram_counts[token] + 1) / denominator)
                for token in text_tokens
            ),
            sum(math.log10(self.chance(*ngram)) for ngram in self.steps(text)),
        )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(shards, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(katz, "ONE_WAVE_BLOCKS", order + 1)
    rows = [
        *enumerate(TRAINING_TEXTS + UNSEEN_TEXTS),
        (None, "ba do"),
        (3, TRAINING_TEXTS[3]),
    ]
    training_df = with_conflicting_columns(
        table(spark, list(enumerate(TRAINING_TEXTS))), "n"
    )
    documents_df = with_conflicting_columns(table(spark, rows), "score")
    actual = score_katz(documents_df, fit_katz(training_df, order)).collect()
    reference = ReferenceKatzModel(TRAINING_TEXTS, order)
    texts = dict(rows)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, *values in actual:
        assert values == pytest.approx(reference.row(texts[doc_id]), rel=1e-9)


def test_counts_every_occurrence_of_duplicate_rows(spark):
    rows = [
        *enumerate(TRAINING_TEXTS[:20]),
        *[(None, "ba do ba")] * 90,
        *[(3, TRAINING_TEXTS[3])] * 2,
    ]
    documents_df = table(spark, rows)
    reference = ReferenceKatzModel([text for _, text in rows], 3)
    actual = score_katz(documents_df, fit_katz(documents_df, 3)).collect()
    texts = dict(rows)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, *values in actual:
        assert values == pytest.approx(reference.row(texts[doc_id]), rel=1e-9)


def test_next_token_probabilities_sum_to_one_after_save_and_load(spark, tmp_path):
    generator = TextGenerator(12)
    words = "a b c d e f".split()
    training_texts = [
        " ".join(generator.choices(words, range(1, 7), k=9)) for _ in range(30)
    ]
    fit_katz(table(spark, list(enumerate(training_texts))), order=3).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    for context in ("a a", "f f", "e f", "? f"):
        # Two unknown words reset the history, so every text has the same end-token probability.
        texts = [f"{context} {word} ? ?" for word in [*words, "?"]]
        scored_df = score_katz(table(spark, list(enumerate(texts))), model)
        scores = dict(scored_df.select("doc_id", "score").collect())
        reference, history = ReferenceKatzModel(training_texts, 3), tuple(
            context.split()
        )
        total_prob = reference.chance(history, END_TOKEN)
        for doc_id, text in enumerate(texts):
            other_probs = [reference.chance(*ngram) for ngram in reference.steps(text)]
            del other_probs[len(history)]
            total_prob += 10 ** scores[doc_id] / math.prod(other_probs)
        assert total_prob == pytest.approx(1, abs=1e-12)


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36, 7: 27}
    discounts = good_turing_discounts(count_of_counts)
    assert sum(count_of_counts[c] * discounts[c] for c in range(1, 6)) == pytest.approx(
        1000
    )
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.216) / (1 - 0.216))
    assert good_turing_discounts({2: 5})[1:6] == (0.5,) * 5


def test_handles_empty_input(spark):
    model = fit_katz(table(spark, []))
    assert score_katz(table(spark, []), model).collect() == []
    assert tuple(score_katz(table(spark, [(1, "any text")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
