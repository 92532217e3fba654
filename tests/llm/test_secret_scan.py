"""Test pattern-based secret detection against Python regexes, and random-token detection accuracy."""

import random
import re
import string
import uuid

import pytest

from shelfrank.llm.secret_scan import ALPHABETS, find_secrets
from tests.llm.support import TextGenerator, table, with_conflicting_columns

# All passwords, keys and tokens in this file are fake test data.
FAKE_SECRET = "Zk8qT3vXw1Lr9BdN5sYh2GcJ7pMa4EuF"
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def expected_secret_spans(text):
    spans = [
        (match.start(group), rank, kind, match.end(group))
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def collect_secret_spans(spark, texts):
    rows = (
        find_secrets(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    return [[tuple(span) for span in row.secrets] for row in rows]


def collect_random_secrets(spark, texts):
    return [
        [text[start:end] for kind, start, end in spans if kind == "random"]
        for text, spans in zip(texts, collect_secret_spans(spark, texts))
    ]


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(14)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        "toKen",
        "=",
        " = ",
        ":",
        '"',
        "'",
    ]
    fragments += [
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "short",
        "AKIA",
        "Q7" * 4,
        "0f" * 6,
        "token=",
        "=",
    ]
    fragments += ["AKIA" + "Z2" * 7]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [None, "", "a" * 23, "a" * 24, "token=token = abcdefg", "AKIA" + "1" * 15]
    texts += [
        f"{TextGenerator(1).text(100_000)} secret: '{'5e' * 20}'",
        f"{'ab' * 12} é " * 3000,
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == [expected_secret_spans(text) for text in texts]
    assert {span[0] for spans in actual[:300] for span in spans} == set(PATTERNS)


def test_detects_random_tokens_in_every_encoding(spark):
    rng = random.Random(15)
    tokens = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in ALPHABETS
        for _ in range(60)
    ]
    detections = collect_random_secrets(spark, [f"é use {token}." for token in tokens])
    hits = [secrets == [token] for secrets, token in zip(detections, tokens)]
    assert min(sum(hits[i : i + 60]) for i in range(0, len(hits), 60)) >= 57


def test_ignores_words_identifiers_and_predictable_sequences(spark):
    rng = random.Random(16)
    nouns = "account balance factory handler request user value".split()
    texts = ["".join(word.title() for word in rng.sample(nouns, 4)) for _ in range(60)]
    texts += ["_".join(rng.sample(nouns, 4)) + "_v2" for _ in range(60)]
    texts += [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(60)]
    texts += [
        "Donaudampfschifffahrtsgesellschaft",
        "com/en/2024/05/a-long-story",
        "1234567890" * 4,
    ]
    texts += [
        string.ascii_letters + string.digits,
        string.hexdigits[:16] * 2,
        "A1" * 30_000,
    ]
    assert sum(map(bool, collect_random_secrets(spark, texts))) == 0


def test_detects_secret_in_url_path(spark):
    url = f"https://host/services/hooks/incoming/messages/{FAKE_SECRET}/send"
    assert collect_random_secrets(spark, [url]) == [[FAKE_SECRET]]


def test_detection_threshold_increases_with_candidate_count(spark):
    short_token = FAKE_SECRET[:20]
    identifiers = " AccountBalanceRequestHandler" * 50
    detections = collect_random_secrets(
        spark,
        [
            short_token,
            short_token + identifiers,
            FAKE_SECRET + FAKE_SECRET[::-1].swapcase() + identifiers,
        ],
    )
    assert [len(secrets) for secrets in detections] == [1, 0, 1]


@pytest.mark.parametrize("rows", [[], [(None, f"token={FAKE_SECRET}")] * 2])
def test_handles_empty_input_duplicate_rows_and_extra_columns(spark, rows):
    documents_df = with_conflicting_columns(table(spark, rows), "secrets", "x")
    result_df = find_secrets(documents_df)
    assert result_df.columns == documents_df.columns
    spans = [[tuple(span) for span in row.secrets] for row in result_df.collect()]
    assert spans == [[("assign", 6, 38), ("random", 6, 38)]] * len(rows)
