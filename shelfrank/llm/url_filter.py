"""Classify URLs as allowed or blocked, using rules first and a word-based classifier as a fallback.

Names such as ``freecasinobets`` are segmented into their most likely words under a unigram model
with the Viterbi algorithm. Multinomial naive Bayes then learns which host and path words separate
known unwanted URLs from the rest of the crawl. The word counts and the classifier are tables that
are joined rather than broadcast, so neither has a size limit.
"""

import math
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.columns import lower_ascii, or_empty
from shelfrank.llm.scratch import workspace
from shelfrank.llm.shards import BLOCK_BYTES, rebatch
from shelfrank.llm.words import normalize_text, iter_text_slices
from shelfrank.operators.skew import lookup
from shelfrank.sources.files import Materializer, materialize

# Words that mark a host as gambling, pill selling, adult content or tracking.
SPAM_WORDS = (
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

# Smoothing pseudocount for spam words in the allowed class; all other words use 1.
SPAM_SMOOTHING = Decimal("0.01")

# Maximum word length looked up during segmentation; longer words are out of vocabulary.
MAX_WORD_CHARS = 24

_MARKUP = re.compile(rb"<[^<>]*>|&#?\w+;")

# The parts of a URL, in order: the host up to its last dot, the top-level domain, and the path.
_SITE, _TOP_LEVEL, _PATH = range(3)
_IS_HOST_PART = f"part IN ({_SITE}, {_TOP_LEVEL})"

# Decimal sums are order-independent, so borderline URLs get a deterministic verdict.
_DECIMAL_TYPE = "decimal(18, 15)"


class Rule(NamedTuple):
    """Allows or blocks a host and all its subdomains when the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    word_counts: DataFrame,
    spam_words: Collection[str] = SPAM_WORDS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add host, path, rule, verdict, ``host_words`` and ``block_chance`` for the column ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues to ``?`` or ``#``. The longest matching rule applies, and block rules win ties. If no
    rule matches, the URL is blocked when its block probability exceeds ``threshold``.

    ``word_counts`` (word, count) is the segmentation vocabulary; see ``count_page_words``.
    The classifier is trained on all distinct URLs. Those with a block rule or a spam word in their
    host are positive examples and all others are assumed negative, so a word favours blocking only
    to the extent that it is rarer among the negatives. The URLs of a host have a combined sample
    weight of 1. The top-level domain is not a feature and is left to the rules. With no positive
    examples, every probability is 0.

    A null URL or one without ``://`` has an empty host and path and no rule. A URL without words
    gets the prior probability. Duplicate rows get identical results, and empty input gives empty
    output. Existing columns with the names above are overwritten; all others are preserved.
    """
    parsed = pages.select(
        F.struct("*").alias("row"),
        lower_ascii(F.regexp_extract(or_empty("url"), "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(or_empty("url"), "://[^/?#]*([^?#]*)", 1).alias("path"),
    ).select(
        "*",
        F.xxhash64("host", "path").alias("url_id"),
        _longest_matching_rule(rules).alias("fit"),
    )
    with workspace(pages.sparkSession) as materializer:
        urls = materializer(
            parsed.select("url_id", "host", "path", "fit.verdict").distinct(), "urls"
        )
        tokens = _tokenize_urls(urls, word_counts, spam_words, materializer)
        tokens = materializer(_label_tokens(tokens, spam_words), "tokens")
        prior, weights = _fit_naive_bayes(tokens, spam_words)
        host_tokens = F.collect_list(
            F.when(F.expr(_IS_HOST_PART), F.struct("part", "place", "rank", "word"))
        )
        url_scores = materialize(
            lookup(tokens, weights, ["part", "word"])
            .groupBy("url_id")
            .agg(
                F.sum("weight").alias("evidence"),
                F.sort_array(host_tokens)["word"].alias("words"),
            ),
            "url-scores",
        )
    block_probability = 1 / (
        1 + F.exp(-prior - F.zeroifnull("evidence").cast("double"))
    )
    prediction = F.when(block_probability > threshold, "block").otherwise("allow")
    classified_row = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.col("fit.rule"))
        .withField("verdict", F.coalesce("fit.verdict", prediction))
        .withField("host_words", F.coalesce("words", F.array()))
        .withField("block_chance", block_probability)
    )
    return (
        lookup(parsed, url_scores, ["url_id"])
        .select(classified_row.alias("row"))
        .select("row.*")
    )


def count_page_words(pages: DataFrame) -> DataFrame:
    """Count word occurrences in the ``html`` column, ignoring case and markup."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, 2 * BLOCK_BYTES):
            texts = (
                normalize_text(_MARKUP.sub(b" ", html))
                for html in sum(iter_text_slices(block["html"]), [])
            )
            words = pc.ascii_split_whitespace(pa.array(texts, pa.string())).flatten()
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    partial_counts = pages.select("html").mapInArrow(
        count_words, "word string, count long"
    )
    return (
        partial_counts.filter("word != ''")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Split a name into its most likely words, given unigram counts from ``total`` tokens.

    An out-of-vocabulary word has a count of 1, and its probability is divided by ten per letter.
    """
    log_total = math.log(max(total, 2))
    char_penalty = math.log(10)
    costs, backpointers = [0.0], [0]
    oov_start = 0
    for end in range(1, len(name) + 1):
        candidates = [
            (costs[oov_start] + log_total + (end - oov_start) * char_penalty, oov_start)
        ]
        for start in range(max(0, end - MAX_WORD_CHARS), end):
            if count := counts.get(name[start:end]):
                candidates.append((costs[start] + log_total - math.log(count), start))
        best_cost, best_start = min(candidates)
        costs.append(best_cost)
        backpointers.append(best_start)
        if best_cost < costs[oov_start] + (end - oov_start) * char_penalty:
            oov_start = end
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    match_exprs = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        match_exprs.append(
            F.when(in_domain & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule:string,verdict:string>")
    )


def _tokenize_urls(
    urls: DataFrame,
    word_counts: DataFrame,
    spam_words: Collection[str],
    materializer: Materializer,
) -> DataFrame:
    """Return one row per word of each URL, segmenting each distinct run of letters only once."""
    tld_pattern = r"\.[^.]*+$"
    site = F.regexp_replace("host", tld_pattern, "")
    tld = F.regexp_extract("host", tld_pattern, 0)
    names = F.regexp_extract_all(F.lower("written"), F.lit(r"\p{L}+"), 0)
    occurrences = materializer(
        _with_host_shares(urls)
        .select("*", F.posexplode(F.array(site, tld, "path")).alias("part", "written"))
        .select(
            "url_id",
            "verdict",
            "share",
            "part",
            F.posexplode(names).alias("place", "name"),
        ),
        "names",
    )
    # Add hyphen-delimited URL tokens to the vocabulary, even if no page contains them.
    hyphenated = F.regexp_extract_all(
        F.lower(F.concat("host", "path")),
        F.lit(r"(?<=-)\p{L}++|(?<!\p{L})\p{L}++(?=-)"),
        0,
    )
    spam_array = F.lit(list(spam_words)).cast("array<string>")
    spam_df = urls.sparkSession.range(1).select(F.explode(spam_array))
    extra_counts = (
        urls.select(F.explode(hyphenated)).union(spam_df).withColumn("count", F.lit(1))
    )
    vocabulary = materializer(
        word_counts.select("word", "count")
        .union(extra_counts)
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    segmented = _segment_names(occurrences.select("name").distinct(), vocabulary)
    return lookup(occurrences, segmented, ["name"], "inner").select(
        "url_id",
        "verdict",
        "share",
        "part",
        "place",
        F.posexplode("words").alias("rank", "word"),
    )


def _with_host_shares(urls: DataFrame) -> DataFrame:
    """Add each URL's ``share`` of its host as a sample weight, so large sites cannot dominate."""
    shares = urls.groupBy("host").agg(
        (1 / F.count("*")).cast(_DECIMAL_TYPE).alias("share")
    )
    return lookup(urls, shares, ["host"], "inner")


def _segment_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Segment each name using the vocabulary counts of its substrings."""
    total = vocabulary.agg(F.sum("count")).first()[0] or 0

    @F.arrow_udf("array<string>")
    def segment_udf(names: pa.Array, count_maps: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), count_maps.to_pylist())
        words = [segment(name, dict(counts or ()), total) for name, counts in pairs]
        return pa.array(words, pa.list_(pa.string()))

    names = names.withColumn("name_id", F.xxhash64("name"))
    char_windows = F.regexp_extract_all(
        "name", F.lit(f"(?=(.{{1,{MAX_WORD_CHARS}}}))."), 1
    )
    substrings = names.select(
        "name_id", F.explode(F.array_distinct(char_windows)).alias("rest")
    ).selectExpr(
        "name_id",
        "explode(transform(sequence(1, length(rest)), n -> left(rest, n))) AS word",
    )
    # Force a sort-merge join: Spark estimates the substrings to be as small as the names and would
    # otherwise broadcast them.
    known_words = (
        lookup(substrings.hint("merge"), vocabulary, ["word"], "inner")
        .groupBy("name_id")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("word", "count"))).alias("known")
        )
    )
    names_with_counts = names.join(known_words, "name_id", "left")
    return names_with_counts.select("name", segment_udf("name", "known").alias("words"))


def _is_spam(spam_words: Collection[str]) -> Column:
    return F.expr(_IS_HOST_PART) & F.col("word").isin(list(spam_words))


def _label_tokens(tokens: DataFrame, spam_words: Collection[str]) -> DataFrame:
    has_spam = F.bool_or(_is_spam(spam_words)).over(Window.partitionBy("url_id"))
    return tokens.withColumn("blocked", has_spam | F.expr("verdict <=> 'block'")).drop(
        "verdict"
    )


def _fit_naive_bayes(
    tokens: DataFrame, spam_words: Collection[str]
) -> tuple[float, DataFrame]:
    """Return the prior log odds of a block and per-word log-likelihood ratios, both smoothed."""
    class_sums = (
        F.expr("sum(if(blocked, share, 0)) AS blocked"),
        F.expr("sum(if(blocked, 0, share)) AS allowed"),
    )
    hosts = (
        tokens.select("url_id", "blocked", "share").distinct().agg(*class_sums).first()
    )
    prior = (
        math.log((hosts.blocked + 1) / (hosts.allowed + 1))
        if hosts.blocked
        else -math.inf
    )

    counts = (
        tokens.filter(F.col("part") != _TOP_LEVEL)
        .groupBy("part", "word")
        .agg(*class_sums)
    )
    smoothing = F.when(_is_spam(spam_words), SPAM_SMOOTHING).otherwise(1)
    counts = counts.withColumns(
        {"blocked": counts.blocked + 1, "allowed": counts.allowed + smoothing}
    )
    blocked_total, allowed_total = (
        counts.selectExpr("sum(blocked)", "sum(allowed)").fillna(1).first()
    )
    likelihood_ratio = F.expr("double(blocked) / double(allowed)") * float(
        allowed_total / blocked_total
    )
    return prior, counts.select(
        "part", "word", F.ln(likelihood_ratio).cast(_DECIMAL_TYPE).alias("weight")
    )
