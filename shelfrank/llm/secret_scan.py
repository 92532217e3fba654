"""Secret detection in text, using known patterns and statistical randomness tests.

Each long token is mapped to symbols of the smallest alphabet that contains all its characters.
Three tests measure its deviation from randomness: chi-squared uniformity over the alphabet, runs
above and below the middle symbol, and lag-1 serial correlation. These have little power on short
tokens, so the null hypothesis is that the token has as much structure per symbol as words and
identifiers do, which is easier to reject for longer tokens. Benjamini-Hochberg then controls the
false discovery rate among the tokens of each document. The scan is a single Spark SQL expression
and needs no shuffle.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import let, or_empty, running_totals, total

# Known secret formats: (regex, trailing group that captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}

# Tie-break order for spans with the same start offset.
SECRET_KINDS = (*SECRET_PATTERNS, "random")

# Alphabets by ascending size: hex, base32 and base36 in either case, base62, base64, base64url.
ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_lowercase + "234567",
    digits + ascii_uppercase,
    digits + ascii_lowercase,
    digits + ascii_uppercase + ascii_lowercase,
    ascii_uppercase + ascii_lowercase + digits + "+/",
    ascii_uppercase + ascii_lowercase + digits + "-_",
)
_CHAR_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")

# Minimum contribution per symbol to the test statistic of a structured token (word or identifier).
NONCENTRALITY_PER_SYMBOL = 2.0

# Tokens beyond this many standard deviations from random are not secrets, regardless of length.
MAX_DEVIATION = 3.7

_SPANS_SCHEMA = "array<struct<start:int,end:int,value:string>>"


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
    *,
    with_names: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) sorted by start, then ``SECRET_KINDS`` order.

    Offsets are zero-based code points and the end is exclusive. A span covers the secret value; if
    ``with_names`` is set, it starts at the name the secret is assigned to. Spans of the same kind
    never overlap, but spans of different kinds may. Tokens of at least ``min_length`` characters
    are tested for randomness, unless they are plain numbers or have only letters of one case.

    Each row is scanned in full and independently, so duplicate rows get identical results and empty
    input gives empty output. Null or empty text has no spans. An existing ``secrets`` column is
    replaced and all other columns are preserved.
    """
    text = or_empty("text")
    spans_by_kind = [
        _find_pattern_secrets(text, *spec, with_names)
        for spec in SECRET_PATTERNS.values()
    ]
    spans_by_kind.append(_find_random_tokens(text, min_length, false_discovery_rate))

    def to_sort_keys(rank: int) -> Column:
        return F.transform(
            spans_by_kind[rank], lambda s: F.array(s["start"], F.lit(rank), s["end"])
        )

    def to_span_struct(key: Column) -> Column:
        kind = F.get(F.lit(list(SECRET_KINDS)), key[1])
        return F.struct(kind.alias("kind"), key[0].alias("start"), key[2].alias("end"))

    sorted_keys = F.sort_array(F.concat(*map(to_sort_keys, range(len(SECRET_KINDS)))))
    return documents.withColumn("secrets", F.transform(sorted_keys, to_span_struct))


def _find_match_spans(
    text: Column, pattern: str, group: int = 0, origin: Column | int = 0
) -> Column:
    """Return (start, end, value) of the trailing group of each leftmost match, offset by ``origin``.

    Spark cannot return all match positions, so they are cumulative sums of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        start = origin + end - F.length(value)
        return F.struct(
            start.alias("start"), (origin + end).alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, let(lengths, running_totals), build_span)
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_pattern_secrets(
    text: Column, pattern: str, group: int, min_length: int, full_match: bool
) -> Column:
    def is_long_enough(span: Column) -> Column:
        secret = (
            F.regexp_extract(span["value"], pattern, group)
            if full_match
            else span["value"]
        )
        return F.length(secret) >= min_length

    return F.filter(
        _find_match_spans(text, pattern, 0 if full_match else group), is_long_enough
    )


def _find_random_tokens(text: Column, min_length: int, fdr: float) -> Column:
    def add_p_values(spans: Column) -> Column:
        candidates = F.filter(
            spans, lambda span: _has_mixed_char_classes(span["value"])
        )
        return F.transform(
            candidates, lambda span: span.withField("p", _p_value(span["value"]))
        )

    def expand_subtokens(token: Column) -> Column:
        # A key may follow a prefix or be part of a path, whose separators are also base64 symbols.
        subtokens = _find_match_spans(
            token["value"], f"[A-Za-z0-9]{{{min_length},}}", origin=token["start"]
        )
        should_split = (token["p"] > fdr) & token["value"].rlike(_CHAR_CLASSES[-1])
        return F.when(
            should_split, F.concat(F.array(token), add_p_values(subtokens))
        ).otherwise(F.array(token))

    def apply_benjamini_hochberg(tokens: Column) -> Column:
        sorted_p_values = F.sort_array(tokens["p"])
        significant = F.filter(
            sorted_p_values, lambda p, rank: p * F.size(tokens) <= fdr * (rank + 1)
        )
        return let(
            F.array_max(significant),
            lambda cutoff: F.filter(tokens, lambda t: t["p"] <= cutoff),
        )

    tokens = add_p_values(_find_match_spans(text, f"[a-zA-Z0-9+/_-]{{{min_length},}}"))
    return let(
        F.flatten(F.transform(tokens, expand_subtokens)), apply_benjamini_hochberg
    )


def _has_mixed_char_classes(token: Column) -> Column:
    return sum(token.rlike(pattern).cast("int") for pattern in _CHAR_CLASSES[:3]) >= 2


def _detect_encoding(token: Column) -> Column:
    """Return the smallest alphabet covering the token, with its character class proportions."""

    def match_alphabet(alphabet: str) -> Column:
        shares = [
            len(re.findall(pattern, alphabet)) / len(alphabet)
            for pattern in _CHAR_CLASSES
        ]
        encoding = F.struct(
            F.lit(alphabet).alias("alphabet"), F.lit(shares).alias("shares")
        )
        return F.when(F.btrim(token, F.lit(alphabet)) == "", encoding)

    return F.coalesce(*map(match_alphabet, ALPHABETS))


def _p_value(token: Column) -> Column:
    """Return the p-value under the structured-token null hypothesis, or 1 if no encoding fits."""

    def compute_p_value(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        shares = encoding["shares"]
        symbols = F.transform(
            F.split(token, ""), lambda char: F.position(char, alphabet) - 1
        )
        radix = F.length(alphabet)
        sequence_stat = let(
            symbols,
            lambda values: _runs_test(values, radix)
            + _serial_correlation_test(values, radix),
        )
        statistic = (
            _symbol_chi_squared(token, alphabet)
            + _class_chi_squared(token, shares)
            + sequence_stat
        )
        dof = radix + F.size(F.array_remove(shares, 0.0))
        return let(
            statistic,
            lambda value: _noncentral_chi_squared_cdf(value, dof, F.length(token)),
        )

    return F.coalesce(let(_detect_encoding(token), compute_p_value), F.lit(1.0))


def _symbol_chi_squared(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared statistic over symbol counts, floored at its expected value.

    The floor keeps overly uniform tokens, such as an alphabet listing, from scoring as more random.
    """
    length = F.length(token)
    radix = F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda char: F.pow(length - F.length(F.replace(token, char)), 2),
    )
    return F.greatest(total(squared_counts) * radix / length - length, radix - 1)


def _class_chi_squared(token: Column, shares: Column) -> Column:
    """Return chi-squared over character classes, which is informative even for short tokens."""

    def chi_squared_term(observed: Column, share: Column) -> Column:
        expected = share * F.length(token)
        return F.when(share > 0, F.pow(observed - expected, 2) / expected).otherwise(
            0.0
        )

    observed = F.array(
        *(F.regexp_count(token, F.lit(pattern)) for pattern in _CHAR_CLASSES)
    )
    return total(F.zip_with(observed, shares, chi_squared_term))


def _lag_product_statistic(values: Column) -> Column:
    """Return the squared z-score of summed lag-1 products, assuming mean 0 and variance 1."""
    products = F.transform(
        values, lambda value, i: value * F.nvl(F.get(values, i - 1), F.lit(0))
    )
    return F.pow(total(products), 2) / (F.size(values) - 1)


def _runs_test(symbols: Column, radix: Column) -> Column:
    """Return the runs test statistic. Each switch between alphabet halves starts a new run."""
    signs = F.transform(symbols, lambda symbol: F.signum(symbol - (radix - 1) / 2))
    return let(signs, _lag_product_statistic)


def _serial_correlation_test(symbols: Column, radix: Column) -> Column:
    """Return the lag-1 serial correlation test statistic."""
    stddev = F.sqrt((radix * radix - 1) / 12)
    z_scores = F.transform(symbols, lambda symbol: (symbol - (radix - 1) / 2) / stddev)
    return let(z_scores, _lag_product_statistic)


def _noncentral_chi_squared_cdf(
    statistic: Column, dof: Column, length: Column
) -> Column:
    """Approximate the noncentral chi-squared CDF by treating its shifted square root as normal."""
    shift = (dof - 1) / 2
    structured_mean = F.sqrt(NONCENTRALITY_PER_SYMBOL * (length - 1) + shift)
    # For random tokens, the cube root is approximately normal instead (Wilson-Hilferty).
    variance = 2 / (9 * dof)
    random_z = (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    return F.when(
        random_z <= MAX_DEVIATION,
        _normal_cdf(F.sqrt(statistic - shift) - structured_mean),
    )


def _normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF to within 0.0002 (Page's approximation)."""
    return (1 + F.tanh(math.sqrt(2 / math.pi) * (z + 0.044715 * F.pow(z, 3)))) / 2
