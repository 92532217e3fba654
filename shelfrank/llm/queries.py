"""Reports that apply each operator to a full table and return one row per input row.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text), each stored as ``NAME.parquet``.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.decontamination import find_leaks
from shelfrank.llm.exact_dedup import mark_exact_duplicates
from shelfrank.llm.html_text import extract_text
from shelfrank.llm.jaccard_join import cluster_near_duplicates
from shelfrank.llm.katz import fit_katz, score_katz
from shelfrank.llm.line_dedup import dedup_lines
from shelfrank.llm.mixing import plan_mix
from shelfrank.llm.secret_scan import SECRET_PATTERNS, find_secrets
from shelfrank.llm.toxicity import fit_toxicity, score_toxicity
from shelfrank.llm.url_filter import Rule, count_page_words, classify_urls

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

TOXICITY_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def cycling_weights() -> Column:
    """Return weights 1, 2, 3, 1, 2, ... for the sources, ordered by name."""
    return F.col("source_no") % 3 + 1


def reference_sql(report_name: str) -> str:
    """Return the unoptimized DuckDB query that defines a report's expected output."""
    return (files("shelfrank.llm") / "sql" / f"{report_name}.sql").read_text("utf-8")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, segmenting names using word counts from all pages."""
    pages = read(spark, data_dir, "pages")
    classified = classify_urls(
        pages.select("page_id", "url"), URL_RULES, count_page_words(pages)
    )
    return classified.drop("url")


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at a Jaccard threshold of 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = extract_text(read(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    model = fit_toxicity(documents, read(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    return plan_mix(
        read(spark, data_dir, "documents"), cycling_weights()
    ).documents.select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read(spark, data_dir, "documents"))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz model trained on 6/7 of the corpus."""
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = fit_katz(documents.filter(~held_out))
    train_tokens = F.lit(model.statistics.tokens).cast("long").alias("train_tokens")
    return score_katz(documents, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens),
        *("base_score", "score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and maximum similarity."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(documents, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        _format_spans(F.col("leaks"), "item_id").alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret spans per document, with counts and a digest of the regex-matched spans."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_secrets(documents, with_names=True)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(_format_spans(filter_by_kind(*SECRET_PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def _is_held_out(folds: int) -> Column:
    """Return whether doc_id hashes to the holdout fold (index 2). Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
