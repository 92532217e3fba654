"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage consumes the output of the previous one. All but the last preserve the input columns.
Edge cases are handled as documented by each stage's operator; empty input yields empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.columns import WORD
from shelfrank.llm.decontamination import drop_leaks, add_long_line_items
from shelfrank.llm.jaccard_join import drop_near_duplicates
from shelfrank.llm.line_dedup import dedup_lines
from shelfrank.llm.mixing import materialize_mix, plan_mix
from shelfrank.llm.queries import TOXICITY_THRESHOLD, cycling_weights, read
from shelfrank.llm.scratch import workspace
from shelfrank.llm.toxicity import drop_toxic, fit_toxicity
from shelfrank.session import build_session
from shelfrank.sources.files import Materializer, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``; a no-op without labels."""
    return drop_toxic(
        docs, fit_toxicity(docs, read(spark, sf_dir, "labels")), TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    ``n_chars`` is recomputed for changed texts. Texts that were already null or blank are kept.
    """
    deduped_df = dedup_lines(
        docs.select(F.struct("*").dropFields("text").alias("row"), "doc_id", "text")
    )
    is_changed = F.col("n_removed") > 0
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
    }
    return deduped_df.filter(~is_changed | F.col("text").rlike(WORD)).select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table or one of its long lines.

    Line deduplication may have removed the middle of an item quoted by several documents.
    """
    return drop_leaks(docs, add_long_line_items(read(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight the sources 1, 2, 3, 1, ... and shard the mixture, with one row per text chunk."""
    return materialize_mix(docs, plan_mix(docs, cycling_weights()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    with workspace(spark) as stash:
        return materialize(_run_stages(spark, sf_dir, stash), "mix")


def write_shards(spark: SparkSession, data_dir: str, output: str) -> None:
    """Run all stages and write one file per shard to a new directory, with rows in read order."""
    with workspace(spark) as stash:
        _run_stages(spark, data_dir, stash).write.parquet(output, partitionBy="shard")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse CLI arguments and write the shards using the active Spark session or a new one."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        SparkSession.getActiveSession() or build_session(), args.data, args.output
    )


def _run_stages(spark: SparkSession, data_dir: str, stash: Materializer) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = stash(stage(spark, docs, data_dir), name)
    return last_stage(spark, docs, data_dir)


if __name__ == "__main__":
    main()
