"""Mix sources by target weight into shards that are each a representative sample of the mix.

Each source's documents are concatenated in random order and repeated as needed to reach its target,
and the resulting stream is split into blocks. A binary tree over the shards allocates each source's
exact block count by multivariate hypergeometric sampling, which matches the distribution of a
global shuffle. Each shard then takes its own range of every source's permuted blocks and shuffles
them locally. Everything runs in Spark SQL and all randomness comes from seeded hashes, so the mix
is deterministic across task retries and reruns.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.columns import WORD, let, or_empty, total
from shelfrank.llm.scratch import workspace
from shelfrank.sources.files import materialize

# Limited because each tree node holds one quota per source and the sources table is broadcast.
MAX_SOURCES = 10_000

# A prime larger than any block count, so modular multiplication by it permutes block indices.
_STRIDE = 1_000_000_000_000_000_003

_PRECEDING_ROWS = Window.unboundedPreceding, -1


class MixPlan(NamedTuple):
    """A plan that references texts by doc_id and ``text_hash``; ``materialize_mix`` fetches them."""

    # One row per input row: doc_id, source, size, source_size, target and taken (counts in words).
    documents: DataFrame
    # One row per document span in a block: shard, position (of the block in the shard),
    # offset (in the block), doc_id, text_hash, source, size, epoch, first_word and n_words.
    pieces: DataFrame


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Column,
    share: float = 1.0,
    max_repeats: float = 3.0,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    min_shards: int = 8,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``documents`` (doc_id, source, text).

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or an expression
    over ``source``, ``source_size`` and ``source_no`` (zero-based rank in code point order, nulls
    last). Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed to the other sources by weight. Each source meets its target to the nearest word,
    so at most one of its documents is truncated.

    A null source is treated as a separate source. Null or empty texts have no words and are never
    sampled. Duplicate rows and rows with a null doc_id are treated like any other row. Empty input
    produces an empty mix, and extra columns are ignored. Raises ValueError if there are more than
    ``MAX_SOURCES`` sources.
    """
    with workspace(documents.sparkSession) as materialize_temp:
        doc_sizes = materialize_temp(
            documents.select(
                "doc_id",
                "source",
                F.xxhash64("text").alias("text_hash"),
                F.regexp_count(or_empty("text"), F.lit(WORD))
                .cast("long")
                .alias("size"),
            ),
            "sizes",
        )
        source_sizes = materialize_temp(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            "sources",
        )
        if source_sizes.count() > MAX_SOURCES:
            raise ValueError(
                f"a mix takes at most {MAX_SOURCES} sources; group them first"
            )
        quotas = _compute_source_targets(
            source_sizes, weights, share, max_repeats
        ).selectExpr(
            "*",
            "bigint(round(target)) AS words",
            f"(bigint(round(target)) + {block_words - 1}) div {block_words} AS blocks",
        )
        sources = materialize(quotas, "quotas")
        doc_offsets = materialize(
            _assign_stream_offsets(doc_sizes, sources, seed), "streams"
        )

    block_count = sources.agg(F.sum("blocks")).first()[0] or 0
    shard_count = max(min_shards, math.ceil(block_count / shard_blocks))
    block_assignments = _sample_blocks(
        split_quotas(sources, block_count, shard_count, seed), sources, seed
    )
    # Force a sort-merge join: all blocks derive from one root row, so Spark underestimates the size.
    pieces = _split_into_blocks(doc_offsets, block_words).join(
        block_assignments.hint("merge"), ["source_no", "block"]
    )

    join_keys = ["source_no", "start", "size"]
    sampled_words = pieces.groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
    return MixPlan(
        doc_offsets.join(sampled_words, join_keys, "left").selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        ),
        pieces.select(
            *("shard", "position", "offset", "doc_id", "text_hash", "source", "size"),
            *("epoch", "first_word", "n_words"),
        ),
    )


def materialize_mix(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the mix's pieces with their text, partitioned by shard and sorted in reading order.

    Concatenating the pieces of one document and epoch reproduces its text, including whitespace.
    """
    sort_keys = ["shard", "position", "offset"]
    piece = F.struct(*sort_keys, "source", "epoch", "first_word", "n_words")
    pieces_by_doc = mix.pieces.groupBy("doc_id", "text_hash").agg(
        F.collect_list(piece).alias("pieces"),
        F.bool_or(F.col("n_words") < F.col("size")).alias("is_cut"),
    )
    # Duplicate rows are planned separately but share one text, so deduplicate before joining.
    texts = documents.select(
        F.struct("doc_id", F.xxhash64("text")).alias("row"), "text"
    )
    joined = pieces_by_doc.join(
        texts.dropDuplicates(["row"]), F.struct("doc_id", "text_hash") == texts.row
    )

    word_with_whitespace = rf"[\x20\x09-\x0D]*+{WORD}[\x20\x09-\x0D]*+"
    words = F.when(
        F.col("is_cut"), F.regexp_extract_all("text", F.lit(word_with_whitespace), 0)
    )

    def attach_texts(words: Column) -> Column:
        def attach_text(piece: Column) -> Column:
            first_word = piece["first_word"].cast("int")
            word_count = piece["n_words"].cast("int")
            piece_text = F.array_join(F.slice(words, first_word + 1, word_count), "")
            return piece.withField("text", F.coalesce(piece_text, "text"))

        return F.transform("pieces", attach_text)

    pieces_with_text = joined.select("doc_id", F.inline(let(words, attach_texts)))
    sorted_pieces = pieces_with_text.repartition("shard").sortWithinPartitions(
        *sort_keys
    )
    return sorted_pieces.select(
        *sort_keys, "doc_id", "source", "epoch", "first_word", "n_words", "text"
    )


def split_quotas(
    sources: DataFrame, blocks: int, shard_count: int, seed: int
) -> DataFrame:
    """Allocate the ``blocks`` of each ``source_no`` to shards that differ by at most one block.

    Returns shard, source_no, ``first`` (index of the first draw from that source) and ``quota``
    (number of draws).
    """
    low, high = F.col("low"), F.col("high")
    middle = F.expr("(low + high) div 2")
    left_capacity = F.expr(
        f"{blocks} * ((low + high) div 2) div {shard_count} - {blocks} * low div {shard_count}"
    )
    left_quotas = _sample_multivariate_hypergeometric(
        F.col("quotas"), left_capacity, F.xxhash64(F.lit(seed), low, high)
    )

    def make_node(low: Column, high: Column, offsets: Column, quotas: Column) -> Column:
        fields = {"low": low, "high": high, "firsts": offsets, "quotas": quotas}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def split_node(left_quotas: Column) -> Column:
        right_offsets = F.zip_with(
            "firsts", left_quotas, lambda offset, left_quota: offset + left_quota
        )
        right_quotas = F.zip_with(
            "quotas", left_quotas, lambda quota, left_quota: quota - left_quota
        )
        return F.array(
            make_node(low, middle, F.col("firsts"), left_quotas),
            make_node(middle, high, right_offsets, right_quotas),
        )

    children = F.inline(let(left_quotas, split_node))
    nodes = sources.selectExpr(
        "sort_array(collect_list(struct(source_no, blocks))).blocks AS quotas"
    ).selectExpr(
        "0L AS low",
        f"{shard_count}L AS high",
        "array_repeat(0L, size(quotas)) AS firsts",
        "*",
    )
    for level in range(1, (shard_count - 1).bit_length() + 1):
        nodes = nodes.select(children).filter(low < high)
        if level % 4 == 0:
            nodes = nodes.repartition(
                min(2**level, _shuffle_partition_count(sources)), "low"
            )
    shard_quotas = nodes.select(low, F.posexplode(F.arrays_zip("firsts", "quotas")))
    return shard_quotas.selectExpr(
        "int(low) AS shard",
        "pos AS source_no",
        "col.firsts AS first",
        "col.quotas AS quota",
    ).filter("quota > 0")


def _shuffle_partition_count(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_source_targets(
    source_sizes: DataFrame,
    weights: Mapping[str | None, float] | Column,
    share: float,
    max_repeats: float,
) -> DataFrame:
    """Compute target word counts by water-filling: proportional to weight, up to each source's cap."""
    if not isinstance(weights, Column):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        weights = F.coalesce(*weight_cases, F.lit(0))
    # Each source's candidate level assumes all preceding sources are capped; the true level is the max.
    window_prefix = (
        "OVER (ORDER BY try_divide(cap, weight) NULLS LAST, source_no ROWS BETWEEN"
    )
    capped_words = (
        f"coalesce(sum(cap) {window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    )
    remaining_weight = (
        f"sum(weight) {window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    level = f"try_divide({float(share)}D * sum(source_size) OVER () - {capped_words}, {remaining_weight})"
    return (
        source_sizes.selectExpr(
            "*", "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_no"
        )
        .withColumn("weight", F.greatest(weights.cast("double"), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("level", F.expr(level))
        .withColumn(
            "target", F.expr("least(cap, weight * coalesce(max(level) OVER (), 0))")
        )
        .select("source", "source_no", "source_size", "target")
    )


def _assign_stream_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign each row its ``start`` offset in its source's stream.

    The prefix sum is split across hash buckets (``lane``) to parallelize large sources.
    """
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    bucket_bits = _shuffle_partition_count(doc_sizes).bit_length() + 2
    rows = (
        doc_sizes.join(source_lookup, F.expr("source <=> name"))
        .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
        .withColumn("lane", F.shiftright("turn", 64 - bucket_bits))
    )
    bucket_window = (
        Window.partitionBy("source_no").orderBy("lane").rowsBetween(*_PRECEDING_ROWS)
    )
    bucket_offsets = (
        rows.groupBy("source_no", "lane")
        .agg(F.sum("size").alias("size"))
        .select(
            "source_no", "lane", F.sum("size").over(bucket_window).alias("lane_start")
        )
    )
    row_window = Window.partitionBy("source_no", "lane").orderBy("turn", "doc_id")
    offset_in_bucket = F.sum("size").over(row_window.rowsBetween(*_PRECEDING_ROWS))
    return rows.join(bucket_offsets, ["source_no", "lane"]).select(
        *doc_sizes.columns,
        *("source_no", "source_size", "target", "words"),
        (F.zeroifnull("lane_start") + F.zeroifnull(offset_in_bucket)).alias("start"),
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split each document into spans at the block boundaries of its source's repeated stream."""
    span_start = f"greatest(begins, block * {block_words})"
    return (
        doc_offsets.filter("size > 0 AND start < words")
        .selectExpr(
            "*",
            "explode(sequence(0, int((words - 1 - start) div source_size))) AS epoch",
        )
        .selectExpr("*", "start + epoch * source_size AS begins")
        .selectExpr("*", "least(begins + size, words) AS ends")
        .selectExpr(
            "*",
            f"explode(sequence(begins div {block_words}, (ends - 1) div {block_words})) AS block",
        )
        .selectExpr(
            "*",
            f"int({span_start} % {block_words}) AS offset",
            f"{span_start} - begins AS first_word",
            f"least(ends, (block + 1) * {block_words}) - {span_start} AS n_words",
        )
    )


def _sample_blocks(shard_quotas: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Map draws to blocks with a per-source permutation, then shuffle the blocks in each shard."""
    shift = f"xxhash64({seed}, source_no)"
    permuted_block = (
        f"bigint(pmod(cast(draw AS decimal(18)) * {_STRIDE}BD + {shift}, blocks))"
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source_no", "block"), "source_no", "block"
    )
    return (
        shard_quotas.repartition(_shuffle_partition_count(shard_quotas), "shard")
        .join(F.broadcast(sources.select("source_no", "blocks")), "source_no")
        .selectExpr("*", "explode(sequence(first, first + quota - 1)) AS draw")
        .selectExpr("shard", "source_no", f"{permuted_block} AS block")
        .withColumn("position", F.row_number().over(shuffle_window) - 1)
    )


def _sample_multivariate_hypergeometric(
    quotas: Column, draws: Column, seed: Column
) -> Column:
    """Draw a multivariate hypergeometric sample using one conditional univariate draw per source."""

    def make_state(
        population: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return F.struct(
            population.alias("pool"),
            remaining_draws.alias("wanted"),
            counts.alias("drawn"),
        )

    def sample_source(state: Column, quota: Column) -> Column:
        population = state["pool"]
        remaining_draws = state["wanted"]
        counts = state["drawn"]
        return let(
            _sample_hypergeometric(
                population, quota, remaining_draws, F.xxhash64(seed, F.size(counts))
            ),
            lambda count: make_state(
                population - quota,
                remaining_draws - count,
                F.concat(counts, F.array(count)),
            ),
        )

    initial_state = make_state(
        total(quotas, "long"), draws, F.array().cast("array<long>")
    )
    return F.aggregate(
        quotas, initial_state, sample_source, lambda state: state["drawn"]
    )


def _sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample a count from the hypergeometric distribution using the Gumbel-max trick.

    Counts over ten standard deviations from the mean are too unlikely to sample at double precision.
    """
    mean = successes.cast("double") * draws / F.greatest(population, F.lit(1))
    max_deviation = 10 * F.sqrt(mean) + 30
    min_count = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - max_deviation)
    )
    max_count = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_candidate(count: Column, log_prob: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / float(
            2**52
        )
        return F.struct(
            (log_prob - F.log(-F.log(uniform))).alias("key"), count.alias("hits")
        )

    def make_state(log_prob: Column, best_candidate: Column) -> Column:
        return F.struct(log_prob.alias("log_chance"), best_candidate.alias("leader"))

    def update_state(state: Column, count: Column) -> Column:
        pmf_ratio = (
            (successes - count + 1)
            / count
            * (draws - count + 1)
            / (population - successes - draws + count)
        )
        log_prob = state["log_chance"] + F.log(pmf_ratio)
        return make_state(
            log_prob, F.greatest(state["leader"], make_candidate(count, log_prob))
        )

    initial_state = make_state(F.lit(0.0), make_candidate(min_count, F.lit(0.0)))
    final_state = F.aggregate(
        F.sequence(min_count + 1, max_count), initial_state, update_state
    )
    return F.when(min_count < max_count, final_state["leader"]["hits"]).otherwise(
        min_count
    )
