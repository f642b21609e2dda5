"""Mix sources to target weights by Sainte-Laguë apportionment, using only native Spark expressions.

Each source's documents are concatenated in seeded random order, once per allowed pass, and split into
fixed-size blocks. Output blocks are allocated to the sources with the highest quotients
``target / (2 * allocated blocks + 1)``. The method is house-monotone: no source loses a block when the
mix grows. Apportioning successively longer prefixes of the mix therefore gives integer quotas for each
shard, and every shard has nearly the overall proportions. The quotas are then filled from a seeded
ranking of each source's blocks.

Only the sources table, which has one row per source, is ever sorted in a single partition.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.ordered import Series, with_position, with_running_totals
from wattlake.session import materialize, spread

# Running totals ordered by a 64-bit hash are computed in 1,024 range buckets.
HASHES_PER_WINDOW = 2**54
NUMBERS_PER_RUN = 4096
BLOCKS_PER_MEAN_SOURCE = 2000


@dataclass(frozen=True)
class MixPlan:
    """Settings for a mix of ``volume`` times the corpus token count, using each token at most ``max_passes`` times.

    The mix is distributed over ``n_shards`` shards in blocks of ``block_tokens``. Small mixes use
    smaller blocks to keep the error from rounding to whole blocks negligible.
    """

    volume: float = 1.0
    max_passes: int = 1
    block_tokens: int = 512
    n_shards: int = 64
    seed: int = 0


class Mixture(NamedTuple):
    """The result of :func:`mix_sources`. Every DataFrame includes ``source_no``, the zero-based source index."""

    sources: DataFrame
    """One row per source: ``source``, ``source_size``, ``weight`` and ``target``."""
    documents: DataFrame
    """One row per document: ``doc_id``, ``size`` and the ``offset`` of its first token within its source."""
    quotas: DataFrame
    """The ``n_blocks`` allocated to each source per ``shard``, and its total ``earlier_blocks`` in preceding shards."""
    pieces: DataFrame
    """The sampled spans for each ``shard`` and ``block``: tokens ``[start, stop)`` of the ``doc_id`` at ``offset``."""


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    for character in "\t\n\v\f\r":
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")).cast(
        "long"
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _count_rows_and_sum(df: DataFrame, value: Column) -> tuple[int, float]:
    return df.select(F.count("*"), F.coalesce(F.sum(value), F.lit(0.0))).first()


def _explode_range(
    df: DataFrame, output_col: str, start: Column, count: Column
) -> DataFrame:
    """Explode each row into ``count`` consecutive integers from ``start``, splitting long ranges across tasks."""
    last = start + count - 1
    chunks = df.filter(count > 0).withColumn(
        output_col, F.explode(F.sequence(start, last, F.lit(NUMBERS_PER_RUN)))
    )
    chunk_values = F.sequence(
        output_col, F.least(F.col(output_col) + NUMBERS_PER_RUN - 1, last)
    )
    return spread(chunks, "source_no", output_col).withColumn(
        output_col, F.explode(chunk_values)
    )


def _allocate_token_targets(
    doc_sizes: DataFrame, weight: Column, plan: MixPlan
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's capacity (water-filling).

    Sources are exhausted in order of capacity per unit weight. For each source, assuming that only the
    preceding ones are exhausted gives a candidate level of tokens per unit weight for the rest. The
    largest candidate is the actual level.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    indexed = source_sizes.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    sources = indexed.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    capacity = F.when(
        F.col("weight") > 0, plan.max_passes * F.col("source_size")
    ).otherwise(0)
    exhaustion_window = Window.orderBy(F.try_divide(capacity, "weight"), "source_no")
    global_window = Window.partitionBy()
    remaining_tokens = plan.volume * F.sum("source_size").over(global_window) - (
        F.sum(capacity).over(exhaustion_window) - capacity
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide(capacity, "weight").desc(), F.desc("source_no"))
    )
    with_level = sources.withColumn(
        "level", F.try_divide(remaining_tokens, remaining_weight)
    )
    target = F.least(
        capacity.cast("double"), F.max("level").over(global_window) * F.col("weight")
    )
    return materialize(with_level.withColumn("target", target).drop("level"))


def _apportion_shards(
    shard_targets: DataFrame, n_sources: int, total_tokens: float
) -> DataFrame:
    """Apportion each ``shard``'s cumulative block count (``house``) into per-source counts (``seats``).

    A source's share is ``target / total_tokens``. Rounding its share of a slightly smaller and a
    slightly larger house gives lower and upper bounds on its seats, so only the quotients between
    those bounds are ranked. Ties go to the lower source number.
    """

    def rounded_share(house_size: Column) -> Column:
        return F.greatest(
            F.floor(F.col("target") / total_tokens * house_size + 0.5), F.lit(0)
        )

    min_seats = rounded_share(F.col("house") - n_sources)
    max_seats = rounded_share(F.col("house") + n_sources)
    candidates = shard_targets.withColumn("sure", min_seats).withColumn(
        "seat", F.explode(F.sequence("sure", max_seats))
    )
    shard_window = Window.partitionBy("shard")
    remaining_seats = F.col("house") - F.sum(
        F.when(F.col("seat") == F.col("sure"), F.col("sure"))
    ).over(shard_window)
    rank = F.row_number().over(
        shard_window.orderBy(
            (F.col("target") / (2 * F.col("seat") + 1)).desc(), "source_no"
        )
    )
    grouped = candidates.withColumn("won", rank <= remaining_seats).groupBy(
        "shard", "source_no"
    )
    return grouped.agg((F.min("sure") + F.count_if("won")).alias("seats"))


def _compute_quotas(sources: DataFrame, block_tokens: int, plan: MixPlan) -> DataFrame:
    """Compute each source's block quota per shard.

    The target of a fully used source is rounded up to whole blocks, so that even the smallest
    source is allocated its final partial block.
    """
    target = F.col("target")
    is_exhausted = target == plan.max_passes * F.col("source_size")
    adjusted_target = F.when(
        is_exhausted, F.ceil(target / block_tokens) * block_tokens
    ).otherwise(target)
    n_sources, total_tokens = _count_rows_and_sum(sources, adjusted_target)
    shards = sources.withColumns(
        {
            "target": adjusted_target,
            "shard": F.explode(F.sequence(F.lit(0), F.lit(plan.n_shards - 1))),
        }
    )
    n_blocks = round(total_tokens / block_tokens)
    shard_targets = shards.withColumn(
        "house", _div((F.col("shard").cast("long") + 1) * n_blocks, plan.n_shards)
    )
    previous_seats = F.lag("seats", default=0).over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    allocations = _apportion_shards(shard_targets, n_sources, total_tokens).withColumn(
        "earlier_blocks", previous_seats
    )
    return allocations.withColumn(
        "n_blocks", F.col("seats") - F.col("earlier_blocks")
    ).drop("seats")


def _rank_blocks(sources: DataFrame, block_tokens: int, plan: MixPlan) -> DataFrame:
    """Assign each source's blocks a zero-based ``rank`` by pass, then seeded hash, with any partial block last."""
    source_size = F.col("source_size")
    capacity = plan.max_passes * source_size

    def count_blocks(n_tokens: Column) -> Column:
        return _div(n_tokens + block_tokens - 1, block_tokens)

    sources = sources.select("source_no", "source_size")
    blocks = _explode_range(
        sources, "block", F.lit(0).cast("long"), count_blocks(capacity)
    )
    start = F.col("block") * block_tokens
    block_hash = F.xxhash64(F.lit(plan.seed), "source_no", "block")
    sort_key = F.when(start + block_tokens > capacity, 2**63 - 1).otherwise(block_hash)
    keyed_blocks = blocks.withColumns(
        {"pass": _div(start, source_size), "draw": sort_key}
    )
    ranked = with_position(
        keyed_blocks,
        Series(["source_no", "pass"], "draw", HASHES_PER_WINDOW),
        "position",
        "in_pass",
    )
    rank = count_blocks(F.col("pass") * source_size) + F.col("position") - 1
    return ranked.select("source_no", "block", rank.alias("rank"))


def _compute_document_spans(
    documents: DataFrame, block_tokens: int, plan: MixPlan
) -> DataFrame:
    """Compute each document's token span ``[start, stop)`` for every source block it overlaps."""
    passes = F.explode(F.sequence(F.lit(0), F.lit(plan.max_passes - 1)))
    doc_start = F.col("pass") * F.col("source_size") + F.col("offset")
    blocks = F.explode(
        F.sequence(
            _div(doc_start, block_tokens),
            _div(doc_start + F.col("size") - 1, block_tokens),
        )
    )
    start = F.col("block") * block_tokens - doc_start
    span_bounds = F.greatest(start, F.lit(0)).alias("start"), F.least(
        start + block_tokens, "size"
    ).alias("stop")
    doc_blocks = (
        documents.filter("size > 0")
        .withColumn("pass", passes)
        .withColumn("block", blocks)
    )
    return doc_blocks.select("source_no", "block", "doc_id", "offset", *span_bounds)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    plan: MixPlan = MixPlan(),
    size: Column | None = None,
) -> Mixture:
    """Sample a weighted mix from documents with ``doc_id``, ``source`` and ``text`` columns.

    ``weight`` is an expression over ``source``, ``source_no`` or ``source_size``; sources are numbered
    in code point order. ``size`` is a document's token count and defaults to its word count.
    The result is deterministic and meets each source's target to within about one block.

    A null source is treated as its own source and numbered last. Null or negative weights and sizes
    count as 0, and zero-weight sources and zero-size documents are never sampled. Long documents span
    multiple blocks. Duplicate rows and rows with a null id each count as a separate document. Other
    columns are ignored, and empty input produces an empty mix.
    """
    size = F.greatest(
        (word_count(F.col("text")) if size is None else size).cast("long"), F.lit(0)
    )
    sort_key = F.xxhash64(F.lit(plan.seed), "doc_id", "text")
    doc_sizes = materialize(
        docs.select("doc_id", "source", size.alias("size"), sort_key.alias("draw"))
    )
    sources = _allocate_token_targets(doc_sizes, weight, plan)
    source_lookup = sources.select(F.col("source").alias("name"), "source_no")
    indexed_docs = doc_sizes.join(source_lookup, F.equal_null("source", "name")).drop(
        "source", "name"
    )
    with_totals = with_running_totals(
        indexed_docs, Series(["source_no"], "draw", HASHES_PER_WINDOW), "size"
    )
    offset = F.col("size_so_far") - F.col("size")
    source_size = F.col("size_overall")
    documents = with_totals.select(
        "doc_id",
        "source_no",
        "size",
        offset.alias("offset"),
        source_size.alias("source_size"),
    )
    documents = materialize(documents)

    active_sources = sources.filter("target > 0")
    n_sources, total_tokens = _count_rows_and_sum(active_sources, F.col("target"))
    block_tokens = min(
        max(math.floor(total_tokens / max(n_sources, 1) / BLOCKS_PER_MEAN_SOURCE), 1),
        plan.block_tokens,
    )
    quotas = _compute_quotas(active_sources, block_tokens, plan)
    shard_slots = _explode_range(
        quotas, "rank", F.col("earlier_blocks"), F.col("n_blocks")
    ).select("source_no", "rank", "shard")
    # Force sort-merge joins: Spark estimates the size of exploded data from its small input and would broadcast it.
    selected = _rank_blocks(active_sources, block_tokens, plan).join(
        shard_slots.hint("merge"), ["source_no", "rank"]
    )
    spans = (
        selected.drop("rank")
        .hint("merge")
        .join(
            _compute_document_spans(documents, block_tokens, plan),
            ["source_no", "block"],
        )
    )
    return Mixture(sources, documents.drop("source_size"), quotas, spans)


def count_sampled_tokens(mixture: Mixture) -> DataFrame:
    """Return each document's source statistics, sampled token count (``taken``, including repeats) and ``pieces``."""
    join_keys = ["source_no", "offset"]
    sampled_totals = mixture.pieces.groupBy(*join_keys).agg(
        F.sum(F.col("stop") - F.col("start")).alias("taken"),
        F.sort_array(F.collect_list(F.struct("shard", "block", "start", "stop"))).alias(
            "pieces"
        ),
    )
    joined = mixture.documents.join(sampled_totals, join_keys, "left").join(
        mixture.sources, "source_no"
    )
    # An empty document shares its offset with the next one, so ignore its join match.
    is_sampled = (F.col("size") > 0) & F.col("taken").isNotNull()
    sampled_tokens = F.when(is_sampled, F.col("taken")).otherwise(0).alias("taken")
    spans = F.when(is_sampled, F.col("pieces")).otherwise(F.array()).alias("pieces")
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_tokens, "source", spans
    )
