"""Weighted source mixing, interleaved so that every contiguous range of the output approximates the target weights.

Each source's documents are reshuffled for each epoch, concatenated up to the source's target word count and split into
fixed-size blocks. The mix has one slot per block. Slot ``i`` maps to the point ``i`` times the golden ratio, modulo 1,
and is assigned to the source whose interval of the cumulative weights contains that point. Each source's slots are
ranked, and its n-th slot receives its n-th block. The ratio is rounded to a fraction with the slot count as its
denominator, so the points form a lattice and every source gets exactly its share.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hirelake.functions.measures import integer_divide
from hirelake.functions.text import constant_map
from hirelake.llm.columns import text_or_empty
from hirelake.llm.relational import with_prefix_sums
from hirelake.llm.steps import CheckpointFn, store, working_steps
from hirelake.operators.skew import lookup_join

# Maps a source and its zero-based index (in code point order, nulls last) to its weight.
WeightFn = Callable[[Column, Column], Column]


def named_weights(weights: Mapping[str, float]) -> WeightFn:
    """Assign weights by source name. Unlisted sources are excluded."""
    return lambda source, _: constant_map(weights, "double")[source]


def cyclic_weights(*weights: float) -> WeightFn:
    """Assign weights to the sources in sorted order, cycling through the given values."""
    return lambda _, index: lit(list(weights))[index % len(weights)]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The word budget is ``volume`` times the corpus word count and is allocated by weight. Sources without a positive
    weight are excluded. Each source is capped at ``max_repeats`` times its own word count, and any shortfall is
    redistributed among the other sources.
    """

    weigh: WeightFn = cyclic_weights(1)
    volume: float = 1.0
    max_repeats: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.volume, self.max_repeats, self.block_words) <= 0:
            raise ValueError("volume, max_repeats and block_words must be positive")


def _target_word_count(sources: DataFrame, config: MixConfig) -> Column:
    """Compute each source's target word count. Each pass divides the remaining budget among uncapped sources."""
    weight = col("weight")
    size = col("source_size")
    max_words = when(weight > 0, size * config.max_repeats).otherwise(0).cast("double")
    is_capped, prev_num_capped = max_words == 0, None
    while True:
        remaining_words = F.sum(size) * config.volume - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        budget, total_weight, num_capped = sources.agg(
            remaining_words, F.sum(when(~is_capped, weight)), count_if(is_capped)
        ).first()
        share = budget * weight / total_weight if total_weight else max_words
        if num_capped == prev_num_capped:
            return when(is_capped, max_words).otherwise(share)
        is_capped = is_capped | (share >= max_words)
        prev_num_capped = num_capped


def _ceil_div(amount: Column, unit: Column | int) -> Column:
    return zeroifnull(integer_divide(amount + unit - 1, lit(unit)))


def _plan_quotas(
    doc_sizes: DataFrame, config: MixConfig, checkpoint: CheckpointFn
) -> DataFrame:
    """Return one row per source, with its word ``quota`` and its global word and block offsets."""
    size, quota = col("source_size"), col("quota")
    sources = doc_sizes.groupBy("source_key", "key.source").agg(
        F.sum("size").alias("source_size")
    )
    sources = with_prefix_sums(sources, ["source_key"], checkpoint, number=1)
    sources = checkpoint(
        sources.withColumn(
            "weight", config.weigh(col("source"), col("number")).cast("double")
        )
    )
    sources = (
        sources.withColumn("target", _target_word_count(sources, config))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("repeats", _ceil_div(quota, size))
    )
    increments = {
        "first_word": col("repeats") * size,
        "first_block": _ceil_div(quota, config.block_words),
    }
    return with_prefix_sums(sources, ["number"], checkpoint, **increments)


def golden_stride(num_slots: int) -> int:
    """Return a stride near ``num_slots`` over the golden ratio that visits every slot with low discrepancy.

    Discrepancy depends on the continued fraction terms of the stride-to-slots ratio, so the stride with the lowest sum
    of terms is chosen.
    """

    def sum_terms(numerator: int, denominator: int) -> int:
        return (
            numerator // denominator + sum_terms(denominator, numerator % denominator)
            if denominator
            else 0
        )

    ideal = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = (
        stride
        for stride in range(max(ideal - 100, 1), ideal + 100)
        if math.gcd(stride, num_slots) == 1
    )
    return min(
        candidates,
        key=lambda stride: (sum_terms(num_slots, stride), abs(stride - ideal)),
    )


def _assign_slots(spans: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return each ``slot`` with its assigned ``block``.

    Blocks are numbered consecutively across sources, so block numbers act as integer cumulative weights: a point
    belongs to the source of the block with the same number.
    """
    block_sources = spans.filter(col("place") == 0).select(
        col("block").alias("point"), "number"
    )
    num_slots = block_sources.count()
    point = pmod(
        col("slot").cast("decimal(19, 0)") * golden_stride(max(num_slots, 1)),
        lit(num_slots),
    ).cast("long")
    slots = (
        spans.sparkSession.range(num_slots)
        .toDF("slot")
        .withColumn("point", point)
        .join(block_sources, "point")
    )
    return with_prefix_sums(slots, ["number", "slot"], checkpoint, block=1).select(
        "slot", "block"
    )


def _pieces(
    doc_quotas: DataFrame, config: MixConfig, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the document spans that fill each ``block``."""
    size = col("size")
    start = col("start")
    block = col("block")
    copies = doc_quotas.filter((size > 0) & (col("repeats") > 0)).select(
        "key",
        "size",
        "number",
        "quota",
        "first_word",
        "first_block",
        explode(sequence(lit(0), col("repeats") - 1)).alias("repeat"),
    )
    shuffled = copies.withColumn("draw", xxhash64("key.id", "repeat", lit(config.seed)))
    with_offsets = with_prefix_sums(
        shuffled, ["number", "repeat", "draw", "key"], checkpoint, offset=size
    )
    with_offsets = with_offsets.withColumn(
        "start", col("offset") - col("first_word")
    ).filter(start < col("quota"))
    end = least(start + size, "quota")
    block_size = lit(config.block_words)
    blocks = sequence(
        integer_divide(start, block_size), integer_divide(end - 1, block_size)
    )
    span_start = greatest(start, block * block_size)
    span_end = least(end, (block + 1) * block_size)
    return with_offsets.withColumn("block", explode(blocks)).select(
        (block + col("first_block")).alias("block"),
        (span_start - block * block_size).alias("place"),
        "number",
        "key",
        "size",
        "repeat",
        (span_start - start).alias("first_word"),
        (span_end - span_start).alias("words"),
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned source mix. The ``key`` column in its tables is a struct of document id and source."""

    _docs: DataFrame
    _key: Column
    _id_column: str
    _sized: DataFrame
    _pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return one row per document span: ``words`` words from ``first_word``, at offset ``place`` in ``slot``."""
        doc_id = col("key.id").alias(self._id_column)
        return self._pieces.select(
            "slot", "place", "key.source", doc_id, "repeat", "first_word", "words"
        )

    def _usage(self) -> DataFrame:
        doc_usage = self._pieces.groupBy("key").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self._sized.join(doc_usage, "key", "left").withColumn(
            "taken", zeroifnull("taken")
        )

    def usage(self) -> DataFrame:
        """Return per-document id, ``size``, ``source_size``, ``target``, words ``taken``, ``source`` and ``first_slot``."""
        doc_id = col("key.id").alias(self._id_column)
        return self._usage().select(
            doc_id, "size", "source_size", "target", "taken", "key.source", "first_slot"
        )

    def documents(self) -> DataFrame:
        """Return the input rows in schedule order, repeated once for each time they are sampled.

        Texts are not split, so each document is ordered by the position of its first word. The document that crosses
        a source's target is included if at least half of its words are sampled.
        """
        copies = self._pieces.groupBy("key", "repeat", "size")
        copies = copies.agg(
            F.sum("words").alias("words"), F.min(struct("slot", "place")).alias("start")
        )
        sampled = copies.filter(col("words") * 2 >= col("size")).groupBy("key")
        rows = self._docs.select(self._key, struct("*").alias("row"))
        rows = lookup_join(
            rows, sampled.agg(collect_list("start").alias("starts")), "key", "inner"
        )
        return (
            rows.select("row", inline("starts"))
            .orderBy("slot", "place")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix in which each source contributes its target word count, rounded to the nearest word.

    The result is deterministic regardless of partitioning. A document's size is its word count, split on ASCII
    whitespace. Null and blank texts have size 0 and are never sampled. Texts may be of any length, and one longer than
    a block continues in its source's next slot. Null is treated as a regular source. Rows with the same id (including
    null) and source count as one document: their sizes are summed and they are sampled together. Other columns are
    ignored, and empty input produces an empty mix.
    """
    key = struct(
        col(id_column).alias("id"), col(source_column).cast("string").alias("source")
    ).alias("key")
    word_count = regexp_count(text_or_empty(text_column), lit(r"[^\x20\x09-\x0D]+"))
    # Non-null join key that preserves the source sort order, with nulls last.
    source_key = coalesce(concat(lit("named "), "key.source"), lit("unnamed"))
    doc_sizes = (
        docs.groupBy(key)
        .agg(F.sum(word_count).alias("size"))
        .withColumn("source_key", source_key)
    )
    doc_sizes = store(doc_sizes, "document-sizes")
    with working_steps(docs.sparkSession, "mix") as checkpoint:
        doc_quotas = lookup_join(
            doc_sizes,
            store(_plan_quotas(doc_sizes, config, checkpoint), "mix-plan"),
            "source_key",
            "inner",
        )
        spans = checkpoint(_pieces(doc_quotas, config, checkpoint))
        return MixPlan(
            docs,
            key,
            id_column,
            doc_quotas,
            store(
                spans.join(_assign_slots(spans, checkpoint), "block"), "mix-schedule"
            ),
        )
