"""Exact edit-distance self-join within blocks that avoids an all-pairs comparison.

If two texts are at most ``k`` edits apart and the longer is split into ``k + 1`` segments, one segment appears
unchanged in the other at nearly the same position (Li et al., "Pass-Join", 2011). With that segment removed they are
still at most ``k`` edits apart, so the argument applies recursively. Texts are first bucketed by block and length, and
an oversized bucket is split by shared segment as long as that at least halves its cost. Buckets that cannot be split
are compared in tiles distributed across tasks. No similar pair is missed, and identical texts are processed once
regardless of how many records contain them.

Texts in an oversized bucket often follow a template, so the entropy of each character position is measured. Segment
boundaries are chosen to divide the entropy equally, and the highest-entropy positions feed a cheap bitwise filter that
prunes nearly all candidate pairs before their edit distance is computed.

Each text is emitted as an *anchor* (the longer side of a pair) and as a *probe* for every anchor length it could
match. Probes are called ``seekers`` in column names.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    overlay,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hirelake.functions.measures import integer_divide
from hirelake.functions.text import composite_key
from hirelake.operators.relational import drop_singleton_keys, union_all
from hirelake.operators.skew import SALT, HotKeys, lookup_join
from hirelake.sources.scratch import materialize

# Records with the same text produce a quadratic number of pairs, so the hot key threshold is far lower than usual.
_HOT_TEXT_RECORDS = 1000

# Approximate cost of materializing and shuffling one entry, measured in comparisons.
_ENTRY_COST = 100

_HISTOGRAM_WORDS = 4

# Size of the position bitmasks: words per search radius (two high-entropy positions each), and number of radii.
_PLACE_PAIRS, _REACHES = 6, 4


def _character_histogram(text: str) -> Column:
    """Count the text's characters in 32 bins, packed into four words as 8-bit saturating unary counters."""
    one = lit(1).cast("long")
    char_bins = transform(
        split(text, ""), lambda char: F.ascii(char) % (8 * _HISTOGRAM_WORDS)
    )

    def build_word(word_index: int) -> Column:
        def increment_bin(acc: Column, char_bin: Column) -> Column:
            low_bit, bin_mask = (
                call_function("shiftleft", one * mask, char_bin % 8 * 8)
                for mask in (1, 255)
            )
            incremented = shiftleft(acc, 1).bitwiseOR(low_bit).bitwiseAND(bin_mask)
            return when(
                shiftright(char_bin, 3) == word_index, acc.bitwiseOR(incremented)
            ).otherwise(acc)

        return aggregate(char_bins, one - 1, increment_bin)

    return array(*map(build_word, range(_HISTOGRAM_WORDS)))


def _build_initial_buckets(records_df: DataFrame, min_similarity: int) -> DataFrame:
    """Bucket anchors and probes by block and anchor ``length``, with the maximum ``edits`` for that length."""
    text_length = F.length("text")
    lengths_df = records_df.groupBy("block").agg(
        collect_set(text_length).alias("lengths")
    )
    texts_df = lookup_join(
        records_df.select("text", "block").distinct(),
        lengths_df,
        "block",
        keys_like=records_df,
    )
    probe_lengths = F.filter(
        "lengths",
        lambda n: (n >= text_length) & (n * min_similarity <= text_length * 100),
    )
    entries_df = texts_df.withColumn("tallies", _character_histogram("text")).select(
        "text",
        "block",
        "tallies",
        posexplode(concat(array(text_length), probe_lengths)).alias("role", "length"),
    )
    return entries_df.withColumns(
        {
            "is_anchor": col("role") == 0,
            "edits": integer_divide(
                col("length") * (100 - min_similarity), lit(100)
            ).cast("int"),
            "bucket": xxhash64("block", "length"),
            "rest": col("text"),
            "letters": lit(None).cast("array<long>"),
        }
    ).drop("role")


def _split_buckets(entries_df: DataFrame) -> DataFrame:
    """Explode each entry into one child bucket per candidate segment, removing that segment from ``rest``."""
    length, edits, segment, start, size = map(
        col, ("length", "edits", "segment", "start", "size")
    )
    segment_start = col("cuts")[segment]
    segment_end = col("cuts")[segment + 1]
    segments_df = entries_df.withColumn("segment", explode(sequence(lit(0), edits)))
    segments_df = segments_df.withColumns(
        {"start": segment_start, "size": segment_end - segment_start}
    )
    # At least one shared segment has no more edits on either side than there are segments on that side.
    length_diff = F.length("rest") - length
    edits_after = edits - segment
    min_start = greatest(start - segment, start + length_diff - edits_after, lit(0))
    max_start = least(
        start + segment, start + length_diff + edits_after, F.length("rest") - size
    )
    starts = when(col("is_anchor"), array(start)).when(
        min_start <= max_start, sequence(min_start, max_start)
    )
    position = col("place") + 1
    split_df = segments_df.withColumn("place", explode(starts)).withColumns(
        {
            "bucket": xxhash64("bucket", segment, substring("rest", position, size)),
            "rest": overlay("rest", lit(""), position, size),
            "length": length - size,
        }
    )
    return split_df.select(entries_df.columns)


def _bucket_sizes() -> list[Column]:
    return [
        count_if("is_anchor").alias("anchors"),
        count_if(~col("is_anchor")).alias("seekers"),
    ]


def _compute_segment_layouts(anchors_df: DataFrame) -> DataFrame:
    """Compute each bucket's equal-entropy segment boundaries (``cuts``) and highest-entropy positions (``places``).

    Uses collision entropy (``variety``): the negative log of the probability that two anchors agree at a position.
    """
    count = col("count").cast("double")
    entropy = col("variety")
    edits = col("edits")
    chars_df = anchors_df.select(
        "bucket", edits, posexplode(split("rest", "")).alias("place", "letter")
    )
    positions = (
        chars_df.groupBy(chars_df.columns).count().groupBy("bucket", edits, "place")
    )
    positions = positions.agg(
        (log(F.sum(count) ** 2 / F.sum(count**2)) + 1e-6).alias("variety")
    )
    window = Window.partitionBy("bucket")
    cumulative_share = (
        F.sum(entropy).over(window.orderBy("place")) - entropy / 2
    ) / F.sum(entropy).over(window)
    layouts = positions.withColumn(
        "segment", floor(cumulative_share * (edits + 1))
    ).groupBy("bucket", edits)
    top_positions = F.slice(
        sort_array(collect_list(struct(-entropy, "place")))["place"],
        1,
        2 * _PLACE_PAIRS,
    )
    layouts = layouts.agg(
        collect_list("segment").alias("segments"), top_positions.alias("places")
    )
    boundaries = transform(
        sequence(lit(0), edits + 1),
        lambda n: F.size(F.filter("segments", lambda segment: segment < n)),
    )
    return layouts.select("bucket", boundaries.alias("cuts"), "places")


def _find_oversized_buckets(entries_df: DataFrame, max_anchors: int) -> DataFrame:
    """Return the buckets that have probes and more than ``max_anchors`` anchors, with sizes and segment layouts."""
    sizes_df = (
        entries_df.groupBy("bucket")
        .agg(*_bucket_sizes())
        .filter(col("anchors") > max_anchors)
    )
    oversized_df = materialize(sizes_df.filter(col("seekers") > 0), "crowded")
    if oversized_df.isEmpty():
        return oversized_df
    anchors_df = lookup_join(
        entries_df.filter("is_anchor"), oversized_df, "bucket", "left_semi"
    )
    return materialize(
        oversized_df.join(_compute_segment_layouts(anchors_df), "bucket"), "crowded"
    )


def _position_bitmasks() -> Column:
    """Build a 32-bit mask per position in ``places``: an anchor's character, or all probe characters it may align with.

    The search radius depends on the number of insertions. A probe therefore gets one set of masks per insertion count
    starting at 0, and the last set covers the maximum that its edit budget allows.
    """
    text = col("text")
    min_deletions = col("length") - F.length("text")
    max_insertions = floor((col("edits") - min_deletions) / 2).cast("int")
    empty_mask = lit(0).cast("long")

    def build_mask(radius: Column, position_index: Column) -> Column:
        def set_char_bit(acc: Column, char_index: Column) -> Column:
            bit = (
                F.ascii(substring(text, char_index + 1, 1)) % 32
                + position_index % 2 * 32
            )
            return acc.bitwiseOR(call_function("shiftleft", empty_mask + 1, bit))

        position = get("places", position_index)
        search_range = sequence(
            greatest(position - min_deletions - radius, lit(0)), position + radius
        )
        return coalesce(aggregate(search_range, empty_mask, set_char_bit), empty_mask)

    def build_word(word_index: Column) -> Column:
        insertions = floor(word_index / _PLACE_PAIRS).cast("int")
        first_index = word_index % _PLACE_PAIRS * 2
        radius = least(when(insertions < _REACHES - 1, insertions), max_insertions)
        return build_mask(radius, first_index).bitwiseOR(
            build_mask(radius, first_index + 1)
        )

    return transform(
        sequence(
            lit(0), when(col("is_anchor"), 1).otherwise(_REACHES) * _PLACE_PAIRS - 1
        ),
        build_word,
    )


def _missing_bits(name: str, count: int, offset: int = 0) -> Column:
    """Count the bits set in the anchor's ``name`` words but not in the probe's, which are read from ``offset``."""
    word_pairs = (
        (col(f"anchor_{name}{n}"), col(f"{name}{offset + n}")) for n in range(count)
    )
    return reduce(
        add,
        (
            bit_count(anchor.bitwiseAND(bitwise_not(probe)))
            for anchor, probe in word_pairs
        ),
    )


def _passes_position_filter() -> Column:
    """Check the edit budget: one edit per insertion, plus one per anchor character missing within that radius."""
    mismatches = [
        _missing_bits("letters", _PLACE_PAIRS, insertions * _PLACE_PAIRS)
        for insertions in range(_REACHES)
    ]
    return (mismatches[-1] <= col("edits")) & (
        least(*map(add, mismatches, range(_REACHES))) <= col("edits")
    )


def _worth_splitting(children: DataFrame, crowded: DataFrame) -> DataFrame:
    """Return the oversized buckets, as ``parent``, whose child buckets cost at most half as much in total."""
    num_anchors = col("anchors").cast("double")
    num_probes = col("seekers")
    cost = F.sum(
        num_anchors * num_probes + _ENTRY_COST * (num_anchors + num_probes)
    ).alias("work")
    split_costs_df = (
        children.groupBy("parent", "bucket")
        .agg(*_bucket_sizes())
        .groupBy("parent")
        .agg(cost)
    )
    costs_df = split_costs_df.join(
        crowded.withColumnRenamed("bucket", "parent"), "parent"
    )
    return materialize(
        costs_df.filter(col("work") * 2 <= num_anchors * num_probes).select("parent"),
        "split",
    )


def _repartition_fixed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _tile_buckets(entries_df: DataFrame, tile_size: int) -> DataFrame:
    """Replicate the entries of buckets with known sizes into tiles, so each anchor-probe pair is in exactly one."""
    is_anchor = col("is_anchor")
    own_index = col("own")
    other_index = col("other")
    grid_rows, grid_cols = (
        ceil(col(count_col) / tile_size) for count_col in ("anchors", "seekers")
    )
    tiled_df = entries_df.withColumn(
        "own", pmod(xxhash64("text"), when(is_anchor, grid_rows).otherwise(grid_cols))
    )
    tiled_df = tiled_df.withColumn(
        "other",
        explode(sequence(lit(0), when(is_anchor, grid_cols).otherwise(grid_rows) - 1)),
    )
    tile_id = when(is_anchor, xxhash64("bucket", own_index, other_index)).otherwise(
        xxhash64("bucket", other_index, own_index)
    )
    return tiled_df.withColumn("bucket", tile_id)


def _split_to_max_size(
    entries_df: DataFrame, max_anchors: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split oversized buckets repeatedly. Return the entries in buckets within ``max_anchors`` and the tiled rest."""
    small_dfs = []
    tiled_dfs = []
    columns = entries_df.columns
    while not (
        oversized_df := _find_oversized_buckets(entries_df, max_anchors)
    ).isEmpty():
        small_dfs.append(
            lookup_join(entries_df, oversized_df, "bucket", "left_anti").select(columns)
        )
        members_df = lookup_join(
            entries_df, oversized_df, "bucket", "inner"
        ).withColumn("parent", col("bucket"))
        # Position bitmasks refer to the full text, so they are computed only in an entry's initial bucket.
        bitmasks = coalesce("letters", _position_bitmasks())
        members_df = materialize(
            _repartition_fixed(members_df, "text").withColumn("letters", bitmasks),
            "crowds",
        )
        # Splitting replicates each probe about segments^2 / 2 times, which is never worth it for long texts.
        splittable_df = members_df.filter(
            (col("edits") + 1) ** 2 * _ENTRY_COST <= col("anchors")
        )
        children_df = _split_buckets(splittable_df.select(*columns, "parent", "cuts"))
        split_parents_df = _worth_splitting(children_df, oversized_df)
        unsplit_df = lookup_join(members_df, split_parents_df, "parent", "left_anti")
        tiled_dfs.append(
            _tile_buckets(unsplit_df, max_anchors // 4 + 1).select(columns)
        )
        entries_df = materialize(
            lookup_join(
                children_df, split_parents_df, "parent", "left_semi", members_df
            ).select(columns),
            "texts",
        )
    return [*small_dfs, entries_df], tiled_dfs


def _split_join_sides(
    entries_df: DataFrame, with_letters: bool
) -> tuple[DataFrame, DataFrame]:
    """Split entries into probes and anchors, flattening the histogram and bitmask arrays into one column per word.

    Indexing into the arrays for every pair would make the join several times slower.
    """

    def flatten_words(prefix: str, num_radii: int) -> list[Column]:
        word_counts = {
            "tallies": _HISTOGRAM_WORDS,
            "letters": num_radii * _PLACE_PAIRS if with_letters else 0,
        }
        return [
            zeroifnull(col(key)[n]).alias(f"{prefix}{key}{n}")
            for key in word_counts
            for n in range(word_counts[key])
        ]

    sized_df = entries_df.withColumn("size", F.length("text"))
    common_cols = ("text", "size", "block")
    probes_df = sized_df.filter(~col("is_anchor")).select(
        "bucket", "edits", *common_cols, *flatten_words("", _REACHES)
    )
    anchor_cols = (col(name).alias(f"anchor_{name}") for name in common_cols)
    return probes_df, sized_df.filter("is_anchor").select(
        "bucket", *anchor_cols, *flatten_words("anchor_", 1)
    )


def _find_similar_texts(
    records_df: DataFrame, min_similarity: int, max_anchors: int
) -> DataFrame:
    """Return every pair of distinct texts within a block that meets the similarity threshold."""
    small_dfs, tiled_dfs = _split_to_max_size(
        materialize(_build_initial_buckets(records_df, min_similarity), "texts"),
        max_anchors,
    )
    probes_df, anchors_df = _split_join_sides(
        union_all(small_dfs), with_letters=bool(tiled_dfs)
    )
    candidates_df = lookup_join(probes_df, anchors_df.hint("merge"), "bucket", "inner")
    # Each character of the longer text that is missing from the other costs an edit, which prunes most pairs cheaply.
    may_match = _missing_bits("tallies", _HISTOGRAM_WORDS) <= col("edits")
    if tiled_dfs:
        probes_df, anchors_df = (
            _repartition_fixed(df, "bucket")
            for df in _split_join_sides(union_all(tiled_dfs), with_letters=True)
        )
        candidates_df = candidates_df.unionByName(
            probes_df.join(anchors_df.hint("merge"), "bucket")
        )
        may_match &= _passes_position_filter()

    text, anchor_text, anchor_length = map(col, ("text", "anchor_text", "anchor_size"))
    is_ordered = (text < anchor_text) | (col("size") < anchor_length)
    # Given a threshold, levenshtein uses the banded algorithm and returns -1 when the threshold is exceeded.
    distance = call_function("levenshtein", text, anchor_text, col("edits"))
    similar_df = candidates_df.filter(
        may_match & is_ordered & (col("block") == col("anchor_block")) & (distance >= 0)
    )
    similarity = (anchor_length - distance) * 100.0 / anchor_length
    return similar_df.select(
        "block", text, anchor_text.alias("longer"), similarity.alias("similarity")
    ).distinct()


def _match_variants(
    records_df: DataFrame, min_similarity: int, max_anchors: int
) -> tuple[DataFrame, DataFrame]:
    """Return the records that share a block, keyed by ``variant`` (block and text), and the similar variant pairs."""
    if not 0 < min_similarity <= 100:
        raise ValueError("min_similarity is a percentage above 0")
    variant = composite_key("block", "text").alias("variant")
    candidates_df = materialize(
        drop_singleton_keys(records_df, "block").select("*", variant), "shared-blocks"
    )
    # Materialize so the optimizer cannot push null checks from downstream joins into the pairwise comparison.
    similar_df = materialize(
        _find_similar_texts(candidates_df, min_similarity, max_anchors), "similar-texts"
    )
    return candidates_df, similar_df.select(
        variant, composite_key("block", "longer").alias("other"), "block", "similarity"
    )


def _join_on_variant(
    records_df: DataFrame, matches_df: DataFrame, hot: HotKeys
) -> DataFrame:
    """Run a many-to-many join on ``variant``, salting hot keys."""
    join_keys = hot.salted(["variant"])
    left_df, right_df = (
        _repartition_fixed(df, *join_keys)
        for df in (hot.spread(records_df), hot.replicate(matches_df))
    )
    return left_df.join(right_df.hint("merge"), join_keys).drop(SALT, "variant")


def find_similar_pairs(
    records_df: DataFrame, min_similarity: int, max_anchors: int = 1000
) -> DataFrame:
    """Return every pair of records in the same block whose texts are at least ``min_similarity`` percent similar.

    ``records_df`` must have a unique ``id``, a non-null ``block`` and a non-empty ``text``. The result has ``low_id``,
    ``high_id``, ``block`` and ``similarity``, defined as ``100 * (1 - edit distance / longer length)``.
    ``max_anchors`` trades bucket splitting against pairwise comparisons and does not affect the result.
    """
    candidates_df, similar_df = _match_variants(records_df, min_similarity, max_anchors)
    duplicates_df = (
        candidates_df.groupBy("variant", "block").count().filter(col("count") > 1)
    )
    matches_df = similar_df.union(
        duplicates_df.select("variant", "variant", "block", lit(100.0))
    )

    hot_keys = HotKeys.above(candidates_df, "variant", _HOT_TEXT_RECORDS)
    left_matches_df = _join_on_variant(
        candidates_df.select("id", "variant"), matches_df, hot_keys
    ).withColumnRenamed("other", "variant")
    pairs_df = _join_on_variant(
        candidates_df.select(col("id").alias("other_id"), "variant"),
        left_matches_df,
        hot_keys,
    )
    return pairs_df.filter(
        (col("similarity") < 100) | (col("id") < col("other_id"))
    ).select(
        least("id", "other_id").alias("low_id"),
        greatest("id", "other_id").alias("high_id"),
        "block",
        "similarity",
    )


def find_min_partners(
    records_df: DataFrame, min_similarity: int, max_anchors: int = 1000
) -> DataFrame:
    """Return the lowest ``partner`` of each ``id`` that ``find_similar_pairs`` would match, without building pairs."""
    candidates_df, similar_df = _match_variants(records_df, min_similarity, max_anchors)
    record_id, min_id = col("id"), col("lowest")
    min_ids_df = materialize(
        candidates_df.groupBy("variant").agg(F.min(record_id).alias("lowest")),
        "lowest-ids",
    )
    members_df = lookup_join(
        candidates_df.select("id", "variant"), min_ids_df, "variant"
    )
    neighbours_df = similar_df.select("variant", "other").union(
        similar_df.select("other", "variant")
    )
    neighbours_df = lookup_join(
        neighbours_df, min_ids_df.toDF("other", "similar"), "other"
    )
    partners = union_all(
        [members_df.filter(record_id != min_id), neighbours_df]
    ).groupBy("variant")
    partners = partners.agg(
        F.min(min_id).alias("lowest"),
        F.min(record_id).alias("second"),
        F.min("similar").alias("similar"),
    )
    partner_id = least(
        when(record_id == min_id, col("second")).otherwise(min_id), "similar"
    )
    return lookup_join(candidates_df, partners, "variant", "inner").select(
        record_id, partner_id.alias("partner")
    )
