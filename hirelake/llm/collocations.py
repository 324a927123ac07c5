"""Collocation mining by dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is partitioned into shards, which are scanned round-robin. Initially only single words are counted. An
n-gram becomes a candidate as soon as its (n-1)-word prefix and suffix are both frequent, so its counter can open
mid-cycle, alongside counters for other lengths. A counter closes after covering every shard once, which makes its
count exact. The scan ends when no counters are open.

Counters are DataFrame rows keyed by the phrase itself. To generate candidates, a task needs only the step at which
each phrase became frequent, and those steps are broadcast in a hash table of bounded size. A hash collision can open
a counter early or unnecessarily, but never changes a count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from hirelake.functions.measures import integer_divide, to_wide_decimal
from hirelake.llm.batches import (
    hash_texts,
    map_batch_slices,
    get_bytes_and_offsets,
    splitmix64,
    split_words,
)
from hirelake.llm.columns import text_or_empty
from hirelake.llm.steps import step_settings, store, working_steps
from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import IterationState, temporary_folder

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

UNKNOWN_LANGUAGE = "und"

# The score of a phrase whose parts occur only within that phrase.
MAX_SCORE = 1_000_000

_COUNTER_SCHEMA = "lang string, phrase string, opened short, count long"
_NOT_FREQUENT = 255
_WORDS_PER_CELL, _MIN_CELLS = 16, 1 << 16
_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class PhraseSettings:
    """Settings for frequent phrase mining.

    A phrase of up to ``max_words`` words is frequent if it occurs at least ``min_count`` times in one language.
    ``shards`` is the number of steps per cycle, and ``max_table_bytes`` caps the size of the broadcast hash table.
    Neither of these two affects the result.
    """

    min_count: int = 30
    max_words: int = 4
    shards: int = 3
    max_table_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.max_words - 1, self.shards, self.max_table_bytes)
            < 1
        ):
            raise ValueError(
                "max_words must be at least 2, and the other settings at least 1"
            )
        if self.shards * self.max_words >= _NOT_FREQUENT:
            raise ValueError(f"shards times max_words must be below {_NOT_FREQUENT}")


def _pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts at phrase delimiters, which become spaces. Return each segment's text index and the segments."""
    data, offsets = get_bytes_and_offsets(texts)
    cleaned_bytes = data.tobytes().translate(
        bytes.maketrans(_PHRASE_DELIMITERS, b" " * len(_PHRASE_DELIMITERS))
    )
    starts = np.sort(
        np.append(
            offsets, np.flatnonzero(np.frombuffer(cleaned_bytes, np.uint8) != data)
        )
    )
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(cleaned_bytes)
    )
    return np.searchsorted(offsets[:-1], starts[:-1], "right") - 1, segments.cast(
        pa.string()
    )


def _hash_to_cells(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map each phrase hash to two cell indices in a hash table of ``size`` cells."""
    return (np.stack([hashes >> 32, hashes & 0xFFFFFFFF]) * np.uint64(size) >> 32).view(
        np.int64
    )


def _count_candidate_phrases(
    reached: Broadcast, step: int, settings: PhraseSettings, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Count occurrences in ``docs`` of the candidate phrases, of any length, whose counters are open at ``step``."""
    doc_indices, segments = _pieces(pc.ascii_lower(docs["text"]))
    segment_indices, word_ids, vocabulary = split_words(segments)
    languages = docs["lang"].dictionary_encode()
    language_ids = languages.indices.to_numpy()[doc_indices][segment_indices]
    word_hashes = hash_texts(vocabulary)[word_ids]

    def count_ngrams(
        starts: np.ndarray, opened_at: np.ndarray, num_words: int
    ) -> Iterator[pa.RecordBatch]:
        is_open = (opened_at <= step) & (opened_at > step - settings.shards)
        starts, word_columns = starts[is_open], [f"word{i}" for i in range(num_words)]
        keys = {"lang": language_ids[starts], "opened": opened_at[is_open]}
        keys |= {name: word_ids[starts + i] for i, name in enumerate(word_columns)}
        for batch in (
            pa.table(keys)
            .group_by(list(keys), use_threads=False)
            .aggregate([([], "count_all")])
            .to_batches()
        ):
            words = [vocabulary.take(batch[name]) for name in word_columns] or [
                pa.repeat("", len(batch))
            ]
            columns = languages.dictionary.take(
                batch["lang"]
            ), pc.binary_join_element_wise(*words, " ")
            yield pa.record_batch(
                [*columns, batch["opened"], batch["count_all"]],
                ["lang", "phrase", "opened", "count"],
            )

    starts, opened_at = np.arange(len(word_ids)), np.zeros(len(word_ids), np.int16)
    hashes = hash_texts(languages.dictionary)[language_ids]
    yield from count_ngrams(starts, opened_at, 0)
    for num_words in range(1, settings.max_words):
        yield from count_ngrams(starts, opened_at, num_words)
        hashes = splitmix64(hashes + word_hashes[starts + num_words - 1])
        frequent_at = np.maximum(
            reached.value[_hash_to_cells(hashes, len(reached.value))].max(axis=0),
            opened_at + 1,
        )
        opened_at = np.maximum(frequent_at[:-1], frequent_at[1:])
        extendable = np.flatnonzero(
            (opened_at <= step)
            & (np.diff(starts) == 1)
            & (np.diff(segment_indices[starts]) == 0)
        )
        starts, opened_at, hashes = (
            starts[extendable],
            opened_at[extendable],
            hashes[extendable],
        )
    yield from count_ngrams(starts, opened_at, settings.max_words)


def _map_phrases_to_cells(
    size: int, phrases: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    phrase_indices, word_ids, vocabulary = split_words(phrases["phrase"])
    hashes = hash_texts(phrases["lang"])
    word_hashes = hash_texts(vocabulary)[word_ids]
    positions = np.arange(len(phrase_indices)) - np.searchsorted(
        phrase_indices, phrase_indices
    )
    for position in np.unique(positions):
        rows = phrase_indices[positions == position]
        hashes[rows] = splitmix64(hashes[rows] + word_hashes[positions == position])
    yield pa.record_batch({"cell": _hash_to_cells(hashes, size).ravel()})


def _mark_frequent(reached: np.ndarray, phrases: DataFrame, step: int) -> bool:
    """Mark ``phrases`` as frequent from ``step`` in the ``reached`` hash table, and return whether there were any.

    Cells are collected to the driver as a bitmap, so the data collected is bounded regardless of the number of phrases.
    """
    cells_df = map_batch_slices(
        phrases.select("lang", "phrase"),
        partial(_map_phrases_to_cells, len(reached)),
        "cell long",
    )
    bitmap_df = cells_df.groupBy(shiftright("cell", 6)).agg(
        expr("bit_or(shiftleft(1L, int(cell % 64)))")
    )
    block_indices, masks = (column.to_numpy() for column in bitmap_df.toArrow().columns)
    for bit in range(64):
        cell_indices = block_indices[masks >> bit & 1 == 1] * 64 + bit
        reached[cell_indices] = np.minimum(reached[cell_indices], step)
    return len(block_indices) > 0


def _word_count(phrase: Column | str) -> Column:
    return regexp_count(phrase, lit("[^ ]+"))


def _scan_shards(
    sharded_df: DataFrame, settings: PhraseSettings, state: IterationState
) -> DataFrame:
    """Scan the shards round-robin until every counter has closed, and return the remaining counters."""
    count, opened_at = col("count"), col("opened")
    reached = np.full(1, _NOT_FREQUENT, np.uint8)
    counters_df = None
    step = 0
    last_opened_at = 0
    while step < last_opened_at + settings.shards:
        reached_broadcast = sharded_df.sparkSession.sparkContext.broadcast(reached)
        shard_df = sharded_df.filter(col("shard") == step % settings.shards).select(
            "lang", "text"
        )
        counts_df = map_batch_slices(
            shard_df,
            partial(_count_candidate_phrases, reached_broadcast, step, settings),
            _COUNTER_SCHEMA,
            _SLICE_BYTES,
        )
        counts_df = counts_df.withColumn("was_frequent", lit(False))
        if counters_df is not None:
            counts_df = counts_df.unionByName(
                counters_df.withColumn("was_frequent", count >= settings.min_count)
            )
        step += 1
        totals = counts_df.groupBy("lang", "phrase", opened_at)
        totals = totals.agg(
            F.sum(count).alias("count"), bool_or("was_frequent").alias("was_frequent")
        )
        counters_df = state.save(
            totals.filter(
                (count >= settings.min_count) | (opened_at > step - settings.shards)
            )
        )
        reached_broadcast.destroy()
        if step == 1:
            (estimated_words,) = (
                counters_df.filter(col("phrase") == "")
                .agg(zeroifnull(F.sum(count)) * settings.shards)
                .first()
            )
            reached = np.full(
                min(
                    estimated_words // _WORDS_PER_CELL + _MIN_CELLS,
                    settings.max_table_bytes,
                ),
                _NOT_FREQUENT,
                np.uint8,
            )
        newly_frequent_df = counters_df.filter(
            (count >= settings.min_count) & ~col("was_frequent")
        )
        if _mark_frequent(
            reached,
            newly_frequent_df.filter(
                _word_count("phrase").between(1, settings.max_words - 1)
            ),
            step,
        ):
            last_opened_at = step
    return counters_df


def find_frequent_phrases(
    docs: DataFrame,
    settings: PhraseSettings = PhraseSettings(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang`` with its number of ``words`` and exact ``count``, including overlaps.

    Texts are lowercased (ASCII only), split into segments at line breaks and ``.,;:!?``, and split into words at
    spaces and tabs. A phrase is a run of consecutive words within one segment, joined by single spaces. The result
    also includes single words and the empty phrase, whose count is the language's total word count.

    A null text has no words, and a null language becomes ``und``. Texts may be of any length, and duplicate rows are
    each counted. Other columns, including the id, are ignored. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    language = make_valid_utf8(col(language_column).cast("string"))
    texts_df = docs.select(
        coalesce(language, lit(UNKNOWN_LANGUAGE)), text_or_empty(text_column)
    ).toDF("lang", "text")
    texts_df = texts_df.withColumn(
        "shard", monotonically_increasing_id() % settings.shards
    )
    with step_settings(spark), temporary_folder(
        spark, "shards"
    ) as shards_path, IterationState("counters") as state:
        texts_df.write.parquet(shards_path, partitionBy="shard")
        counters_df = _scan_shards(
            spark.read.schema(texts_df.schema).parquet(shards_path), settings, state
        )
        frequent_df = counters_df.filter(col("count") >= settings.min_count)
        return store(
            frequent_df.select(
                "lang", "phrase", _word_count("phrase").alias("words"), "count"
            ),
            "frequent-phrases",
        )


def _subphrase(start: Column | int, num_words: Column) -> Column:
    return array_join(F.slice(split("phrase", " "), start, num_words), " ")


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that occur within a single longer phrase at least ``percent`` percent of the time.

    A phrase is at least as frequent as any phrase containing it, so only phrases one word longer need to be checked.
    """
    subphrase_length = col("words") - 1
    subphrases = explode(
        array(_subphrase(1, subphrase_length), _subphrase(2, subphrase_length))
    ).alias("phrase")
    by_subphrase = (
        phrases.filter(subphrase_length > 1)
        .select("lang", subphrases, "count")
        .groupBy("lang", "phrase")
    )
    joined_df = phrases.join(
        by_subphrase.agg(F.max("count").alias("longer")), ["lang", "phrase"], "left"
    )
    is_subsumed = (
        to_wide_decimal(col("longer")) * 100 >= to_wide_decimal(col("count")) * percent
    )
    return joined_df.filter(~is_subsumed.eqNullSafe(True)).drop("longer")


def score_collocations(frequent_df: DataFrame, fragment_percent: int = 80) -> DataFrame:
    """Score the multi-word phrases from ``find_frequent_phrases`` by association strength.

    Each split point divides a phrase into two parts that occur ``left_count`` and ``right_count`` times, and is scored
    by their Dice coefficient in millionths, rounded down exactly. The phrase's ``score`` is the minimum over its split
    points, and ``cut`` is the earliest split point with that score. ``total_words`` is the language's total word count.
    A phrase is dropped if a longer frequent phrase containing it occurs at least ``fragment_percent`` percent as
    often. Empty input gives an empty result.
    """
    split_point = col("cut")
    num_words = col("words")
    with working_steps(frequent_df.sparkSession, "collocations") as save:
        phrases_df = _drop_subsumed_phrases(
            frequent_df.filter(num_words > 1), fragment_percent
        )
        splits_df = phrases_df.withColumn(
            "cut", explode(sequence(lit(1), num_words - 1))
        )
        joined_df = splits_df = save(
            splits_df.withColumns(
                {
                    "left": _subphrase(1, split_point),
                    "right": _subphrase(split_point + 1, num_words - split_point),
                }
            )
        )
        for side in ("left", "right"):
            side_counts_df = frequent_df.select("phrase", "lang", "count").toDF(
                side, "lang", f"{side}_count"
            )
            joined_df = lookup_join(
                joined_df, side_counts_df, [side, "lang"], "inner", keys_like=splits_df
            )
        score = integer_divide(
            to_wide_decimal(col("count")) * 2 * MAX_SCORE,
            to_wide_decimal(col("left_count")) + col("right_count"),
        )
        min_score_split = F.min(
            struct(score.alias("score"), split_point, "left_count", "right_count")
        ).alias("weakest")
        scored_df = save(
            joined_df.groupBy("lang", "phrase", "count").agg(min_score_split)
        )
        word_totals_df = frequent_df.filter(num_words == 0).select(
            "lang", col("count").alias("total_words")
        )
        scored_df = lookup_join(scored_df, save(word_totals_df), "lang", "inner")
        return store(
            scored_df.select("lang", "phrase", "count", "weakest.*", "total_words"),
            "collocations",
        )


def top_collocations(scored_df: DataFrame, per_language: int) -> DataFrame:
    """Return the top ``per_language`` rows of ``score_collocations`` for each language, with a 1-based ``rank``.

    Rows are ordered by descending score, descending count, then phrase. To limit skew, each language is ranked within
    hash buckets first, so only the top rows of each bucket are shuffled to a single task.
    """

    def select_top_k(df: DataFrame, *bucket_columns: Column) -> DataFrame:
        window = Window.partitionBy("lang", *bucket_columns).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window).cast("long")).filter(
            col("rank") <= per_language
        )

    # This bucket count gives both ranking stages about the same number of rows per task.
    num_buckets = math.isqrt(scored_df.count() // max(per_language, 1)) + 1
    return select_top_k(
        select_top_k(scored_df, pmod(xxhash64("phrase"), lit(num_buckets)))
    )
