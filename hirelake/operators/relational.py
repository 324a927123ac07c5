"""Generic relational helpers for unions, deduplication and duplicate key detection."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from hirelake.operators.skew import estimate_input_bytes, lookup_join

# The ``may_have_duplicate_key`` bitmap gets one 64-bit word per this many input bytes, capped at 4 MB in total.
_INPUT_BYTES_PER_WORD = 1024
_MAX_WORDS = 1 << 19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a column that holds each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def first_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark applies the rank limit within each input partition before the shuffle, so a hot key shuffles only one row
    per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_rank", row_number).filter(col("_rank") == 1).drop("_rank")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming rows that share a key are identical. Faster than ``dropDuplicates`` on strings."""
    return first_per_key(df, key, order=[key])


def drop_singleton_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key occurs only once, as a cheap prefilter before grouping.

    Keys are counted by a 64-bit hash, which shuffles far fewer bytes than long strings. A hash collision can let a
    unique key through, so the caller must still group by the key itself.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(key))
    duplicates_df = hashed_df.groupBy("_key_hash").count().filter(col("count") > 1)
    return lookup_join(hashed_df, duplicates_df, "_key_hash", "left_semi").drop(
        "_key_hash"
    )


def may_have_duplicate_key(df: DataFrame, key: str) -> Column:
    """Return a non-null predicate that is true for every row with a duplicate non-null key, with few false positives.

    The key's hash is looked up in a fixed-size bitmap (a single-hash Bloom filter), so the rows can be split without
    a shuffle. The false positive rate rises as the number of duplicate keys grows into the millions.
    """
    num_words = min(estimate_input_bytes(df) // _INPUT_BYTES_PER_WORD + 1, _MAX_WORDS)

    def locate_bit(key_hash: Column) -> tuple[Column, Column]:
        return pmod(shiftright(key_hash, 6), num_words), pmod(key_hash, 64).cast("int")

    has_key, (word, bit) = col(key).isNotNull(), locate_bit(col("hash"))
    duplicates_df = (
        df.filter(has_key)
        .groupBy(xxhash64(key).alias("hash"))
        .count()
        .filter(col("count") > 1)
    )
    masks_df = duplicates_df.select(
        word.alias("word"),
        call_function("shiftleft", lit(1).cast("long"), bit).alias("bits"),
    )
    zeros_df = df.sparkSession.range(num_words, numPartitions=1).select("id", lit(0))
    words_df = (
        masks_df.union(zeros_df).groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    bitmap = words_df.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    word, bit = locate_bit(xxhash64(key))
    return has_key & (bit_get(get(bitmap, word.cast("int")), bit) == 1)


def grand_total(grouped_df: DataFrame, measure: str) -> Column:
    """Return the sum of a measure across all groups, for computing shares of the total.

    Uses a scalar subquery because an unpartitioned window would move every group to a single task.
    """
    return grouped_df.agg(F.sum(measure)).scalar()
