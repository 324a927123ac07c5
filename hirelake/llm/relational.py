"""Joins, prefix sums and sampling that minimize shuffling of large or wide tables."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    length,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hirelake.llm.steps import CheckpointFn, store, working_steps
from hirelake.sources.constants import constant_table

# Joins are prefiltered with a blocked Bloom filter that sets four bits per key in a single 64-bit word. The filter is
# capped at this many words, and is skipped when there are enough keys to saturate it.
_MAX_SCREEN_WORDS = 1 << 20
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 6, 24


def screen(
    rows: DataFrame, lookup_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split rows into possible matches and definite non-matches of a materialized table."""
    num_keys = lookup_df.count()
    if num_keys > _MAX_SCREEN_WORDS * _MAX_KEYS_PER_WORD:
        return rows, rows.limit(0)
    key_hash = xxhash64(on)
    one = lit(1).cast("long")
    word_index = pmod(
        shiftright(key_hash, 24),
        lit(min(num_keys // _KEYS_PER_WORD + 1, _MAX_SCREEN_WORDS)),
    )
    bits = (
        call_function(
            "shiftleft", one, pmod(shiftright(key_hash, shift), 64).cast("int")
        )
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def matching(rows: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Inner join to a materialized table that matches few rows, dropping most non-matches before the shuffle.

    Both sides feed the join directly from their shuffles, the plan shape that AQE needs to split a skewed key.
    """
    return screen(rows, lookup_df, on)[0].join(lookup_df, on)


def anti_join(rows: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Anti join to a materialized table that matches few rows. Most non-matches bypass the shuffle."""
    candidates, unmatched = screen(rows, lookup_df, on)
    return unmatched.unionByName(candidates.join(lookup_df, on, "left_anti"))


def exclude_by_key(
    docs: DataFrame, name: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Drop rows whose ``name`` key is in the ``name`` column of the materialized ``excluded_keys`` table.

    Input columns are packed into a struct, so their names cannot collide with the join key.
    """
    return anti_join(
        docs.select(name.alias("name"), struct("*").alias("row")), excluded_keys, "name"
    ).select("row.*")


def with_prefix_sums(
    rows: DataFrame, order: Sequence[str], save: CheckpointFn, **amounts: Column | int
) -> DataFrame:
    """Add a column for each named amount, holding its exclusive prefix sum in the given sort order.

    Range partitions are summed in parallel, so skew in the first sort column (such as one value in a third of the
    rows) is not a bottleneck. Only one row of totals per partition is collected to the driver.
    """
    partitioned = save(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    sums = {name: F.sum(lit(amount)) for name, amount in amounts.items()}
    offsets, running_totals = [], [0] * len(sums)
    for partition_id, *totals in sorted(
        partitioned.groupBy("_range").agg(*sums.values()).collect()
    ):
        offsets.append((partition_id, *running_totals))
        running_totals = list(map(add, running_totals, totals))

    schema = StructType.fromDDL(
        ", ".join(["_range int", *(f"{name} long" for name in sums)])
    )
    with_offsets = partitioned.join(
        broadcast(constant_table(rows.sparkSession, offsets, schema)), "_range"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = (
        (col(name) + zeroifnull(total.over(window))).alias(name)
        for name, total in sums.items()
    )
    return with_offsets.repartitionById(len(offsets) or 1, "_range").select(
        *rows.columns, *prefix_sums
    )


def with_row_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index in Spark's write order, which a later scan does not preserve.

    Rows are ordered by file name, then by position in the file. Input that is not a Parquet scan is materialized first.
    """
    try:
        rows.metadataColumn("_metadata")
    except AnalysisException:
        rows = store(rows, "ordered")
    metadata = rows.metadataColumn("_metadata")
    indexed = rows.select(
        struct("*"), metadata["file_path"], metadata["row_index"]
    ).toDF("row", "path", "index")
    file_counts = indexed.groupBy("path").count().withColumn("digits", length("path"))
    with working_steps(rows.sparkSession, "files") as save:
        file_offsets = with_prefix_sums(
            file_counts, ["digits", "path"], save, start=col("count")
        )
        file_offsets = store(
            file_offsets.select(xxhash64("path").alias("file"), "start"), "file-starts"
        )
    indexed = indexed.withColumn("file", xxhash64("path")).join(file_offsets, "file")
    return indexed.select(
        col("row").withField(name, col("start") + col("index")).alias("row")
    ).select("row.*")


def bounded_sample(rows: DataFrame, limit: int, *keys: Column | str) -> DataFrame:
    """Sample about ``limit`` rows and never more, or return all rows if there are fewer.

    Rows are selected by the hash of ``keys``, so the sample is deterministic.
    """
    hash_fraction = pmod(xxhash64(*keys), lit(1 << 52)) / (1 << 52)
    return (
        rows.filter(hash_fraction * rows.count() < limit)
        .orderBy(hash_fraction)
        .limit(limit)
    )
