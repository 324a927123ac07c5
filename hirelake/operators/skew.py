"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which excludes
joins to an aggregate, and it never splits a window. Hot keys are therefore detected up front and salted. Detection uses
a sample, but it only affects partitioning: results are the same whichever keys it finds. Stored tables carry their
frequent key counts and are not sampled again.

This module never forces a broadcast. Spark broadcasts a side that passes its own size check and shuffles otherwise.
"""

import math
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from hirelake.functions.text import constant_map

SALT = "_salt"


@dataclass(frozen=True)
class SessionSetting:
    """An integer setting that can be overridden with ``spark.conf.set``."""

    name: str
    default: int

    def of(self, rows: DataFrame) -> int:
        """Return the setting's value in the DataFrame's Spark session."""
        return int(rows.sparkSession.conf.get(self.name, str(self.default)))


# The row count at which a key is hot, and the input size below which one task suffices and detection is skipped.
HOT_KEY_ROWS = SessionSetting("spark.hirelake.skew.hotKeyRows", 50_000)
MIN_INPUT_BYTES = SessionSetting("spark.hirelake.skew.minInputBytes", 4 << 20)

# Row sampling still scans every row, so inputs with far more files than this are limited to about this many files.
MAX_SAMPLED_FILES = SessionSetting("spark.hirelake.skew.searchedFiles", 10_000)

# Only the most frequent keys are salted. Any remaining key holds less than 1/2000 of the rows.
_MAX_HOT_KEYS = 2000
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Cap on the input bytes that the sampled rows correspond to. On very large tables this raises the hot key threshold
# to roughly one task's worth of rows.
_MAX_SAMPLED_BYTES = 1 << 30

# The size Spark reports for an input without statistics.
_UNKNOWN_SIZE = 2**63 - 1

# Salt buckets are hash partitioned, so many small buckets are needed to keep the partitions balanced.
_MIN_SALT_BUCKETS = 64
_SALT_BUCKETS_PER_PARTITION = 8

# The column metadata key that holds the key counts.
_KEY_COUNTS_METADATA_KEY = "hirelake.keyCounts"

# The threshold depends on input size, which varies with table layout, so stored counts may use a higher threshold.
_STORED_THRESHOLD_SLACK = 4


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size in bytes from the leaf nodes of the DataFrame's logical plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def known_input_bytes(rows: DataFrame) -> int:
    """Return the estimated input size in bytes, or 0 if any input has no statistics."""
    input_bytes = estimate_input_bytes(rows)
    return input_bytes if input_bytes < _UNKNOWN_SIZE else 0


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's input is small enough for a single task."""
    return estimate_input_bytes(rows) < MIN_INPUT_BYTES.of(rows)


def _sample_files(rows: DataFrame) -> tuple[DataFrame, int]:
    """Sample one in n input files by path hash, returning the rows and n. Unless very many are scanned, n is 1."""
    if (file_stride := len(rows._jdf.inputFiles()) // MAX_SAMPLED_FILES.of(rows)) > 1:
        with suppress(AnalysisException):
            file_path = rows.metadataColumn("_metadata")["file_path"]
            return rows.filter(pmod(xxhash64(file_path), file_stride) == 0), file_stride
    return rows, 1


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check both input size and optimizer estimate against the broadcast threshold; the latter can be far too low."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        estimate_input_bytes(rows) <= threshold
        and rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def _hot_key_threshold(rows: DataFrame) -> int:
    input_bytes = estimate_input_bytes(rows)
    scaled_threshold = (
        input_bytes * _SAMPLED_ROWS_PER_HOT_KEY // _MAX_SAMPLED_BYTES
        if input_bytes < _UNKNOWN_SIZE
        else 0
    )
    return max(HOT_KEY_ROWS.of(rows), scaled_threshold)


@dataclass(frozen=True)
class KeyCounts:
    """Estimated row counts for a column's values (as strings, including null) with at least ``min_rows`` rows."""

    min_rows: int
    rows: Mapping[str | None, int]

    @classmethod
    def measure(
        cls, rows: DataFrame, column: str, min_rows: int | None = None
    ) -> "KeyCounts":
        """Estimate the counts in one pass over the column. ``min_rows`` defaults to the hot key threshold."""
        min_rows = min_rows or _hot_key_threshold(rows)
        file_sample_df, file_stride = _sample_files(rows)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY * file_stride / min_rows)
        sample_by_key = (
            file_sample_df.select(column)
            .sample(fraction, seed=0)
            .groupBy(col(column).cast("string"))
        )
        counts_df = sample_by_key.agg(
            F.round(F.count("*") * file_stride / fraction).cast("long").alias("_rows")
        )
        top_keys = (
            counts_df.filter(col("_rows") >= min_rows)
            .orderBy(desc("_rows"))
            .take(_MAX_HOT_KEYS)
        )
        return cls(min_rows, dict(top_keys))

    @classmethod
    def attached_to(cls, rows: DataFrame, column: str) -> "KeyCounts | None":
        """Return the counts set by ``with_key_counts``, or None if absent or other inputs may have added hot keys."""
        metadata = rows.schema[column].metadata.get(_KEY_COUNTS_METADATA_KEY)
        return (
            cls.from_json(metadata)
            if metadata and metadata["input_bytes"] == estimate_input_bytes(rows)
            else None
        )

    @classmethod
    def from_json(cls, data: Mapping) -> "KeyCounts":
        """Deserialize the output of ``to_json``."""
        return cls(
            data["min_rows"],
            {**data["rows"], **({None: data["nulls"]} if data["nulls"] else {})},
        )

    def to_json(self) -> dict:
        """Serialize to a dict, storing the null count separately because JSON keys cannot be null."""
        non_null_counts = {
            value: count for value, count in self.rows.items() if value is not None
        }
        return {
            "min_rows": self.min_rows,
            "rows": non_null_counts,
            "nulls": self.rows.get(None, 0),
        }


def with_key_counts(
    scan_df: DataFrame, counts_by_column: Mapping[str, KeyCounts]
) -> DataFrame:
    """Attach key counts as column metadata, which Spark preserves through filters, projections and renames."""
    for column, counts in counts_by_column.items():
        scan_df = scan_df.withMetadata(
            column,
            {
                _KEY_COUNTS_METADATA_KEY: counts.to_json()
                | {"input_bytes": estimate_input_bytes(scan_df)}
            },
        )
    return scan_df


def without_key_counts(rows: DataFrame) -> DataFrame:
    """Strip key count metadata inherited from source tables. Call this before writing the DataFrame."""
    for column in [
        column.name
        for column in rows.schema
        if _KEY_COUNTS_METADATA_KEY in column.metadata
    ]:
        rows = rows.withMetadata(column, {})
    return rows


@dataclass(frozen=True)
class HotKeys:
    """A column's hot keys (as strings, including null), with the number of salt buckets for each in ``lanes``.

    Rows with a hot key get a salt between 1 and that key's bucket count. All other rows get salt 0.
    """

    column: str
    lanes: Mapping[str | None, int] = field(default_factory=dict)

    @classmethod
    def find(cls, rows: DataFrame, column: str) -> "HotKeys":
        """Detect keys with too many rows for one task. Small inputs and those with usable counts are not sampled."""
        if is_small(rows):
            return cls(column)
        min_rows = _hot_key_threshold(rows)
        stored_counts = KeyCounts.attached_to(rows, column)
        if (
            stored_counts is None
            or stored_counts.min_rows > _STORED_THRESHOLD_SLACK * min_rows
        ):
            return cls.above(rows, column, min_rows)
        return cls.among(rows, column, stored_counts)

    @classmethod
    def above(cls, rows: DataFrame, column: str, min_rows: int) -> "HotKeys":
        """Detect keys with roughly ``min_rows`` rows or more in one pass over the column."""
        return cls.among(rows, column, KeyCounts.measure(rows, column, min_rows))

    @classmethod
    def among(cls, rows: DataFrame, column: str, counts: KeyCounts) -> "HotKeys":
        """Build hot keys from counts, allocating salt buckets in proportion to each key's row count."""
        max_buckets = _SALT_BUCKETS_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_buckets = {
            key: math.ceil(count * _MIN_SALT_BUCKETS / counts.min_rows)
            for key, count in counts.rows.items()
        }
        return cls(
            column,
            {
                key: min(num_buckets, max_buckets)
                for key, num_buckets in target_buckets.items()
            },
        )

    def joinable_in(self, rows: DataFrame) -> "HotKeys":
        """Return the non-null hot keys present in ``rows``. Stored counts may include keys that were filtered out."""
        non_null_keys = HotKeys(
            self.column,
            {
                value: num_buckets
                for value, num_buckets in self.lanes.items()
                if value is not None
            },
        )
        present_df = (
            rows.filter(non_null_keys.is_hot())
            .select(col(self.column).cast("string"))
            .distinct()
        )
        return (
            HotKeys(
                self.column,
                {value: self.lanes[value] for (value,) in present_df.collect()},
            )
            if non_null_keys
            else non_null_keys
        )

    def __bool__(self) -> bool:
        return bool(self.lanes)

    @cached_property
    def lane_count(self) -> Column:
        """The number of salt buckets for the row's key, or 0 if it is not hot."""
        key = col(self.column).cast("string")
        buckets_by_key = {
            value: num_buckets
            for value, num_buckets in self.lanes.items()
            if value is not None
        }
        return (
            when(key.isNull(), self.lanes.get(None, 0))
            .when(
                key.isin(list(buckets_by_key)), constant_map(buckets_by_key, "int")[key]
            )
            .otherwise(0)
        )

    def is_hot(self) -> Column:
        """Return whether the row's key is hot. Never null. As a filter, it lets Parquet skip pages with no hot keys."""
        key = col(self.column).cast("string")
        is_hot_value = key.isin([value for value in self.lanes if value is not None])
        return (
            key.isNull() | is_hot_value
            if None in self.lanes
            else key.isNotNull() & is_hot_value
        )

    def salt(self, hash_value: Column) -> Column:
        """Return the row's salt, derived from ``hash_value``."""
        return when(
            self.is_hot(), pmod(hash_value, self.lane_count).cast("int") + 1
        ).otherwise(0)

    def spread(self, rows: DataFrame, salt_col: str = SALT) -> DataFrame:
        """Distribute hot key rows evenly across salt buckets by hashing the first non-key column."""
        id_col = next(
            (name for name in rows.columns if name != self.column), self.column
        )
        return rows.withColumn(salt_col, self.salt(row_hash(id_col))) if self else rows

    def replicate(self, rows: DataFrame, salt_col: str = SALT) -> DataFrame:
        """Replicate each hot key row to all of that key's salt buckets."""
        return (
            rows.withColumn(salt_col, explode(sequence(lit(0), self.lane_count)))
            if self
            else rows
        )

    def salted(self, keys: Sequence[str], salt_col: str = SALT) -> list[str]:
        """Return the join keys, plus the salt column if there are any hot keys."""
        return [*keys, salt_col] if self else list(keys)


def row_hash(id_col: str) -> Column:
    """Hash the id column with the partition id, so exact duplicates from different partitions hash differently.

    Unlike ``rand``, this does not depend on row order, so a retried task sends each row to the same partition.
    """
    return xxhash64(id_col, spark_partition_id())


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Hot keys are detected on the first ``on`` column. If ``rows`` is expensive to compute or is a stream, pass a plain
    scan with the same key distribution as ``keys_like``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    keys_df = rows if keys_like is None else keys_like
    if keys_df.isStreaming or is_small(keys_df) or _is_broadcastable(lookup_df):
        return rows.join(lookup_df, join_keys, how)
    hot_keys = HotKeys.find(keys_df, join_keys[0])
    return (
        hot_keys.spread(rows)
        .join(hot_keys.replicate(lookup_df), hot_keys.salted(join_keys), how)
        .drop(SALT)
    )


def fan_out_join(
    rows: DataFrame,
    matches_df: DataFrame,
    on: str,
    keys_like: DataFrame | None = None,
    matches_like: DataFrame | None = None,
) -> DataFrame:
    """Left join with skew on either side. Each side accepts a proxy for hot key detection, as in ``lookup_join``."""
    keys_df = rows if keys_like is None else keys_like
    match_salt_col = "_match_salt"
    matches_df = matches_df.filter(col(on).isNotNull())
    if (is_small(keys_df) and is_small(matches_df)) or _is_broadcastable(matches_df):
        return rows.join(matches_df, on, "left")
    left_hot_keys = HotKeys.find(keys_df, on)
    right_hot_keys = HotKeys.find(
        matches_df if matches_like is None else matches_like, on
    ).joinable_in(matches_df)
    left_df = right_hot_keys.replicate(left_hot_keys.spread(rows), match_salt_col)
    right_df = left_hot_keys.replicate(
        right_hot_keys.spread(matches_df, match_salt_col)
    ).withColumn("_matched", lit(True))
    joined_df = left_df.join(
        right_df,
        right_hot_keys.salted(left_hot_keys.salted([on]), match_salt_col),
        "left",
    )
    if right_hot_keys:
        # A key that is hot on the right always has matches, so an unmatched replica only hit an empty salt bucket.
        joined_df = joined_df.filter(col("_matched") | ~right_hot_keys.is_hot())
    return joined_df.drop(SALT, match_salt_col, "_matched")
