"""Row number, first, lag and lead per key, with support for hot keys that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from hirelake.operators.relational import union_all
from hirelake.operators.skew import HotKeys
from hirelake.sources.scratch import materialize


def _range_boundaries(ranges: DataFrame, key: str) -> DataFrame:
    """For each key and range partition, return its row offset, the key's first row and the rows on either side."""
    range_stats = ranges.groupBy(key, "_range").agg(
        count("*").alias("rows"),
        F.min("_row").alias("low"),
        F.max("_row").alias("high"),
    )
    window = Window.partitionBy(key).orderBy("_range")
    boundary = struct(
        (F.sum("rows").over(window) - col("rows")).alias("number"),
        first("low").over(window).alias("first"),
        lag("high").over(window).alias("previous"),
        lead("low").over(window).alias("next"),
    )
    return range_stats.select(key, "_range", boundary.alias("_outside"))


def with_neighbours(
    df: DataFrame, key: str, order_by: Sequence[str], keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the 1-based row ``number`` and the ``first``, ``previous`` and ``next`` row within each non-null key.

    The last three are structs of the ``order_by`` columns, or null if there is no such row. Hot keys are
    range-partitioned, and the results are combined using each range's boundary rows. See ``lookup_join`` for
    ``keys_like``.
    """
    hot_keys = HotKeys.find(df if keys_like is None else keys_like, key)
    window = Window.partitionBy(*hot_keys.salted([key], "_range")).orderBy(*order_by)
    window_cols = {
        "number": row_number().over(window).cast("long"),
        "first": first("_row").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "previous": lag("_row").over(window),
        "next": lead("_row").over(window),
    }
    ordered = df.withColumn("_row", struct(*order_by))
    if hot_keys:
        ranges = ordered.filter(hot_keys.is_hot()).repartitionByRange(key, *order_by)
        ranges = materialize(
            ranges.withColumn("_range", spark_partition_id()), "ranges"
        )
        ordered = union_all([ordered.filter(~hot_keys.is_hot()), ranges])
        ordered = ordered.join(_range_boundaries(ranges, key), [key, "_range"], "left")
        boundary = col("_outside")
        window_cols = {
            "number": window_cols["number"] + zeroifnull(boundary["number"]),
            "first": coalesce(boundary["first"], window_cols["first"]),
            **{
                side: coalesce(window_cols[side], boundary[side])
                for side in ("previous", "next")
            },
        }
    return ordered.withColumns(window_cols).select(*df.columns, *window_cols)
