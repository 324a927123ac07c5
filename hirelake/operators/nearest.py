"""A two-sided as-of join that finds the nearest anchor row with the same key before and after a date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    datediff,
    desc_nulls_first,
    last,
    lit,
    struct,
    when,
)

from hirelake.operators.relational import union_all
from hirelake.operators.skew import lookup_join


def with_nearest_anchors(
    df: DataFrame, anchors: DataFrame, key: str, date_col: str, anchor_id_col: str
) -> DataFrame:
    """Add to each row the anchors with the same ``key`` that are closest to its ``date_col``.

    ``before`` and ``after`` are structs of ``gap_days`` and ``anchor``, the lowest anchor id on the nearest date in
    that direction, including the row's own date. They are null if there is no such date or the row's date is null.
    ``lowest_anchor`` is the key's lowest anchor id, including undated anchors. Null keys never match.

    Rows are never joined directly to anchors. Both sides are aggregated to one timeline entry per key and date, so the
    work per key is bounded by the number of distinct dates, however many rows share the key.
    """
    entries = union_all(
        [
            anchors.select(key, date_col, anchor_id_col),
            df.select(key, date_col, lit(True).alias("_asked")),
        ]
    )
    timeline = (
        entries.filter(col(key).isNotNull())
        .groupBy(key, date_col)
        .agg(F.min(anchor_id_col).alias("anchor"), F.max("_asked").alias("_asked"))
    )
    key_window = Window.partitionBy(key)
    dated_anchor = when(
        col(date_col).isNotNull() & col("anchor").isNotNull(),
        struct(date_col, "anchor"),
    )
    anchor_cols = {"lowest_anchor": F.min("anchor").over(key_window)}
    for side, sort_order in (
        ("before", asc_nulls_first(date_col)),
        ("after", desc_nulls_first(date_col)),
    ):
        running_window = key_window.orderBy(sort_order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        anchor_cols[side] = last(dated_anchor, ignorenulls=True).over(running_window)
    lookup = timeline.withColumns(anchor_cols).filter("_asked")
    for side in ("before", "after"):
        nearest = col(side)
        gap = F.abs(datediff(nearest[date_col], date_col)).alias("gap_days")
        lookup = lookup.withColumn(
            side,
            when(nearest.isNotNull(), struct(gap, nearest["anchor"].alias("anchor"))),
        )
    # Wrap the date in a struct to make the join null-safe on that column.
    lookup = lookup.select(key, struct(date_col).alias("_day"), *anchor_cols)
    joined = lookup_join(df.withColumn("_day", struct(date_col)), lookup, [key, "_day"])
    return joined.select(*df.columns, *anchor_cols)
