"""Skew-safe operators over each application's sequence of stage events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    datediff,
    explode,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from hirelake.operators.relational import union_all
from hirelake.operators.skew import SALT, HotKeys, row_hash

_APPLICATION_KEY = "application_id"

# Maximum salt buckets for one day of a hot application. This bounds the end-of-day rows that move to salt 0.
_SALTS_PER_DAY = 1024


def _next_date(partition_cols: list[str]) -> Column:
    return lead("event_date").over(
        Window.partitionBy(*partition_cols).orderBy("event_date", "event_id")
    )


def _salt_hot_events(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Salt hot applications so that salt 0 holds only the events whose ``days_to_next`` depends on other buckets.

    The result is null for an undated event, and zero for one followed by a same-day event in its salt bucket. Only the
    last event per day and bucket moves to salt 0, so that bucket grows with the number of days, not of events.
    """
    event_date = col("event_date")
    salt = hot_keys.salt(
        xxhash64(event_date, pmod(row_hash("event_id"), _SALTS_PER_DAY))
    )
    is_resolved = event_date.isNull() | (
        _next_date([_APPLICATION_KEY, SALT]) == event_date
    )
    hot_df = events.filter(hot_keys.is_hot()).withColumn(SALT, salt)
    hot_df = hot_df.withColumn(SALT, when(is_resolved, col(SALT)).otherwise(0))
    return (
        events.filter(~hot_keys.is_hot()).withColumn(SALT, lit(0)).unionByName(hot_df)
    )


def with_days_to_next(
    events: DataFrame,
    applications: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``days_to_next``, the days until the application's next event, ordered by date and then event id.

    The value is null for the last event and for undated events. Events with a null application id form one sequence.
    If given, ``applications`` is joined without reshuffling the events. See ``lookup_join`` for
    ``keys_like``.
    """
    hot_keys = HotKeys.find(
        events if keys_like is None else keys_like, _APPLICATION_KEY
    )
    partition_cols = hot_keys.salted([_APPLICATION_KEY])
    next_date = _next_date(partition_cols)
    if hot_keys:
        events = _salt_hot_events(events, hot_keys)
        next_date = when(col(SALT) == 0, next_date).otherwise(col("event_date"))
    events = events.withColumn("days_to_next", datediff(next_date, "event_date"))
    if applications is not None:
        events = events.join(hot_keys.replicate(applications), partition_cols, "left")
    return events.drop(SALT)


def _salt_with_boundary_rows(
    events: DataFrame, hot_keys: HotKeys, date_col: str
) -> DataFrame:
    """Salt the events and replicate each hot application's min and max date per stage to all its salt buckets."""
    if not hot_keys:
        return events.withColumn("_stand_in", lit(False))
    by_stage = events.filter(hot_keys.is_hot()).groupBy(_APPLICATION_KEY, "stage_order")
    boundary_df = by_stage.agg(
        explode(array(F.min(date_col), F.max(date_col))).alias(date_col),
        lit(True).alias("_stand_in"),
    )
    return union_all(
        [
            hot_keys.spread(events).withColumn("_stand_in", lit(False)),
            hot_keys.replicate(boundary_df),
        ]
    )


def with_stage_bounds(
    events: DataFrame, date_col: str, applications: DataFrame
) -> DataFrame:
    """Add the date bounds implied by each event's ``stage_order``, and join the columns of ``applications``.

    ``earlier_stage_date`` is the application's latest ``date_col`` at a lower stage, and ``later_stage_date`` is its
    earliest at a higher stage. Events with a null application id or stage order get null bounds and affect no others.
    """
    hot_keys = HotKeys.find(events, _APPLICATION_KEY)
    partition_cols = hot_keys.salted([_APPLICATION_KEY])
    window = Window.partitionBy(*partition_cols)
    stage_order = col("stage_order")

    def aggregate_preceding_stages(sort_order: Column, agg_expr: Column) -> Column:
        preceding_stages = window.orderBy(sort_order).rangeBetween(
            Window.unboundedPreceding, -1
        )
        return when(
            col(_APPLICATION_KEY).isNotNull() & stage_order.isNotNull(),
            agg_expr.over(preceding_stages),
        )

    bounds = {
        "earlier_stage_date": aggregate_preceding_stages(
            stage_order.asc_nulls_last(), F.max(date_col)
        ),
        "later_stage_date": aggregate_preceding_stages(
            stage_order.desc_nulls_last(), F.min(date_col)
        ),
    }
    events = (
        _salt_with_boundary_rows(events, hot_keys, date_col)
        .withColumns(bounds)
        .filter(~col("_stand_in"))
    )
    return events.join(hot_keys.replicate(applications), partition_cols, "left").drop(
        SALT, "_stand_in"
    )


def stage_bitmask(stage_order: Column) -> Column:
    """Aggregate stage orders into an integer bitmask with one bit per stage."""
    return bit_or(call_function("shiftleft", lit(1), stage_order))


def has_stage(bitmask: Column | str, stage_order: Column | int) -> Column:
    """Return whether a ``stage_bitmask`` contains the stage order. Never null."""
    return bit_get(bitmask, lit(stage_order)).eqNullSafe(1)
