"""Weekly snapshots of open applications, reconstructed from stage events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    percentile,
    sequence,
    struct,
)

from hirelake.functions.text import folded


def _build_stage_intervals(
    events: DataFrame, first_sunday: date, weeks: int
) -> DataFrame:
    """Return the ``stage`` intervals of open applications, with start date, first ``week`` and ``last_week``.

    Events are pre-aggregated by application and week, so each window partition has at most ``weeks`` rows.
    """
    week = greatest(ceil(datediff("event_date", lit(first_sunday)) / 7), lit(0)).cast(
        "int"
    )
    is_terminal = (col("to_stage") == "Hired") | folded("event_type").isin(
        "rejected", "withdrawn"
    )
    dated_events = events.dropna(subset=["application_id", "event_date"]).withColumn(
        "week", week
    )
    weekly = dated_events.filter(col("week") < weeks).groupBy("application_id", "week")
    weekly = weekly.agg(
        F.max(struct("event_date", "event_id", "to_stage")).alias("latest"),
        count_if(is_terminal).alias("closings"),
    )
    application_window = Window.partitionBy("application_id").orderBy("week")
    return weekly.select(
        "application_id",
        col("latest.to_stage").alias("stage"),
        col("latest.event_date").alias("since"),
        "week",
        (lead("week", default=weeks).over(application_window) - 1).alias("last_week"),
        (F.sum("closings").over(application_window) == 0).alias("is_open"),
    ).filter("is_open")


def weekly_backlog(
    events: DataFrame, applications: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return open application counts and median wait per ``department`` and stage for each Sunday in the date range.

    An application is open from its first dated event until it is hired, rejected or withdrawn, and later events do not
    reopen it. Its latest event determines its stage. Identical intervals are aggregated before being exploded into
    weeks, so the explode scales with the date range rather than the number of events.
    """
    first_sunday = start_date + timedelta(days=6 - start_date.weekday())
    intervals = _build_stage_intervals(
        events, first_sunday, weeks=(end_date - first_sunday).days // 7 + 1
    )
    intervals = intervals.join(
        applications.select("application_id", "department"), "application_id", "left"
    )
    interval_counts = intervals.groupBy(
        "department", "stage", "since", "week", "last_week"
    ).count()
    snapshots = interval_counts.withColumn(
        "week", explode(sequence("week", "last_week"))
    )
    snapshots = snapshots.withColumn(
        "snapshot_date", date_add(lit(first_sunday), col("week") * 7)
    )
    return snapshots.groupBy("snapshot_date", "department", "stage").agg(
        F.sum("count").alias("open_applications"),
        percentile(datediff("snapshot_date", "since"), 0.5, col("count")).alias(
            "median_wait_days"
        ),
    )
