"""Maintain the current status of each application with streaming upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.text import folded, stage_order
from hirelake.silver.recruiting import clean_stage_events
from hirelake.sources.live_table import LiveTable
from hirelake.sources.lookups import Lookups
from hirelake.streaming.inbox import EventInbox

_SCHEMA = """
    application_id string, last_event_id string, current_stage string, last_event_date date, last_event_type string,
    first_event_date date, furthest_stage int"""


def status_table(spark: SparkSession, path: str) -> LiveTable:
    """Return the status table, which has one row per application in the event log."""
    return LiveTable(
        spark, path, _SCHEMA, "application_id", identity=["application_id"]
    )


def _events_to_statuses(events: DataFrame) -> DataFrame:
    """Map each event to a status row, as if it were its application's only event."""
    return events.filter(col("application_id").isNotNull()).select(
        "application_id",
        col("event_id").alias("last_event_id"),
        col("to_stage").alias("current_stage"),
        col("event_date").alias("last_event_date"),
        folded("event_type").alias("last_event_type"),
        col("event_date").alias("first_event_date"),
        stage_order("to_stage").alias("furthest_stage"),
    )


def _aggregate_statuses(statuses: DataFrame) -> DataFrame:
    """Aggregate to one status per application. Only min and max are used, so order and duplicates have no effect."""
    latest = F.max(
        struct("last_event_date", "last_event_id", "current_stage", "last_event_type")
    ).alias("latest")
    aggregated = statuses.groupBy("application_id").agg(
        latest,
        F.min("first_event_date").alias("first_event_date"),
        F.max("furthest_stage").alias("furthest_stage"),
    )
    return aggregated.select(
        "application_id", "latest.*", "first_event_date", "furthest_stage"
    )


def upsert_statuses(table: LiveTable, events: DataFrame) -> None:
    """Upsert application statuses from cleaned events. A late-arriving event never overrides one with a later date."""
    updates = _events_to_statuses(events)
    existing = table.read(near=updates).join(
        updates.select("application_id").distinct(), "application_id", "left_semi"
    )
    table.write(_aggregate_statuses(updates.unionByName(existing)))


def start_status_upsert(
    inbox: EventInbox, table: LiveTable, lookups: Lookups, checkpoint_path: str
) -> StreamingQuery:
    """Start the stream that upserts into a ``status_table``, or resume it from ``checkpoint_path``."""
    return inbox.start(
        lambda raw_events, _: upsert_statuses(
            table, clean_stage_events(raw_events, lookups)
        ),
        checkpoint_path,
    )
