"""Exactly-once ingestion of stage events into a silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.relational import deduplicate_by_key
from hirelake.silver.recruiting import clean_stage_events
from hirelake.sources.live_table import LiveTable
from hirelake.sources.lookups import Lookups
from hirelake.streaming.inbox import EventInbox

_SCHEMA = """
    event_id string, application_id string, from_stage string, to_stage string, event_date date, event_type string,
    rejection_reason string, interviewer_id string, notes string, dq_stage_skip_flag string"""


def event_table(spark: SparkSession, path: str) -> LiveTable:
    """Return the table of cleaned, deduplicated events."""
    return LiveTable(spark, path, _SCHEMA, "event_id")


def append_new_events(
    table: LiveTable, lookups: Lookups, raw_events: DataFrame
) -> None:
    """Clean and append the events whose ID is not already in the table.

    Deduplicating against the table itself catches duplicates however late they arrive, and makes replaying a batch
    after a failure idempotent.
    """
    existing_ids = table.read(near=raw_events).select("event_id")
    new_events = deduplicate_by_key(raw_events, "event_id").join(
        existing_ids, "event_id", "left_anti"
    )
    table.write(clean_stage_events(new_events, lookups))


def start_event_ingest(
    inbox: EventInbox, table: LiveTable, lookups: Lookups, checkpoint_path: str
) -> StreamingQuery:
    """Start the stream that populates an ``event_table``, or resume it from ``checkpoint_path``."""
    return inbox.start(
        lambda raw_events, _: append_new_events(table, lookups, raw_events),
        checkpoint_path,
    )
