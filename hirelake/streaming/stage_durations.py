"""Maintain days in stage incrementally by merging event batches instead of rebuilding the stage fact table.

Only an application's last event of each day can have its duration changed by a later batch, or determine a new event's
duration. These events use their application as the lookup key (``filed_under``). All others are keyed by event ID and
are read only for deduplication. A merge therefore processes about one stored row per application and day, even for an
application with a very large number of events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat_ws, explode, lit, when

from hirelake.gold.facts import is_unflagged
from hirelake.operators.relational import deduplicate_by_key, union_all
from hirelake.operators.sequences import with_days_to_next
from hirelake.operators.skew import known_input_bytes
from hirelake.session import rebind_to_session, clone_session_with_task_size
from hirelake.sources.live_table import LiveTable
from hirelake.sources.scratch import staged

_SCHEMA = """
    event_id string, application_id string, to_stage string, event_date date, is_unflagged boolean, delivery int,
    days_in_stage int, days_on_arrival int, filed_under string"""

# Every merge step sorts on string keys, which slows down sharply once a task spills to disk.
_TASK_BYTES = 8 << 20


def duration_table(spark: SparkSession, path: str) -> LiveTable:
    """Return the stage duration table, which has one row per event."""
    return LiveTable(spark, path, _SCHEMA, "filed_under", identity=["event_id"])


def _application_lookup_key() -> Column:
    """Build the application-level lookup key. Events with a null ``application_id`` share a single key."""
    return concat_ws(" ", lit("application"), "application_id")


def _event_lookup_key() -> Column:
    return concat_ws(" ", lit("event"), "event_id")


def _compute_changed_rows(table: LiveTable, new_events: DataFrame) -> DataFrame:
    """Return the new events with their days in stage, plus the existing rows whose duration they change."""
    affected_keys = new_events.select(_application_lookup_key().alias("filed_under"))
    existing_events = table.read(near=affected_keys).join(
        affected_keys.distinct(), "filed_under", "left_semi"
    )
    sequenced_events = with_days_to_next(
        union_all([new_events, existing_events]), keys_like=new_events
    )
    is_new = col("filed_under").isNull()
    days_in_stage = when(col("is_unflagged"), col("days_to_next"))
    is_final = col("event_date").isNull() | (col("days_to_next") == 0)
    return sequenced_events.filter(
        is_new | ~days_in_stage.eqNullSafe(col("days_in_stage"))
    ).withColumns(
        {
            "days_in_stage": days_in_stage,
            "days_on_arrival": when(is_new, days_in_stage).otherwise(
                col("days_on_arrival")
            ),
            "filed_under": coalesce(
                "filed_under",
                when(is_final, _event_lookup_key()),
                _application_lookup_key(),
            ),
        }
    )


def merge_event_batch(table: LiveTable, events: DataFrame, batch_id: int) -> None:
    """Upsert a batch of cleaned events: insert the new ones and update existing events whose duration they change.

    No other rows are written. A batch with no new events, such as a replay, is a no-op.
    """
    incoming_events = events.select(
        "event_id",
        "application_id",
        "to_stage",
        "event_date",
        is_unflagged().alias("is_unflagged"),
    )
    lookup_keys = explode(array(_application_lookup_key(), _event_lookup_key())).alias(
        "filed_under"
    )
    existing_ids = table.identities(near=incoming_events.select(lookup_keys))
    new_events = deduplicate_by_key(incoming_events, "event_id").join(
        existing_ids, "event_id", "left_anti"
    )
    session = clone_session_with_task_size(
        events.sparkSession, known_input_bytes(new_events), _TASK_BYTES
    )
    with staged(rebind_to_session(new_events, session), "new-events") as staged_events:
        if not staged_events.isEmpty():
            table.write(
                _compute_changed_rows(
                    table, staged_events.withColumn("delivery", lit(batch_id))
                )
            )


def read_durations(table: LiveTable) -> DataFrame:
    """Return each event's current days in stage, with a ``revised`` flag set if a later batch changed the value."""
    is_revised = ~col("days_in_stage").eqNullSafe(col("days_on_arrival"))
    return table.read().select(
        "event_id",
        "application_id",
        "to_stage",
        "event_date",
        "days_in_stage",
        "delivery",
        is_revised.alias("revised"),
    )
