"""Running weekly counts of stage transitions, rejections and withdrawals per department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.dates import week_start
from hirelake.functions.text import matches_code
from hirelake.operators.relational import union_all
from hirelake.silver.recruiting import clean_stage_events
from hirelake.sources.live_table import LiveTable
from hirelake.sources.lookups import Lookups
from hirelake.sources.scratch import create_scratch_folder
from hirelake.streaming.inbox import EventInbox

_SCHEMA = "week_start date, department string, stage string, moves bigint, rejections bigint, withdrawals bigint"
_GROUP = ("week_start", "department", "stage")
_COUNTS = ("moves", "rejections", "withdrawals")


def weekly_table(spark: SparkSession, path: str) -> LiveTable:
    """Return the weekly counts table. It grows by week rather than by event, so any week can accept late events."""
    return LiveTable(spark, path, _SCHEMA, "stage", identity=_GROUP)


def snapshot_application_departments(application_context: DataFrame) -> LiveTable:
    """Snapshot each application's department to scratch space, keyed so a batch can look up just its applications."""
    spark = application_context.sparkSession
    schema = "application_id string, department string"
    departments = LiveTable(
        spark,
        create_scratch_folder(spark, "application-departments"),
        schema,
        "application_id",
    )
    departments.write(application_context)
    return departments


def count_events_by_application(events: DataFrame, departments: LiveTable) -> DataFrame:
    """Count cleaned events by application, week and stage, then join each application's department.

    Aggregating before the join limits skew: even a very large application contributes only one row per week and stage.
    """
    counts = (
        events.filter(col("event_date").isNotNull())
        .groupBy(
            "application_id",
            week_start("event_date").alias("week_start"),
            col("to_stage").alias("stage"),
        )
        .agg(
            count("*").alias("moves"),
            count_if(matches_code("event_type", "rejected")).alias("rejections"),
            count_if(matches_code("event_type", "withdrawn")).alias("withdrawals"),
        )
    )
    return counts.join(departments.read(near=events), "application_id", "left")


def update_weekly_flow(
    table: LiveTable, departments: LiveTable, events: DataFrame, batch: int
) -> None:
    """Add cleaned events to the counts, unless the batch was just applied. ``batch`` is the zero-based batch ID."""
    committed_batches = table.writes()
    if committed_batches == batch + 1:
        return
    if committed_batches != batch:
        raise ValueError(
            f"batch {batch} does not follow the {committed_batches} that this table has counted"
        )
    counts = union_all(
        [
            table.read(),
            count_events_by_application(events, departments).withColumn(
                "changed", lit(True)
            ),
        ]
    )
    sum_exprs = (F.sum(col_name).alias(col_name) for col_name in _COUNTS)
    table.write(
        counts.groupBy(*_GROUP)
        .agg(*sum_exprs, F.max("changed").alias("changed"))
        .filter("changed")
    )


def start_weekly_flow(
    inbox: EventInbox,
    table: LiveTable,
    departments: LiveTable,
    lookups: Lookups,
    checkpoint_path: str,
) -> StreamingQuery:
    """Start the stream that updates a ``weekly_table`` after each batch, or resume it from ``checkpoint_path``."""

    def process_batch(raw_events: DataFrame, batch: int) -> None:
        update_weekly_flow(
            table, departments, clean_stage_events(raw_events, lookups), batch
        )

    return inbox.start(process_batch, checkpoint_path)
