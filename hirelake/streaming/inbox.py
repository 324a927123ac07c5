"""Streaming file source for the landing folder of the stage event log."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.schemas import schema_of
from hirelake.sources.exports import replace_null_tokens


@dataclass(frozen=True)
class EventInbox:
    """Streams raw stage events from Parquet files found recursively under ``path``.

    If ``poll_interval`` is set, e.g. to ``"1 minute"``, the query runs until it is stopped. Otherwise it processes the
    available files and terminates. In both cases it resumes from its checkpoint.

    Spark tracks the names of files within ``max_file_age`` of the newest file and ignores older ones. The default
    ensures that late-arriving files are never skipped. Lower it if there are millions of files and their timestamps
    reflect arrival time.
    """

    spark: SparkSession
    path: str
    max_files_per_batch: int = 1000
    poll_interval: str | None = None
    max_file_age: str = "36500d"

    def start(
        self, process_batch: Callable[[DataFrame, int], None], checkpoint_path: str
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its zero-based batch ID.

        Null tokens are replaced with nulls first. A failed batch is replayed with the same ID, so ``process_batch``
        must be idempotent.
        """
        options = {
            "maxFilesPerTrigger": self.max_files_per_batch,
            "maxFileAge": self.max_file_age,
        }
        reader = self.spark.readStream.schema(schema_of("stage_events")).options(
            recursiveFileLookup=True, **options
        )
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = replace_null_tokens(reader.parquet(self.path)).writeStream.option(
            "checkpointLocation", checkpoint_path
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
