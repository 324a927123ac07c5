"""Checkpoint corpus job steps to the shared scratch directory, so losing an executor recomputes at most one step."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.files import join_path
from hirelake.sources.scratch import create_scratch_folder, temporary_folder

CheckpointFn = Callable[[DataFrame], DataFrame]

CORPUS_SETTINGS = {
    # Each task holds several off-heap copies of an Arrow batch, and Spark's default limit is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    # A checkpointed step's shuffle files are never read again and would otherwise accumulate during the job.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Number of active steps using each temporary setting, keyed by (session, config key).
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply any ``CORPUS_SETTINGS`` that the session has not set, and unset them when its last active step exits.

    Values already configured on the session are never overridden.
    """
    with _ref_counts_lock:
        applied_keys = [
            key
            for key in CORPUS_SETTINGS
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, CORPUS_SETTINGS[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in applied_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def _write(rows: DataFrame, path: str) -> DataFrame:
    with step_settings(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows that a job's result depends on and return a scan of them. ``release_scratch`` deletes them."""
    return _write(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def working_steps(spark: SparkSession, label: str) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like ``store`` for intermediate results needed only inside the ``with`` block."""
    step_ids = count()
    with temporary_folder(spark, label) as temp_dir:
        yield lambda rows: _write(rows, join_path(temp_dir, f"step-{next(step_ids)}"))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, to pin parallelism for compute-heavy stages with small inputs."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
