"""Scratch space on storage shared by all executors, used to truncate lineage and to hold temporary warehouses.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor loss, are computed
once, and give the optimizer accurate size statistics for the next step. Broadcast variables that a lazy result still
depends on are also tracked here, and are released along with the folders.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.files import join_path, get_filesystem_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_owned_folders: set[str] = set()
_owned_broadcasts: dict[Broadcast, SparkContext] = {}

# Folders and broadcasts created within the current thread's innermost ``scratch_scope``.
_scoped_resources: ContextVar[list[str | Broadcast]] = ContextVar("scoped_scratch")


@cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="hirelake-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return Path(root).as_uri()


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.conf.get("spark.master").startswith("local"):
        return _get_local_root()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch folder path and register it for cleanup."""
    folder = join_path(_get_shared_root(spark), f"hirelake-{label}-{uuid.uuid4().hex}")
    _owned_folders.add(folder)
    _scoped_resources.get([]).append(folder)
    return folder


def create_scratch_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Executors keep it until the scratch resources are released."""
    broadcast = spark.sparkContext.broadcast(value)
    _owned_broadcasts[broadcast] = spark.sparkContext
    _scoped_resources.get([]).append(broadcast)
    return broadcast


def _delete_owned_folder(spark: SparkSession, folder: str) -> None:
    _owned_folders.remove(folder)
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _release_resources(spark: SparkSession, resources: list[str | Broadcast]) -> None:
    """Release any resources still held. Broadcasts from a previous SparkContext were destroyed when it stopped."""
    for resource in resources:
        if resource in _owned_folders:
            _delete_owned_folder(spark, resource)
        elif _owned_broadcasts.pop(resource, None) is spark.sparkContext:
            resource.destroy()


def release_scratch(spark: SparkSession) -> None:
    """Release this process's scratch folders and broadcasts. Call only after their results have been consumed."""
    _release_resources(spark, [*_owned_folders, *_owned_broadcasts])


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, release the scratch folders and broadcasts that this thread created inside the ``with`` block."""
    resources: list[str | Broadcast] = []
    token = _scoped_resources.set(resources)
    try:
        yield
    finally:
        _scoped_resources.reset(token)
        _release_resources(spark, resources)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, so that it is computed only once."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like ``create_scratch_folder``, but delete the folder when the ``with`` block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        _delete_owned_folder(spark, folder)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield _write_and_read(rows, folder)


class IterationState:
    """Checkpoints an iterative job. Each checkpoint replaces the previous one; the last is deleted on context exit."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._stored: tuple[SparkSession, str] | None = None

    def __enter__(self) -> "IterationState":
        return self

    def __exit__(self, *_: object) -> None:
        self._free()

    def _free(self) -> None:
        if self._stored:
            _delete_owned_folder(*self._stored)
        self._stored = None

    def advance(
        self, spark: SparkSession, step_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Checkpoint the result of ``step_fn``, then release its scratch resources and the previous checkpoint."""
        folder = create_scratch_folder(spark, self._label)
        with scratch_scope(spark):
            checkpoint_df = _write_and_read(step_fn(), folder)
        self._free()
        self._stored = spark, folder
        return checkpoint_df

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame, which may depend on the previous checkpoint, and read it back."""
        return self.advance(rows.sparkSession, lambda: rows)
