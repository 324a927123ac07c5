"""Atomic multi-table commits on storage that can only rename one directory at a time.

New table directories are staged under ``new`` in a draft directory. Renaming the draft to ``_committed/<id>`` is the
commit point, and the ID starts with the commit timestamp. Each table is then moved to its final path, and the version
it replaces to ``<id>/old``. Readers check ``_committed`` first, so a crash between these moves never exposes a partial
commit, and the next writer completes the moves before committing. Completed commits are archived in
``_history/<id>``, where superseded versions are retained until their owner deletes them.
"""

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import SparkSession

from hirelake.sources.files import (
    escape_glob,
    exists,
    find,
    join_path,
    get_filesystem_and_path,
    move,
)

# Written last to each new table directory. A directory without a manifest is not committed.
MANIFEST = "_manifest.json"

# Serializes concurrent commits within a process. Separate processes must not commit concurrently.
_commit_lock = Lock()


def resolve_table_path(
    spark: SparkSession, root: str, name: str, draft: str | None = None
) -> str:
    """Return the path of the latest version of ``<layer>/<table>``, preferring the one in ``draft`` if present."""
    if draft and exists(spark, join_path(draft, name, MANIFEST)):
        return join_path(draft, name)
    pending_manifests = find(
        spark, root, f"_committed/*/new/{escape_glob(name)}/{MANIFEST}"
    )
    return (
        posixpath.dirname(max(pending_manifests))
        if pending_manifests
        else join_path(root, name)
    )


def _finish_pending_commits(spark: SparkSession, root: str) -> None:
    for commit_path in sorted(find(spark, root, "_committed/*")):
        for manifest_path in find(spark, commit_path, f"new/*/*/{MANIFEST}"):
            name = "/".join(manifest_path.split("/")[-3:-1])
            if exists(spark, join_path(root, name)):
                move(spark, join_path(root, name), join_path(commit_path, "old", name))
            move(spark, join_path(commit_path, "new", name), join_path(root, name))
        move(
            spark,
            commit_path,
            join_path(root, "_history", posixpath.basename(commit_path)),
        )


def _commit(spark: SparkSession, root: str, draft: str) -> None:
    with _commit_lock:
        # Finish interrupted commits first, since clock skew could make their IDs sort after this one.
        _finish_pending_commits(spark, root)
        commit_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        move(spark, draft, join_path(root, "_committed", commit_id))
        _finish_pending_commits(spark, root)


@contextmanager
def drafting(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a staging path for ``<layer>/<table>`` directories. Commit them atomically, or discard them on failure."""
    draft = join_path(root, "_drafts", uuid.uuid4().hex)
    try:
        yield join_path(draft, "new")
    except BaseException:
        fs, hadoop_path = get_filesystem_and_path(spark, draft)
        fs.delete(hadoop_path, True)
        raise
    if exists(spark, draft):
        _commit(spark, root, draft)


def history_path(root: str, commit_id: str) -> str:
    """Return the directory holding the table versions that a commit replaced."""
    return join_path(root, "_history", commit_id, "old")


def superseded(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Map commit IDs, oldest first, to the names of the tables whose superseded versions are still retained."""
    tables_by_commit = defaultdict(list)
    for table_path in sorted(find(spark, root, "_history/*/old/*/*")):
        commit_id, _, layer, table = table_path.split("/")[-4:]
        tables_by_commit[commit_id].append(f"{layer}/{table}")
    return dict(tables_by_commit)
