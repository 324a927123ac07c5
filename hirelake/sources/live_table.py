"""A log-structured Parquet table for incremental jobs, where batch cost scales with the number of changed rows."""

from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, left, length, lit, struct
from pyspark.sql.types import StructType

from hirelake.operators.relational import first_per_key, union_all
from hirelake.sources.constants import constant_table
from hirelake.sources.files import find, join_path, touch
from hirelake.sources.scratch import staged

# Data skipping for lookups: the maximum number of key ranges to push down, and the row limit per Parquet page.
_MAX_KEY_RANGES = 128
_PAGE_ROWS = 2000

# Keys that differ only in a suffix of this length share a range, whose upper bound uses the highest possible suffix.
_KEY_SUFFIX_LENGTH = 3
_MAX_KEY_SUFFIX = "\U0010ffff" * _KEY_SUFFIX_LENGTH


class _Segment(NamedTuple):
    """A directory holding the data of writes ``first`` through ``last``. ``rows`` is its row count."""

    folder: str
    first: int
    last: int
    rows: int


class LiveTable:
    """A table that stores each write as a segment sorted by ``key`` and commits it with an empty marker file.

    Rows are upserted on the ``identity`` columns, and an update must not change the key. Without identity columns the
    table is append-only. Once newer segments together reach the size of an older one, the next write compacts them
    all. This keeps both the segment count and the number of rewrites per row logarithmic.

    Writes only touch inactive directories, so an interrupted write has no effect and readers see a committed
    snapshot. A read that is still running two commits later may fail, but never misses rows. Only one writer is
    supported at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        identity: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = str(path)
        self._key = key
        self._identity = identity
        self._schema = StructType.fromDDL(schema)

    def _parts(self) -> list[_Segment]:
        """Return the active segments, oldest first."""
        segments_by_last_write, segments = {}, []
        for marker_path in find(self._spark, self._path, "rows-*/_WRITES-*"):
            *_, folder, marker_name = marker_path.split("/")
            segment = _Segment(folder, *map(int, marker_name.split("-")[1:]))
            segments_by_last_write[segment.last] = segment
        last_write = max(segments_by_last_write, default=0)
        while last_write:
            segments.insert(0, segments_by_last_write[last_write])
            last_write = segments[0].first - 1
        return segments

    def writes(self) -> int:
        """Return the number of committed writes."""
        return max((segment.last for segment in self._parts()), default=0)

    def _scan(self, folder: str) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "ignoreMissingFiles", False
        )
        return reader.parquet(join_path(self._path, folder))

    def _latest(self, versions: Sequence[DataFrame]) -> DataFrame:
        """Merge versions ordered oldest to newest, keeping the latest row per identity.

        The oldest version, which is also the largest, is only anti-joined rather than sorted for deduplication.
        """
        if not self._identity or len(versions) == 1:
            return union_all(versions)
        merge_columns = (
            {"_row": struct(*self._identity), "_age": lit(-index)} for index in count()
        )
        base_df, *delta_dfs = map(
            lambda rows, columns: rows.withColumns(columns), versions, merge_columns
        )
        upserts_df = first_per_key(union_all(delta_dfs), "_row", ["_age"])
        return (
            base_df.join(union_all(delta_dfs), "_row", "left_anti")
            .unionByName(upserts_df)
            .select(self._schema.names)
        )

    def _near(self, keys_df: DataFrame) -> Column:
        """Build a range predicate that covers the given keys and few others, for skipping by Parquet statistics.

        IDs are sequential, so keys with a common prefix are stored close together. The keys are read once, and their
        distinct prefixes are then grouped into progressively wider ranges until at most ``_MAX_KEY_RANGES`` remain.
        """
        key, prefix = col(self._key), col("stem")
        with staged(
            keys_df.select(
                left(key, length(key) - _KEY_SUFFIX_LENGTH).alias("stem")
            ).distinct(),
            "key-stems",
        ) as prefixes_df:
            for trim_length in (step * step // 2 for step in count(1)):
                prefix_groups = prefixes_df.groupBy(
                    left(prefix, length(prefix) - trim_length)
                )
                key_ranges = prefix_groups.agg(
                    F.min(prefix), F.max(concat(prefix, lit(_MAX_KEY_SUFFIX)))
                )
                if (
                    len(key_ranges := key_ranges.take(_MAX_KEY_RANGES + 1))
                    <= _MAX_KEY_RANGES
                ):
                    break
        predicates = (
            key.isNull() if low is None else key.between(low, high)
            for _, low, high in key_ranges
        )
        return reduce(lambda acc, predicate: acc | predicate, predicates, lit(False))

    def _versions(self, near: DataFrame | None) -> list[DataFrame]:
        """Return a scan of each active segment, oldest first."""
        key_filter = (
            lit(True) if near is None or not self.writes() else self._near(near)
        )
        scanned_segments = []
        scans = [constant_table(self._spark, [], self._schema).limit(0)]
        # Retry until the segment list is stable, since a commit during file listing may supersede a segment.
        while (segments := self._parts()) != scanned_segments:
            scanned_segments = segments
            scans = [
                self._scan(segment.folder).filter(key_filter) for segment in segments
            ]
        return scans

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the key ranges covering the keys in ``near``, which may include neighboring keys."""
        return self._latest(self._versions(near))

    def identities(self, near: DataFrame | None = None) -> DataFrame:
        """Return the ``identity`` columns of the rows ``read`` returns, without a shuffle. Updated rows may repeat."""
        return union_all(self._versions(near)).select(*self._identity)

    def write(self, rows: DataFrame) -> None:
        """Atomically upsert or append ``rows``, which may be derived from this table."""
        segments = self._parts()
        sizes = [segment.rows for segment in segments]
        active_folders = {segment.folder for segment in segments}
        to_compact = next(
            (
                segments[index:]
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            [],
        )
        folder = next(
            name
            for number in count()
            if (name := f"rows-{number}") not in active_folders
        )

        rows = self._latest(
            [
                *(self._scan(segment.folder) for segment in to_compact),
                rows.select(self._schema.names),
            ]
        )
        writer = rows.orderBy(self._key, *self._identity).write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )
        writer.parquet(join_path(self._path, folder), mode="overwrite")
        last_write = segments[-1].last + 1 if segments else 1
        first_write = to_compact[0].first if to_compact else last_write
        touch(
            self._spark,
            join_path(
                self._path,
                folder,
                f"_WRITES-{first_write}-{last_write}-{self._scan(folder).count()}",
            ),
        )
