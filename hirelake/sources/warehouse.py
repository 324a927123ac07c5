"""A single-writer warehouse of plain Parquet tables at ``<root>/<layer>/<table>``.

Tables are never overwritten in place. A new version is written to a staging folder and, once complete, swapped in
together with the other tables in its transaction, so a failed job leaves the warehouse unchanged.
"""

import posixpath
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from copy import copy
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake import schemas
from hirelake.operators.relational import union_labelled
from hirelake.operators.skew import (
    HotKeys,
    KeyCounts,
    SessionSetting,
    is_small,
    known_input_bytes,
    with_key_counts,
    without_key_counts,
)
from hirelake.session import (
    rebind_to_session,
    clone_session,
    clone_session_with_task_size,
)
from hirelake.settings import DEFAULTS, Settings
from hirelake.sources import commits
from hirelake.sources.buckets import (
    bucket_count,
    should_bucket,
    read_bucketed,
    write_bucketed,
)
from hirelake.sources.files import (
    is_write_committed,
    join_path,
    reads_from,
    parquet_writer,
)
from hirelake.sources.lookups import Lookups
from hirelake.sources.manifest import Manifest
from hirelake.sources.scratch import create_scratch_folder

# Only the DataSource V2 Parquet reader can push aggregates down to the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Compressed input expands about 20x in a sort, so a join with more input than this per task may spill to disk.
TASK_BYTES = SessionSetting("spark.hirelake.warehouse.taskBytes", 8 << 20)

MODEL_TABLES = (*schemas.SILVER, *schemas.GOLD)


class InconsistentLoadDatesError(ValueError):
    """Raised when tables that are read together were built from exports with different as-of dates."""


def _scale_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Rebind the DataFrame to a session with more shuffle partitions if there are too few for its input size."""
    spark = rows.sparkSession
    input_bytes = known_input_bytes(rows)
    task_bytes = TASK_BYTES.of(rows)
    if input_bytes // task_bytes <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return rows
    return rebind_to_session(
        rows, clone_session_with_task_size(spark, input_bytes, task_bytes)
    )


class Warehouse:
    """Reads and writes the tables under one root folder. Layers are created on first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self._draft: str | None = None
        self._as_of: date | None = None
        self._buckets: int | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    @contextmanager
    def transaction(
        self, as_of: date | None = None, num_buckets: int | None = None
    ) -> Iterator["Warehouse"]:
        """Yield a view of the warehouse whose table replacements are committed atomically when the block exits.

        The view reads its own writes, but those DataFrames are valid only inside the block. ``as_of`` is recorded as
        the export date of each table written. Bucketed tables use ``num_buckets`` if given, and are otherwise sized
        individually. A nested transaction joins the outer one.
        """
        with (
            nullcontext(self._draft)
            if self._draft
            else commits.drafting(self.spark, self.root)
        ) as staging_path:
            txn = copy(self)
            txn._draft, txn._as_of, txn._buckets = (
                staging_path,
                as_of or self._as_of,
                num_buckets or self._buckets,
            )
            yield txn

    def path(self, layer: str, table: str) -> str:
        """Return the path of the table's folder."""
        return commits.resolve_table_path(
            self.spark, self.root, f"{layer}/{table}", self._draft
        )

    def exists(self, layer: str, table: str) -> bool:
        """Return whether the table has been written completely."""
        return is_write_committed(self.spark, self.path(layer, table))

    def _loaded_path(self, layer: str, table: str) -> str:
        if not is_write_committed(self.spark, folder := self.path(layer, table)):
            raise FileNotFoundError(f"{folder} has not been loaded")
        return folder

    def manifest(self, layer: str, table: str) -> Manifest:
        """Return the metadata recorded when the table was written."""
        return Manifest.read(self.spark, self.path(layer, table))

    def read(
        self, layer: str, table: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a stored table, attaching any saved key counts so that joins can skip hot key detection."""
        folder = self._loaded_path(layer, table)
        if table not in schemas.LAYERS.get(layer, ()):
            return self.spark.read.load(folder, "parquet", schema)
        schema = schemas.schema_of(table)
        df = self.spark.read.schema(schema).parquet(folder)
        if table in schemas.KEY_COUNT_COLUMNS:
            return with_key_counts(df, Manifest.read(self.spark, folder).key_counts)
        # Restore the declared column order, as Spark moves partition columns to the end.
        return df.select(schema.names) if table in schemas.PARTITIONED_BY else df

    def read_by_application(
        self, layer: str, tables: Iterable[str]
    ) -> list[list[DataFrame]]:
        """Read the tables as one or two splits with disjoint applications, for per-application processing.

        The first split holds the non-skewed applications, read by bucket so that they join without a shuffle. If any
        application is a hot key in any of the tables, a second split holds those, read by many tasks. If no table is
        bucketed, all are returned in full as a single split.
        """
        manifests = {table: self.manifest(layer, table) for table in tables}
        key = schemas.BUCKET_KEY
        if not any(manifest.buckets for manifest in manifests.values()):
            return [[self.read(layer, table) for table in manifests]]
        key_counts = (
            manifest.key_counts[key]
            for manifest in manifests.values()
            if key in manifest.key_counts
        )
        hot_keys = HotKeys(
            key, {value: 1 for counts in key_counts for value in counts.rows}
        )

        def read_non_skewed(table: str, manifest: Manifest) -> DataFrame:
            if manifest.buckets:
                folder = self._loaded_path(layer, table)
                df = read_bucketed(
                    self.spark, folder, schemas.schema_of(table), key, manifest.buckets
                )
            else:
                df = self.read(layer, table)
            counts = (
                {**manifest.key_counts, key: KeyCounts(0, {})}
                if manifest.key_counts
                else {}
            )
            return with_key_counts(df.filter(~hot_keys.is_hot()), counts)

        splits = [[read_non_skewed(*item) for item in manifests.items()]]
        return (
            [
                *splits,
                [
                    self.read(layer, table).filter(hot_keys.is_hot())
                    for table in manifests
                ],
            ]
            if hot_keys
            else splits
        )

    @cached_property
    def _footer_session(self) -> SparkSession:
        return clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONF)

    def _row_count(self, layer: str, table: str) -> DataFrame:
        # A count reads no columns, so a placeholder schema avoids the schema inference job.
        df = self._footer_session.read.schema("unread boolean").parquet(
            self._loaded_path(layer, table)
        )
        # A pushed-down count returns null for an empty table.
        return df.selectExpr("greatest(count(*), 0) AS row_count")

    def count(self, layer: str, table: str) -> int:
        """Return a stored table's row count, summed on the executors from Parquet footers without reading data."""
        return self._row_count(layer, table).collect()[0].row_count

    def census(self, layer: str, tables: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each of the stored tables, using Parquet footers."""
        counts_df = union_labelled(
            {table: self._row_count(layer, table) for table in tables}, "table_name"
        )
        return rebind_to_session(counts_df, self.spark)

    def _write(self, folder: str, table: str, rows: DataFrame) -> Manifest:
        """Write the rows in the table's storage layout, and compute key counts unless it is too small for hot keys."""
        num_buckets, key_counts, key_cols = (
            None,
            {},
            schemas.KEY_COUNT_COLUMNS.get(table, ()),
        )
        if table in schemas.BUCKETED_BY and should_bucket(rows):
            key = schemas.BUCKET_KEY
            sort_order = schemas.BUCKETED_BY[table]
            key_counts[key] = (
                KeyCounts.measure(rows, key) if key in key_cols else KeyCounts(0, {})
            )
            num_buckets = self._buckets or bucket_count([rows])
            write_bucketed(rows, folder, sort_order, key_counts[key], num_buckets)
        else:
            writer = parquet_writer(
                _scale_shuffle_partitions(rows) if table else rows
            ).option("partitionOverwriteMode", "static")
            writer.parquet(
                folder, mode="overwrite", partitionBy=schemas.PARTITIONED_BY.get(table)
            )
        if key_cols and not is_small(
            stored_df := self.spark.read.schema(rows.schema).parquet(folder)
        ):
            key_counts |= {
                key: KeyCounts.measure(stored_df, key)
                for key in key_cols
                if key not in key_counts
            }
        return Manifest(self._as_of, num_buckets, key_counts)

    def replace(self, layer: str, table: str, rows: DataFrame) -> None:
        """Overwrite a table's schema and data. ``rows`` may be derived from the table itself.

        If the write fails, the existing table is kept. For a declared table, ``rows`` must include every declared
        column, because the table is read back with that schema.
        """
        is_declared = table in schemas.LAYERS.get(layer, ())
        if is_declared:
            schemas.require_columns(rows, table)
        with self.transaction() as txn:
            folder = join_path(txn._draft, layer, table)
            txn._write(
                folder, table if is_declared else "", without_key_counts(rows)
            ).write(self.spark, folder)

    def publish(self, layer: str, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(layer, table, rows)
        return self.read(layer, table, rows.schema)

    def reload(self, layer: str, table: str, rows: DataFrame) -> None:
        """Overwrite a table's data, enforcing its declared schema. A mismatch fails before any data is lost."""
        self.replace(layer, table, schemas.conform_to_schema(rows, table))

    def load_if_empty(self, layer: str, table: str, rows: DataFrame) -> None:
        """Load a table only if it is missing or empty."""
        if not self.exists(layer, table) or self.read(layer, table).isEmpty():
            self.reload(layer, table, rows)

    def append(self, layer: str, table: str, rows: DataFrame) -> None:
        """Append rows to a declared table. They are visible immediately and are not rolled back with a transaction."""
        parquet_writer(schemas.conform_to_schema(rows, table)).parquet(
            self.path(layer, table), mode="append"
        )

    def superseded(self) -> Mapping[str, list[str]]:
        """Map the ID of each commit that replaced tables, oldest first, to their ``<layer>/<table>`` names."""
        return commits.superseded(self.spark, self.root)

    def replaced_by(self, commit_id: str) -> "Warehouse":
        """Return a warehouse containing the previous versions of the tables that a commit replaced."""
        return Warehouse(self.spark, commits.history_path(self.root, commit_id))

    def store_lookups(self, lookups: Lookups) -> None:
        """Persist the supplied lookup tables, leaving any other stored lookup tables unchanged."""
        with self.transaction() as txn:
            for table, df in lookups.supplied().items():
                if not reads_from(df, txn.path("lookups", f"{table}.parquet")):
                    txn.replace("lookups", f"{table}.parquet", df)

    def lookups(self) -> Lookups:
        """Return the stored lookup tables, falling back to the built-in defaults for any that are missing."""
        folders = {
            table: posixpath.dirname(self.path("lookups", f"{table}.parquet"))
            for table in schemas.LOOKUPS
        }
        return Lookups.in_folders(self.spark, folders)

    def _load_dates(self, tables: Iterable[str]) -> dict[str, date]:
        """Return each stored table's as-of date, skipping ``dim_date`` because it is not tied to any export."""
        dates = {
            table: self.manifest(schemas.get_layer(table), table).as_of
            for table in tables
            if table != "dim_date"
        }
        return {table: load_date for table, load_date in dates.items() if load_date}

    def as_of(self, tables: Iterable[str] = MODEL_TABLES) -> date | None:
        """Return the tables' common as-of date, or None if none is stored. Raise an error if the dates differ."""
        table_by_date = {
            load_date: table for table, load_date in self._load_dates(tables).items()
        }
        if len(table_by_date) > 1:
            examples = " but ".join(
                f"{table} is as of {load_date}"
                for load_date, table in sorted(table_by_date.items())
            )
            raise InconsistentLoadDatesError(
                f"{examples}; load the older tables again, or refresh {self.root}"
            )
        return next(iter(table_by_date), None)

    def settings(self, tables: Iterable[str] = MODEL_TABLES) -> Settings:
        """Return the default settings, using the latest as-of date of the given tables if any is stored."""
        load_dates = self._load_dates(tables).values()
        return DEFAULTS.at(max(load_dates)) if load_dates else DEFAULTS

    def register_views(self) -> list[str]:
        """Register each stored table as a temporary view of the same name, and return the view names."""
        view_names = []
        for layer, tables in schemas.LAYERS.items():
            for table in tables:
                if self.exists(layer, table):
                    self.read(layer, table).createOrReplaceTempView(table)
                    view_names.append(table)
        return view_names
