"""Load the silver and gold layers, either in full or one table at a time."""

import logging
from collections.abc import Collection, Iterable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, lit

from hirelake.operators.relational import union_labelled
from hirelake.plans.parallel import run_concurrently
from hirelake.quality import load_checks
from hirelake.schemas import BUCKETED_BY, GOLD, SILVER, SILVER_SOURCES
from hirelake.sources.buckets import bucket_count, should_bucket
from hirelake.sources.warehouse import Warehouse
from hirelake.tables import Tables

log = logging.getLogger(__name__)


class RowCountMismatch(RuntimeError):
    """Raised when a silver table's row count differs from that of its source export."""


def _shared_bucket_count(tables: Tables, names: Collection[str]) -> int | None:
    """Return a common bucket count for all tables joined by application, regardless of which are being loaded."""
    if not any(should_bucket(tables[name]) for name in names if name in BUCKETED_BY):
        return None
    exports = []
    for name in BUCKETED_BY:
        with suppress(FileNotFoundError):
            exports.append(tables.raw(SILVER_SOURCES[name]))
    return bucket_count(exports)


def load_silver(
    tables: Tables, warehouse: Warehouse, names: Collection[str] = tuple(SILVER)
) -> dict[str, int]:
    """Overwrite silver tables and return their row counts. Commit only if every count matches its source export."""
    tables = tables.deriving(names)
    with warehouse.transaction(
        tables.settings.as_of, _shared_bucket_count(tables, names)
    ) as txn:

        def load_table(name: str) -> int:
            txn.replace("silver", name, tables[name])
            silver_count = txn.count("silver", name)
            source_count = tables.raw(SILVER_SOURCES[name]).count()
            if silver_count != source_count:
                raise RowCountMismatch(
                    f"{name} has {silver_count} rows, but its export has {source_count}"
                )
            log.info("%s: %d rows", name, silver_count)
            return silver_count

        return run_concurrently(warehouse.spark, names, load_table)


def load_gold(
    tables: Tables, warehouse: Warehouse, names: Collection[str] = tuple(GOLD)
) -> dict[str, int]:
    """Atomically reload gold tables and return their row counts. ``dim_date`` is loaded only if missing or empty.

    Dimension keys depend only on the lookup tables, so facts and dimensions can be loaded concurrently.
    """
    tables = tables.deriving(names)
    with warehouse.transaction(tables.silver_as_of()) as txn:

        def load_table(name: str) -> int:
            write_fn = txn.load_if_empty if name == "dim_date" else txn.reload
            write_fn("gold", name, tables[name])
            row_count = txn.count("gold", name)
            log.info("%s: %d rows", name, row_count)
            return row_count

        return run_concurrently(warehouse.spark, names, load_table)


def reconcile_silver(tables: Tables) -> DataFrame:
    """Return the bronze, silver and flagged row counts for each silver table."""

    def count_rows(name: str) -> DataFrame:
        flags = concat(
            lit(""),
            *(column for column in tables[name].columns if column.endswith("_flag")),
        )
        bronze_df = tables.raw(SILVER_SOURCES[name]).select()
        silver_df = tables[name].select(flags.alias("flags"))
        return union_labelled({"bronze": bronze_df, "silver": silver_df}, "layer").agg(
            count_if(col("layer") == "bronze").alias("bronze_rows"),
            count_if(col("layer") == "silver").alias("silver_rows"),
            count_if(col("flags") != "").alias("flagged_rows"),
        )

    return union_labelled({name: count_rows(name) for name in SILVER}, "table_name")


def _build_checks(tables: Tables, name: str) -> dict[str, DataFrame]:
    df, checks = tables[name], {}
    if name in load_checks.VALUE_COUNT_COLUMNS:
        checks[f"{name}_summary"] = load_checks.summarize_load(name, df)
    if name == "silver_applications":
        checks[f"{name}_sources"] = load_checks.source_conformance(
            tables.raw("applications"), tables.lookups
        )
    if name == "silver_headcount_plan":
        checks[f"{name}_review"] = load_checks.plans_for_review(df, tables.settings)
    if name == "fact_applications":
        checks[f"{name}_repeated_ids"] = load_checks.find_duplicate_ids(
            {name: df.filter("hired")}
        )
    return checks


def write_checks(tables: Tables, warehouse: Warehouse, names: Iterable[str]) -> None:
    """Write the post-load checks for the given tables to the warehouse's ``checks`` layer."""
    checks = {
        check: df for name in names for check, df in _build_checks(tables, name).items()
    }
    with warehouse.transaction() as txn:
        run_concurrently(
            warehouse.spark,
            checks,
            lambda check: txn.replace("checks", check, checks[check]),
        )
    for check in checks:
        log.info("check written to %s", warehouse.path("checks", check))


def publish_table(
    tables: Tables, name: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and write one silver or gold table and its post-load checks, then return the stored table.

    If no warehouse is given, a new one is created in shared scratch space.
    """
    warehouse = warehouse or Warehouse.in_scratch(tables.spark)
    load_fn = load_silver if name in SILVER else load_gold
    load_fn(tables, warehouse, [name])
    stored_tables = tables.reading(warehouse, [name])
    write_checks(stored_tables, warehouse, [name])
    return stored_tables[name]
