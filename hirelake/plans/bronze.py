"""Ingest CSV exports into the bronze layer and export tables back to CSV."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.profiling import profile_text_columns
from hirelake.operators.relational import union_labelled
from hirelake.plans.parallel import run_concurrently
from hirelake.schemas import EXPORTS
from hirelake.sources.exports import (
    MissingExportError,
    count_written_csv,
    find_csv,
    replace_null_tokens,
    read_csv,
    write_csv,
)
from hirelake.sources.files import join_path, reads_from
from hirelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_bronze(
    export_dir: str,
    warehouse: Warehouse,
    file_names: Mapping[str, str] | None = None,
    multiline: bool = True,
    skip_missing: bool = True,
) -> dict[str, int | None]:
    """Atomically overwrite the bronze tables from the CSV exports and return the row count per table.

    Each export is looked up by table name unless overridden in ``file_names``. A missing export is reported as None
    and its table is left unchanged; if ``skip_missing`` is False, the load fails before anything is written.
    Disable ``multiline`` only if no field contains a line break; large files can then be read in parallel.
    """
    spark, file_names = warehouse.spark, file_names or {}
    paths = {
        table: find_csv(spark, export_dir, file_names.get(table, table))
        for table in EXPORTS
    }
    missing_tables = [table for table, path in paths.items() if path is None]
    if missing_tables and not skip_missing:
        raise MissingExportError(
            f"{export_dir} lacks the exports {', '.join(missing_tables)}"
        )

    with warehouse.transaction() as txn:

        def load_table(table: str) -> int | None:
            if table in missing_tables:
                log.warning("bronze %s: skipped, no export in %s", table, export_dir)
                return None
            txn.replace(
                "bronze",
                table,
                replace_null_tokens(read_csv(spark, paths[table], table, multiline)),
            )
            row_count = txn.count("bronze", table)
            log.info("bronze %s: %d rows", table, row_count)
            return row_count

        return run_concurrently(spark, EXPORTS, load_table)


def profile_bronze(warehouse: Warehouse) -> DataFrame:
    """Return row, null and character counts per column of each bronze table, for reconciliation with the source."""
    existing_tables = [table for table in EXPORTS if warehouse.exists("bronze", table)]
    return union_labelled(
        {
            table: profile_text_columns(warehouse.read("bronze", table))
            for table in existing_tables
        },
        "table_name",
    )


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, int]:
    """Write each table to ``output_dir/<name>`` as CSV with a header, overwriting any previous export.

    Each table is computed only once. The returned row counts come from reading back the written files.
    """
    if any(
        reads_from(df, join_path(output_dir, table)) for table, df in tables.items()
    ):
        raise ValueError(
            f"exporting to {output_dir} would overwrite the files that are being exported"
        )

    def export_table(table: str) -> int:
        write_csv(tables[table], join_path(output_dir, table))
        row_count = count_written_csv(
            spark, join_path(output_dir, table), tables[table].columns
        )
        log.info("exported %s: %d rows", table, row_count)
        return row_count

    return run_concurrently(spark, tables, export_table)
