"""Run a full refresh from CSV exports to the star schema and record it in the audit log."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from hirelake.plans.bronze import load_bronze
from hirelake.plans.layers import load_gold, load_silver
from hirelake.plans.parallel import run_concurrently
from hirelake.schemas import FACTS, SILVER, schema_of
from hirelake.settings import DEFAULTS, Settings
from hirelake.sources.constants import constant_table
from hirelake.sources.lookups import Lookups
from hirelake.sources.warehouse import Warehouse
from hirelake.tables import Tables

log = logging.getLogger(__name__)

# Count only the gold tables that grow with the data. Static dimension sizes do not vary between runs.
_COUNTED_GOLD = (*FACTS, "dim_job", "dim_candidate")


@dataclass
class RefreshRun:
    """Audit record for one refresh. A layer's row count is unset until that layer has finished loading."""

    log_id: int
    triggered_by: str
    run_start: datetime
    run_end: datetime | None = None
    status: str = "FAILED"
    rows_bronze: dict[str, int] = field(default_factory=dict)
    rows_silver: int | None = None
    rows_gold: int | None = None
    error_message: str | None = None

    @property
    def duration_seconds(self) -> float:
        """Elapsed time of the finished run, in seconds."""
        return (self.run_end - self.run_start).total_seconds()


def run_log(warehouse: Warehouse) -> DataFrame:
    """Return all refresh runs, oldest first, with ``duration_seconds`` from timestamps truncated to whole seconds."""
    runs_df = warehouse.read("audit", "run_log")
    leading_columns = ("log_id", "run_start", "run_end")
    duration = (unix_seconds("run_end") - unix_seconds("run_start")).alias(
        "duration_seconds"
    )
    return runs_df.select(
        *leading_columns, duration, *runs_df.drop(*leading_columns).columns
    ).orderBy("log_id")


def _next_log_id(warehouse: Warehouse) -> int:
    if not warehouse.exists("audit", "run_log"):
        return 1
    return warehouse.read("audit", "run_log").agg(F.max("log_id")).first()[0] + 1


def _append_run_log(warehouse: Warehouse, run: RefreshRun) -> None:
    schema, values = schema_of("run_log"), asdict(run)
    warehouse.append(
        "audit",
        "run_log",
        constant_table(warehouse.spark, [[values[n] for n in schema.names]], schema),
    )
    log.info(
        "refresh %d: %s after %.1f s", run.log_id, run.status, run.duration_seconds
    )


def refresh(
    export_dir: str,
    warehouse: Warehouse,
    as_of: date,
    triggered_by: str = "manual",
    lookups: Lookups | None = None,
    file_names: Mapping[str, str] | None = None,
    multiline: bool = True,
    settings: Settings = DEFAULTS,
) -> RefreshRun:
    """Rebuild bronze, silver and gold, each from the stored upstream layer, and append one row to the audit log.

    ``as_of`` is the snapshot date of the exports and the default date for downstream jobs. Lookup tables default to
    those in ``export_dir``, then those already in the warehouse, then the built-in ones. All tables and their as-of
    date are committed atomically. A failure is logged and re-raised, leaving the last successful load unchanged.
    """
    run = RefreshRun(_next_log_id(warehouse), triggered_by, run_start=datetime.now(UTC))
    try:
        with warehouse.transaction(as_of) as txn:
            ingest_jobs = {
                "exports": lambda: load_bronze(
                    export_dir, txn, file_names, multiline, skip_missing=False
                ),
                "lookups": lambda: txn.store_lookups(
                    lookups or Lookups(warehouse.spark, export_dir)
                ),
            }
            run.rows_bronze = run_concurrently(
                warehouse.spark, ingest_jobs, lambda name: ingest_jobs[name]()
            )["exports"]
            tables = Tables.from_bronze(
                txn, txn.lookups(), replace(settings, as_of=as_of)
            )
            run.rows_silver = sum(load_silver(tables, txn).values())
            gold_counts = load_gold(tables.reading(txn, SILVER), txn)
            run.rows_gold = sum(gold_counts[table] for table in _COUNTED_GOLD)
        run.status = "SUCCESS"
    except BaseException as error:
        run.error_message = f"{type(error).__name__}: {error}"
        raise
    finally:
        run.run_end = datetime.now(UTC)
        _append_run_log(warehouse, run)
    return run
