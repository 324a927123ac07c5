"""Manual review jobs that list records no rule can resolve and values that violate the data dictionary."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hirelake.linkage.duplicates import find_lowest_duplicate_ids
from hirelake.linkage.employees import link_by_name_and_date
from hirelake.operators.relational import union_all
from hirelake.plans.parallel import run_concurrently
from hirelake.quality import dictionary
from hirelake.quality.chronology import resolve_ambiguous_dates
from hirelake.quality.raw_checks import filter_unmapped
from hirelake.quality.repairs import check_salary_bands
from hirelake.schemas import EXPORTS
from hirelake.sources.warehouse import Warehouse
from hirelake.tables import Tables
from hirelake.vocabulary import UNKNOWN_LOCATION

log = logging.getLogger(__name__)


class ReviewCheck(NamedTuple):
    """A review flag's source table, its issue register code, and the function that finds the flagged records."""

    table: str
    issue_code: str
    find: Callable[[Tables], DataFrame]


def _unmapped_stages(tables: Tables) -> DataFrame:
    events_df = filter_unmapped(
        tables.raw("stage_events"), tables.lookups.stages, "from_stage", "to_stage"
    )
    return events_df.select("event_id").distinct()


def _ambiguous_dates(tables: Tables) -> DataFrame:
    dates_df = resolve_ambiguous_dates(
        tables.raw("stage_events"), tables.raw("applications"), tables.lookups
    )
    return dates_df.filter(col("resolution") == "DATE_AMBIGUOUS")


def _unmapped_sources(tables: Tables) -> DataFrame:
    return filter_unmapped(tables.raw("applications"), tables.lookups.sources, "source")


def _unexplained_salaries(tables: Tables) -> DataFrame:
    salaries_df = check_salary_bands(tables.raw("employees"), tables.lookups)
    return salaries_df.filter(col("salary_flag") == "SALARY_REVIEW_NEEDED")


def _unconfirmed_links(tables: Tables) -> DataFrame:
    links_df = link_by_name_and_date(
        tables.employees(),
        tables.candidates(),
        tables.applications(),
        tables.silver_offers,
    )
    return links_df.filter(col("link_status") == "PROBABLE_MATCH").withColumnRenamed(
        "candidate_id", "related_id"
    )


def _unknown_locations(tables: Tables) -> DataFrame:
    return tables.employees(locations=True).filter(
        col("location_country") == UNKNOWN_LOCATION
    )


CHECKS = {
    "UNMAPPED_STAGE": ReviewCheck("stage_events", "ATS-01", _unmapped_stages),
    "DATE_AMBIGUOUS": ReviewCheck("stage_events", "ATS-02", _ambiguous_dates),
    "AMOUNT_PARSE_ERROR": ReviewCheck(
        "offers",
        "ATS-03",
        lambda tables: tables.silver_offers.filter("dq_amount_flag != ''"),
    ),
    "PROBABLE_DUPLICATE": ReviewCheck(
        "candidates",
        "ATS-04",
        lambda tables: find_lowest_duplicate_ids(tables.candidates()),
    ),
    "UNMAPPED_SOURCE": ReviewCheck("applications", "ATS-05", _unmapped_sources),
    "SALARY_REVIEW_NEEDED": ReviewCheck("employees", "HRIS-01", _unexplained_salaries),
    "PROBABLE_MATCH": ReviewCheck("employees", "HRIS-03", _unconfirmed_links),
    "LOCATION_UNKNOWN": ReviewCheck("employees", "HRIS-06", _unknown_locations),
    "PLAN_NOT_SUBMITTED": ReviewCheck(
        "headcount_plan",
        "PLAN-02",
        lambda tables: tables.plan().filter("dq_plan_flag != ''"),
    ),
}


def write_review_queue(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Run all checks, overwrite ``review/worklist`` with one row per flagged record and flag, and return it.

    ``related_id`` identifies the other record in a probable duplicate or match. No records are merged or corrected.
    """

    def run_check(flag: str) -> DataFrame:
        table, issue_code, find_records = CHECKS[flag]
        flagged_df = find_records(tables)
        return flagged_df.select(
            lit(table).alias("table_name"),
            col(EXPORTS[table][0]).alias("record_id"),
            lit(flag).alias("flag"),
            lit(issue_code).alias("issue_code"),
            *{"related_id"}.intersection(flagged_df.columns),
        )

    worklist_df = warehouse.publish(
        "review",
        "worklist",
        union_all(run_concurrently(tables.spark, CHECKS, run_check).values()),
    )
    log.info("worklist written to %s", warehouse.path("review", "worklist"))
    return worklist_df


def validate_exports(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``review/invalid_cells`` with all data dictionary violations and return it.

    Each export's violation rate is logged and written to ``review/fault_shares``.
    """
    violations_df = warehouse.publish(
        "review",
        "invalid_cells",
        dictionary.find_violations(tables.raw, tables.lookups.departments),
    )
    rates_df = warehouse.publish(
        "review", "fault_shares", dictionary.fault_shares(tables.raw, violations_df)
    )
    for table, total_count, invalid_count, rate in rates_df.take(len(EXPORTS)):
        log.info(
            "%s: %d of %d records (%.2f%%) break a rule",
            table,
            invalid_count,
            total_count,
            100 * (rate or 0),
        )
    return violations_df
