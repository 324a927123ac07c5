"""Query entry points for record linkage, read from an export directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.linkage import duplicates, employees, hires
from hirelake.settings import DEFAULTS, Settings
from hirelake.tables import Tables


def _recovered_links(tables: Tables) -> DataFrame:
    return employees.link_by_name_and_date(
        tables.employees(),
        tables.candidates(),
        tables.applications(),
        tables.silver_offers,
    )


def duplicate_candidate_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of candidate records with the same email and near-identical names."""
    return duplicates.near_duplicate_pairs(
        Tables.open(spark, data_dir, settings).candidates()
    )


def candidate_identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster candidate records that are transitively connected by email, phone or LinkedIn URL."""
    return duplicates.identity_clusters(
        Tables.open(spark, data_dir, settings).candidates()
    )


def link_employees_to_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recover missing employee-to-candidate links by matching on name and offer acceptance date."""
    return _recovered_links(Tables.open(spark, data_dir, settings))


def quality_of_hire_with_recovered_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute quality of hire per source from performance ratings, including confirmed recovered links."""
    tables = Tables.open(spark, data_dir, settings)
    links = _recovered_links(tables)
    return employees.quality_by_source(
        tables.employees(), links, tables.silver_applications, tables.silver_performance
    )


def hire_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile ATS hires with HR employees, reporting missing records, extra records and field mismatches."""
    tables = Tables.open(spark, data_dir, settings)
    applications = tables.applications()
    events = tables.silver_stage_events
    ats_hires = hires.recorded_hires(
        applications, tables.silver_offers, tables.silver_jobs, events
    )
    return hires.reconcile_hires(
        ats_hires, tables.employees(departments=True), _recovered_links(tables)
    )
