"""Data-quality queries over a directory of exports or a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.operators.profiling import profile_columns, find_heavy_hitters
from hirelake.operators.relational import union_labelled
from hirelake.plans.corrections import publish_corrections
from hirelake.plans.review import validate_exports, write_review_queue
from hirelake.quality import chronology, issues, load_checks, raw_checks, repairs
from hirelake.schemas import KEY_COUNT_COLUMNS, SILVER
from hirelake.settings import DEFAULTS, Settings
from hirelake.sources.warehouse import Warehouse
from hirelake.tables import Tables


def data_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the records affected by each of the eighteen known data-quality issues."""
    tables = Tables.open(spark, data_dir, settings)
    return issues.count_issues(tables.raw, tables.lookups, settings)


def silver_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nulls and distinct values in every silver column to detect parse failures and duplicate keys."""
    tables = Tables.open(spark, data_dir, settings)
    return profile_columns({name: tables[name] for name in SILVER})


def silver_value_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the occurrences of each status, source, flag and reason after cleaning."""
    tables = Tables.open(spark, data_dir, settings)
    return load_checks.value_frequencies(
        {name: tables[name] for name in load_checks.VALUE_COUNT_COLUMNS}
    )


def silver_load_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return post-load metrics for all silver tables: row counts, parsed dates, outcome totals and value counts."""
    tables = Tables.open(spark, data_dir, settings)
    return union_labelled(
        {name: load_checks.summarize_load(name, tables[name]) for name in SILVER},
        "table_name",
    )


def plan_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the plans for Finance to review: those of departments with emergency approvals, and unsubmitted ones."""
    return load_checks.plans_for_review(
        Tables.open(spark, data_dir, settings).plan(), settings
    )


def rating_and_pay_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the range, mean and null count of performance ratings and salary changes."""
    tables = Tables.open(spark, data_dir, settings)
    return load_checks.rating_and_pay_profile(
        tables.silver_performance, tables.silver_compensation
    )


def fact_grain_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the IDs that occur more than once in a fact table."""
    tables = Tables.open(spark, data_dir, settings)
    # Only hires can fan out in the joins, and the stage event fact is one-to-one with the raw event log.
    hires = tables.hires()
    events = tables.raw("stage_events")
    return load_checks.find_duplicate_ids(
        {"fact_applications": hires, "fact_stage_events": events}
    )


def dominant_join_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find skewed join keys: values in at least 1% of a table's rows, such as catch-all applications and jobs."""
    tables = Tables.open(spark, data_dir, settings)

    def find_hot_keys(name: str) -> DataFrame:
        return union_labelled(
            {
                key: find_heavy_hitters(tables[name], key, 1)
                for key in KEY_COUNT_COLUMNS[name]
            },
            "column_name",
        )

    return union_labelled(
        {name: find_hot_keys(name) for name in KEY_COUNT_COLUMNS}, "table_name"
    )


def dataset_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary rates for the raw exports."""
    tables = Tables.open(spark, data_dir, settings)
    exports = map(tables.raw, ("applications", "offers", "employees", "stage_events"))
    return raw_checks.headline_rates(*exports, tables.lookups)


def ramp_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the completeness of sales ramp-up and manager change data."""
    return raw_checks.ramp_coverage(
        Tables.open(spark, data_dir, settings).raw("employees")
    )


def orphan_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the null and orphaned values of every foreign key in the exports."""
    return raw_checks.count_orphan_references(
        Tables.open(spark, data_dir, settings).raw
    )


def unmapped_values_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the stage and source values that have no alias mapping."""
    tables = Tables.open(spark, data_dir, settings)
    return raw_checks.count_unmapped_values(
        tables.raw("stage_events"), tables.raw("applications"), tables.lookups
    )


def resolve_ambiguous_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer whether each ambiguous event date is day-first or month-first from its application's other dates."""
    tables = Tables.open(spark, data_dir, settings)
    return chronology.resolve_ambiguous_dates(
        tables.raw("stage_events"), tables.raw("applications"), tables.lookups
    )


def chronology_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the events dated before their application or before an earlier stage."""
    tables = Tables.open(spark, data_dir, settings)
    return chronology.find_sequence_errors(
        tables.silver_stage_events, tables.applications()
    )


def application_stage_skips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each application's stage skips and the stages expected for its role that were never logged."""
    tables = Tables.open(spark, data_dir, settings)
    return chronology.detect_stage_skips(
        tables.application_context(), tables.silver_stage_events
    )


def refine_source_by_subtype(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reclassify generic LinkedIn sources as organic, paid or recruiter."""
    tables = Tables.open(spark, data_dir, settings)
    return repairs.refine_sources(tables.raw("applications"), tables.lookups)


def reconcile_requisitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all requisitions, closing those still marked open despite a hire. Each change is logged."""
    tables = Tables.open(spark, data_dir, settings)
    jobs = repairs.reconcile_requisitions(
        tables.silver_jobs, tables.applications(), tables.employees()
    )
    return publish_corrections(jobs, "requisitions", changed=col("dq_flag") != "")


def salary_band_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Annualize salaries, using salary bands to detect monthly amounts. Each change is logged."""
    tables = Tables.open(spark, data_dir, settings)
    salaries = repairs.check_salary_bands(tables.raw("employees"), tables.lookups)
    return publish_corrections(
        salaries, "salaries", changed=col("annual_amount") != col("entered_amount")
    )


def dictionary_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every export value that cannot be parsed or is not among its column's allowed values."""
    return validate_exports(
        Tables.open(spark, data_dir, settings), Warehouse.in_scratch(spark)
    )


def manual_review_queue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one review queue of the records from all three source systems that the cleaning rules cannot resolve."""
    return write_review_queue(
        Tables.open(spark, data_dir, settings), Warehouse.in_scratch(spark)
    )
