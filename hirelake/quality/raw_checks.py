"""Data-quality checks on the raw exports, before cleaning can mask any problems."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    upper,
    when,
    zeroifnull,
)

from hirelake.functions.measures import ratio
from hirelake.functions.text import folded, matches_code, yes_no
from hirelake.operators.relational import union_all
from hirelake.operators.translation import ValueMapping
from hirelake.schemas import EXPORTS
from hirelake.sources.lookups import Lookups

# The documented foreign keys between the exports, as (child table, child column, parent table).
FOREIGN_KEYS = (
    ("applications", "candidate_id", "candidates"),
    ("applications", "job_id", "job_requisitions"),
    ("stage_events", "application_id", "applications"),
    ("offers", "application_id", "applications"),
    ("employees", "ats_candidate_id", "candidates"),
    ("employees", "manager_id", "employees"),
    ("performance_reviews", "employee_id", "employees"),
    ("performance_reviews", "reviewer_id", "employees"),
    ("compensation_changes", "employee_id", "employees"),
)


def check_foreign_key(
    child_df: DataFrame, column: str, parent_ids: DataFrame
) -> DataFrame:
    """Return one row counting a foreign key's null and orphaned values. Pre-aggregates by key to avoid join skew."""
    key, row_count = col("id"), col("count")
    key_counts = child_df.groupBy(col(column).alias("id")).count()
    key_counts = key_counts.join(
        parent_ids.toDF("id").withColumn("known", lit(True)), "id", "left"
    )
    is_orphan = key.isNotNull() & col("known").isNull()
    return key_counts.agg(
        zeroifnull(F.sum(row_count)).alias("child_rows"),
        zeroifnull(F.sum(when(key.isNull(), row_count))).alias("null_rows"),
        zeroifnull(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_ids"),
    )


def count_orphan_references(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Count the null and orphaned values of every documented foreign key. ``read_raw`` loads an export by name."""
    table_names = {
        table for child, _, parent in FOREIGN_KEYS for table in (child, parent)
    }
    tables = {name: read_raw(name) for name in table_names}
    return union_all(
        check_foreign_key(
            tables[child], column, tables[parent].select(EXPORTS[parent][0])
        ).select(
            lit(child).alias("child_table"), lit(column).alias("child_column"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )


def count_unmapped_values(
    events: DataFrame, applications: DataFrame, lookups: Lookups
) -> DataFrame:
    """Count the occurrences of each normalized stage and source value that has no alias mapping."""

    def count_values(df: DataFrame, kind: str, columns: list[str]) -> DataFrame:
        # Aggregate first so that normalization runs on distinct raw values instead of on every row.
        raw_counts = (
            df.groupBy(*columns)
            .count()
            .unpivot("count", columns, "column_name", "text")
            .dropna()
        )
        return raw_counts.select(
            "column_name",
            lit(kind).alias("kind"),
            folded("text").alias("spelling"),
            "count",
        )

    counts = count_values(events, "stage", ["from_stage", "to_stage"]).union(
        count_values(applications, "source", ["source"])
    )
    review_flag = concat(lit("UNMAPPED_"), upper("kind")).alias("flag")
    return (
        counts.join(lookups.name_aliases, ["kind", "spelling"], "left_anti")
        .groupBy("column_name", col("spelling").alias("value"), review_flag)
        .agg(F.sum("count").alias("row_count"))
    )


def filter_unmapped(df: DataFrame, aliases: ValueMapping, *columns: str) -> DataFrame:
    """Return the rows in which any of the columns has a non-null value with no alias mapping."""
    mapped_df, is_unmapped = df, lit(False)
    for column in columns:
        mapped_df = aliases.attach(mapped_df, column, f"_{column}")
        is_unmapped |= col(column).isNotNull() & col(f"_{column}").isNull()
    return mapped_df.filter(is_unmapped).select(df.columns)


def _compute_rates(
    df: DataFrame, metrics: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """For each metric's (condition, population), count the population rows and those that also meet the condition."""
    counts = (
        struct(
            lit(name).alias("metric"),
            count_if(condition & population).alias("numerator"),
            count_if(population).alias("denominator"),
        )
        for name, (condition, population) in metrics.items()
    )
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def headline_rates(
    applications: DataFrame,
    offers: DataFrame,
    employees: DataFrame,
    events: DataFrame,
    lookups: Lookups,
) -> DataFrame:
    """Compute summary rates for spotting drift between a batch of exports and earlier batches."""
    source = col("source")
    canonical = col("canonical")
    all_rows = lit(True)
    is_rejection = matches_code("event_type", "rejected")
    rates = [
        _compute_rates(
            lookups.sources.attach(applications, "source", "canonical"),
            {
                "referral_applications": (source.rlike("[Rr]eferral|EE Ref"), all_rows),
                "referral_hires": (source.rlike("[Rr]eferral"), yes_no("hired")),
                "non_canonical_source": (
                    ~(source == canonical).eqNullSafe(True),
                    all_rows,
                ),
                "canonical_source_any_case": (
                    folded(source) == folded(canonical),
                    all_rows,
                ),
            },
        ),
        _compute_rates(
            offers,
            {"offer_acceptance": (matches_code("offer_status", "accepted"), all_rows)},
        ),
        _compute_rates(
            employees, {"ats_link": (col("ats_candidate_id").isNotNull(), all_rows)}
        ),
        _compute_rates(
            events,
            {
                "missing_rejection_reason": (
                    col("rejection_reason").isNull(),
                    is_rejection,
                )
            },
        ),
    ]
    return union_all(rates).withColumn(
        "rate", ratio(col("numerator"), col("denominator"))
    )


def ramp_coverage(employees: DataFrame, sales_department: str = "Growth") -> DataFrame:
    """Measure the completeness of ramp-up data for sales employees and of manager changes for all employees."""
    in_sales = folded("department") == folded(lit(sales_department))
    sales_count = count_if(in_sales)
    ramped_count = count_if(in_sales & col("ramp_actual_days").isNotNull())
    terminated_count = count_if(in_sales & matches_code("status", "terminated"))
    manager_change_count = count("manager_change_date")
    return employees.agg(
        sales_count.alias("sales_employees"),
        count_if(in_sales & yes_no("quota_carrying")).alias("quota_carriers"),
        count_if(in_sales & col("ramp_target_days").isNotNull()).alias(
            "with_ramp_target"
        ),
        ramped_count.alias("with_ramp_actual"),
        ratio(ramped_count, sales_count).alias("ramp_actual_share"),
        terminated_count.alias("sales_terminated"),
        ratio(terminated_count, sales_count).alias("sales_terminated_share"),
        manager_change_count.alias("with_manager_change"),
        ratio(manager_change_count, count("*")).alias("manager_change_share"),
    )
