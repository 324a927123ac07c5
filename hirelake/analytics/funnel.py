"""Volume, conversion, speed and quality-of-hire metrics from the application fact table.

The five funnel reports are derived from sums and counts. Each accepts either the fact table or ``PrecomputedTotals``,
which lets all of them share a single scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    when,
    zeroifnull,
)

from hirelake.functions.dates import month_label
from hirelake.functions.measures import percent, ratio, truncated_mean, integer_divide
from hirelake.functions.text import position_in
from hirelake.vocabulary import JOB_LEVELS

# Sources with enough application volume to compare within departments.
MAIN_SOURCES = (
    "Employee Referral",
    "LinkedIn Recruiter",
    "LinkedIn Organic",
    "Recruitment Agency",
)

# Grouping sets used by the funnel reports. Grand totals are rolled up from the job-level totals.
_GROUPINGS = {
    "role": ("department", "job_title"),
    "level": ("job_level",),
    "source": ("source_name", "source_category"),
    "department_source": ("department", "source_name"),
}
_DIMENSIONS = tuple(
    dict.fromkeys(name for grouping in _GROUPINGS.values() for name in grouping)
)

_COUNTS = ("total_applications", "total_hires", "total_rejected", "total_withdrawn")


def is_valid_hire(max_days: int = 364) -> Column:
    """Return whether a row is a hire with a plausible time to hire. Out-of-range values come from mistyped dates."""
    return col("hired") & col("days_to_hire").between(1, max_days)


def _volume_aggs() -> list[Column]:
    return [
        count("*").alias("total_applications"),
        count_if("hired").alias("total_hires"),
    ]


def _exit_aggs() -> list[Column]:
    return [
        count_if("rejected").alias("total_rejected"),
        count_if("withdrawn").alias("total_withdrawn"),
    ]


def _conversion_rate() -> Column:
    return percent(count_if("hired"), count("*")).alias("conversion_rate_pct")


def _value_if_hired(measure: str) -> Column:
    return when(col("hired"), col(measure))


def _additive_aggs() -> list[Column]:
    """Return additive aggregates (sums and counts) that can be rolled up to a coarser grain."""
    days = when(is_valid_hire(), col("days_to_hire"))
    rating = _value_if_hired("avg_performance_rating")
    speed_aggs = F.sum(days).alias("days"), count(days).alias("timed_hires")
    return [
        *_volume_aggs(),
        *_exit_aggs(),
        *speed_aggs,
        F.sum(rating).alias("ratings"),
        count(rating).alias("rated_hires"),
    ]


def aggregate_funnel_totals(facts: DataFrame) -> DataFrame:
    """Compute the totals for every funnel ``breakdown`` in a single scan of the fact table.

    Facts are pre-aggregated by all dimensions, so the grouping sets expand the aggregated rows, not the raw facts.
    """
    base_totals = facts.groupBy(*_DIMENSIONS).agg(*_additive_aggs())
    sums = (F.sum(name).alias(name) for name in base_totals.columns[len(_DIMENSIONS) :])
    breakdown = coalesce(
        *(
            when(sum(map(F.grouping, keys)) == 0, name)
            for name, keys in _GROUPINGS.items()
        )
    )
    return base_totals.groupingSets(list(_GROUPINGS.values()), *_DIMENSIONS).agg(
        breakdown.alias("breakdown"), *sums
    )


def _funnel_metrics(get_total: Callable[[str], Column]) -> list[Column]:
    """Build the funnel metrics, using ``get_total`` to resolve each ``_additive_aggs`` column by name."""
    return [
        *(zeroifnull(get_total(name)).alias(name) for name in _COUNTS),
        percent(get_total("total_hires"), get_total("total_applications")).alias(
            "conversion_rate_pct"
        ),
        integer_divide(get_total("days"), get_total("timed_hires"))
        .cast("int")
        .alias("avg_days_to_hire"),
        ratio(get_total("ratings"), get_total("rated_hires")).alias(
            "avg_quality_of_hire"
        ),
    ]


def build_breakdowns(facts: DataFrame) -> DataFrame:
    """Return funnel metrics by role, level, source and source within department. Unused dimensions are null."""
    return aggregate_funnel_totals(facts).select(
        "breakdown", *_DIMENSIONS, *_funnel_metrics(col)
    )


@dataclass(frozen=True)
class PrecomputedTotals:
    """Materialised output of ``aggregate_funnel_totals``, passed to funnel reports in place of the fact table."""

    rows: DataFrame

    def by(self, keys: Sequence[str]) -> DataFrame:
        """Return the totals for the coarsest grouping set that contains all ``keys``."""
        _, name = min(
            (len(grouping), name)
            for name, grouping in _GROUPINGS.items()
            if set(keys) <= set(grouping)
        )
        return self.rows.filter(col("breakdown") == name)


FunnelInput = DataFrame | PrecomputedTotals


def _aggregate_funnel(
    applications: FunnelInput, *keys: str, count_roles: bool = False
) -> DataFrame:
    """Aggregate funnel metrics by ``keys``, optionally counting the distinct job titles applied to."""
    grouping = (*keys, "job_title") if count_roles else keys
    is_precomputed = isinstance(applications, PrecomputedTotals)
    totals = (
        applications.by(grouping)
        if is_precomputed
        else applications.groupBy(*grouping).agg(*_additive_aggs())
    )
    role_aggs = (
        [count("job_title").alias("distinct_roles_hired")] if count_roles else []
    )
    return totals.groupBy(*keys).agg(*_funnel_metrics(F.sum), *role_aggs)


def _aggregate_funnel_without_exits(applications: FunnelInput, *keys: str) -> DataFrame:
    return _aggregate_funnel(applications, *keys).drop(
        "total_rejected", "total_withdrawn"
    )


def overall(applications: FunnelInput) -> DataFrame:
    """Return overall funnel metrics as a single row."""
    return _aggregate_funnel(applications)


def by_department(applications: FunnelInput) -> DataFrame:
    """Return the funnel per department, lowest conversion first. ``distinct_roles_hired`` counts titles applied to."""
    return _aggregate_funnel(applications, "department", count_roles=True).orderBy(
        "conversion_rate_pct"
    )


def by_level(applications: FunnelInput) -> DataFrame:
    """Return the funnel per job level, with unrecognised levels first and the rest from junior to senior."""
    level_metrics = _aggregate_funnel_without_exits(applications, "job_level").filter(
        col("job_level").isNotNull()
    )
    return level_metrics.orderBy(position_in("job_level", JOB_LEVELS), "job_level")


def by_source(applications: FunnelInput) -> DataFrame:
    """Return the funnel per source with its share of all applications and hires, highest conversion first."""
    source_metrics = _aggregate_funnel_without_exits(
        applications, "source_name", "source_category"
    )

    def pct_of_total(measure: str) -> Column:
        # Cleaned sources are a small fixed set, so this unpartitioned window only processes a few rows.
        return percent(col(measure), F.sum(measure).over(Window.partitionBy()))

    return source_metrics.select(
        "source_name",
        "source_category",
        "total_applications",
        pct_of_total("total_applications").alias("pct_of_applications"),
        "total_hires",
        pct_of_total("total_hires").alias("pct_of_hires"),
        "conversion_rate_pct",
        "avg_days_to_hire",
        "avg_quality_of_hire",
    ).orderBy(desc("conversion_rate_pct"))


def by_department_and_source(
    applications: FunnelInput,
    sources: Sequence[str] = MAIN_SOURCES,
    min_applications: int = 5,
) -> DataFrame:
    """Return the funnel per department for the given sources, keeping groups with at least ``min_applications``."""
    is_eligible = col("source_name").isin(*sources) & (
        col("total_applications") >= min_applications
    )
    metrics = _aggregate_funnel_without_exits(
        applications, "department", "source_name"
    ).filter(is_eligible)
    return metrics.orderBy("department", desc("conversion_rate_pct"))


def conversion_by_source(facts: DataFrame) -> DataFrame:
    """Return applications, hires and conversion rate per source, highest volume first."""
    source_metrics = facts.groupBy("source_name", "source_category").agg(
        *_volume_aggs(), _conversion_rate()
    )
    return source_metrics.orderBy(desc("total_applications"))


def kpis_with_outliers(facts: DataFrame) -> DataFrame:
    """Return outcome totals and averages for hires, keeping outliers so that bad dates are visible after a build."""
    return facts.agg(
        count_if("hired").alias("total_hired"),
        *_exit_aggs(),
        truncated_mean(_value_if_hired("days_to_hire")).alias("avg_days_to_hire"),
        truncated_mean(_value_if_hired("days_to_offer")).alias("avg_days_to_offer"),
        avg(_value_if_hired("avg_performance_rating")).alias("avg_quality_of_hire"),
    )


def daily_volume(applications: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count applications per calendar day, including days with none."""
    daily_counts = applications.groupBy(
        col("application_date").alias("calendar_date")
    ).count()
    joined = calendar.join(daily_counts, "calendar_date", "left")
    return joined.select(*calendar.columns, zeroifnull("count").alias("applications"))


def candidate_reach(applications: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count applications and approximate distinct candidates per source and month, with ``ALL`` rows for totals.

    A single scan builds one HyperLogLog sketch per source and month, and the totals merge those sketches.
    The default precision gives a standard error of 0.8%.
    """
    with_month = applications.select(
        "source",
        "candidate_id",
        trunc("application_date", "month").alias("month_start"),
    )
    sketches = (
        with_month.filter(col("candidate_id").isNotNull())
        .groupBy("source", "month_start")
        .agg(
            count("month_start").alias("rows"),
            hll_sketch_agg("candidate_id", precision_bits).alias("sketch"),
        )
        .filter(col("rows") > 0)
        .withColumn("month", month_label("month_start"))
    )
    reach = sketches.cube("source", "month").agg(
        F.sum("rows").alias("applications"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_candidates"),
    )
    return reach.fillna("ALL", ["source", "month"])
