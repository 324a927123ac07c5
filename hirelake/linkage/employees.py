"""Recovery of employee-to-candidate links that are missing from the HR system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    least,
    lit,
    when,
)

from hirelake.functions.text import composite_key, normalize_or_null
from hirelake.gold.facts import mean_ratings
from hirelake.operators.nearest import with_nearest_anchors
from hirelake.operators.relational import first_per_key, union_all
from hirelake.operators.skew import lookup_join


def _name_key() -> Column:
    return composite_key(
        normalize_or_null("first_name"), normalize_or_null("last_name")
    ).alias("name")


def _acceptance_dates(applications: DataFrame, offers: DataFrame) -> DataFrame:
    accepted = offers.filter(col("offer_status") == "accepted").select(
        "offer_id", "application_id", "accepted_date"
    )
    accepted = lookup_join(
        accepted,
        applications.select("application_id", "candidate_id"),
        "application_id",
        "inner",
    )
    return accepted.select("candidate_id", col("accepted_date").alias("day")).distinct()


def link_by_name_and_date(
    employees: DataFrame,
    candidates: DataFrame,
    applications: DataFrame,
    offers: DataFrame,
    max_gap_days: int = 7,
) -> DataFrame:
    """Match each unlinked employee to the same-name candidate whose offer acceptance is nearest the hire date.

    ``link_status`` is ``CONFIRMED`` if the dates are within ``max_gap_days``, ``PROBABLE_MATCH`` if only the name
    matches, and ``NO_MATCH`` otherwise. Ties are broken by lowest candidate ID.
    """
    unlinked = employees.filter(col("ats_candidate_id").isNull())
    unlinked = unlinked.select(
        "employee_id", "pre_ats", _name_key(), col("hire_date").alias("day")
    )
    name_keys = unlinked.select("name").distinct()
    name_matches = lookup_join(
        candidates.select("candidate_id", _name_key()), name_keys, "name", "left_semi"
    )
    name_matches = name_matches.join(
        _acceptance_dates(applications, offers), "candidate_id", "left"
    )
    nearest = least("before", "after")
    links = with_nearest_anchors(
        unlinked, name_matches, "name", "day", "candidate_id"
    ).withColumns(
        {
            "candidate_id": coalesce(nearest["anchor"], "lowest_anchor"),
            "gap_days": nearest["gap_days"],
        }
    )
    status = (
        when(col("gap_days") <= max_gap_days, "CONFIRMED")
        .when(col("candidate_id").isNotNull(), "PROBABLE_MATCH")
        .otherwise("NO_MATCH")
    )
    return links.select(
        "employee_id",
        "candidate_id",
        "gap_days",
        status.alias("link_status"),
        "pre_ats",
    )


def quality_by_source(
    employees: DataFrame, links: DataFrame, applications: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute hire counts and mean rating per source, using both direct links and confirmed recovered links.

    Each employee is attributed once, to the source of their candidate's latest hired application.
    """
    direct = employees.select(
        "employee_id", col("ats_candidate_id").alias("candidate_id")
    ).dropna()
    recovered = links.filter(col("link_status") == "CONFIRMED").select(
        "employee_id", "candidate_id"
    )
    linked = union_all(
        [
            direct.withColumn("is_direct", lit(True)),
            recovered.withColumn("is_direct", lit(False)),
        ]
    )
    hires = applications.filter("hired").select(
        "candidate_id", "application_id", "application_date", "source"
    )
    latest_hires = first_per_key(
        hires, "candidate_id", [desc_nulls_last("application_date"), "application_id"]
    )
    attributed = lookup_join(
        linked, latest_hires, "candidate_id", "inner", keys_like=direct
    )
    is_direct = col("is_direct")
    rating = col("avg_performance_rating")
    return (
        attributed.join(mean_ratings(reviews), "employee_id", "left")
        .groupBy(col("source").alias("source_name"))
        .agg(
            count_if(is_direct).alias("direct_hires"),
            count_if(~is_direct).alias("recovered_hires"),
            count(rating).alias("rated_hires"),
            avg(rating).alias("avg_quality_of_hire"),
            avg(when(is_direct, rating)).alias("avg_quality_direct"),
        )
    )
