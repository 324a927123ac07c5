"""Offer outcomes, acceptance rates and salary benchmarks. Currencies are never converted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, percentile_approx, when

from hirelake.functions.measures import (
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    to_wide_decimal,
)
from hirelake.operators.relational import grand_total


def summarize_outcomes(
    offers: DataFrame, by: Sequence[str] = ("offer_status",)
) -> DataFrame:
    """Summarise non-null offer amounts by outcome, most common first. Currencies mix unless ``by`` includes them."""
    amount = col("offer_amount")
    offer_stats = (
        offers.groupBy(*by)
        .agg(
            count(amount).alias("total_offers"),
            rounded_mean(amount).alias("avg_offer_amount"),
            F.round(F.min(amount)).cast("long").alias("min_offer"),
            F.round(F.max(amount)).cast("long").alias("max_offer"),
        )
        .filter(col("total_offers") > 0)
    )
    offer_pct = rounded_percent(
        col("total_offers"), grand_total(offer_stats, "total_offers")
    ).alias("pct_of_offers")
    report = offer_stats.select(
        *by, "total_offers", offer_pct, "avg_offer_amount", "min_offer", "max_offer"
    )
    return report.orderBy(desc("total_offers"))


def acceptance_by_department(offers: DataFrame, min_offers: int = 3) -> DataFrame:
    """Return the acceptance rate and mean accepted and declined amounts per department, lowest rate first."""
    status = col("offer_status")
    accepted, declined = (
        when(status == outcome, col("offer_amount"))
        for outcome in ("accepted", "declined")
    )
    # Compute the difference of the two means over a common denominator so that it is rounded only once.
    mean_diff = rounded_ratio(
        F.sum(accepted) * count(declined) - F.sum(declined) * count(accepted),
        to_wide_decimal(count(accepted)) * count(declined),
    )
    return (
        offers.filter(col("department").isNotNull())
        .groupBy("department")
        .agg(
            count("*").alias("total_offers"),
            count_if("is_accepted").alias("offers_accepted"),
            rounded_percent(count_if("is_accepted"), count("*")).alias(
                "acceptance_rate_pct"
            ),
            rounded_mean(accepted).alias("avg_accepted_amount"),
            rounded_mean(declined).alias("avg_declined_amount"),
            mean_diff.alias("accepted_vs_declined_gap"),
            count_if(status == "declined").alias("declines"),
            count_if(status == "expired").alias("expired"),
        )
        .filter(col("total_offers") >= min_offers)
        .orderBy("acceptance_rate_pct")
    )


def salary_benchmarks(
    offers: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Estimate offer percentiles per currency and job level using a mergeable sketch with 0.1% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    offer_stats = offers.groupBy("offer_currency", "job_level").agg(
        count("offer_amount").alias("offers"),
        percentile_approx(
            col("offer_amount").cast("double"), fractions, accuracy=1000
        ).alias("estimates"),
    )
    percentile_cols = {
        f"p{percentile}": col("estimates")[index]
        for index, percentile in enumerate(percentiles)
    }
    return (
        offer_stats.filter(col("offers") > 0)
        .withColumns(percentile_cols)
        .drop("estimates")
    )
