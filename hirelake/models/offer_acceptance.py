"""Offer acceptance model, using only features available when the offer is made."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    ifnull,
    substring_index,
    try_divide,
    when,
)

from hirelake.functions.text import composite_key, folded
from hirelake.models.logistic import predict_probability
from hirelake.operators.skew import lookup_join
from hirelake.operators.translation import ValueMapping
from hirelake.sources.scratch import materialize

_FEATURES = (
    "pay_position",
    "wait",
    "equity",
    "currency",
    "source",
    "department",
    "level",
    "country",
)


def _clip_and_round(value: Column, low: float, high: float) -> Column:
    """Clip to the bounds and round to one decimal place to limit the number of distinct feature combinations."""
    return when(value < low, low).when(value > high, high).otherwise(F.round(value, 1))


def _join_salary_bands(jobs: DataFrame, salary_bands: DataFrame) -> DataFrame:
    """Add the salary ``band`` for each job's country and level, falling back to the level's mean band."""
    bounds = array(avg("band_min"), avg("band_max"))
    by_market = ValueMapping(
        salary_bands.groupBy(composite_key(folded("country"), folded("job_level"))).agg(
            bounds
        )
    )
    by_level = ValueMapping(salary_bands.groupBy(folded("job_level")).agg(bounds))
    roles = jobs.select(
        "job_id",
        folded("department").alias("department"),
        folded("job_level").alias("level"),
        folded(substring_index("location", ",", -1)).alias("country"),
    )
    roles = by_market.attach(
        roles.withColumn("market", composite_key("country", "level")),
        "market",
        "market_band",
    )
    return by_level.attach(roles, "level", "level_band").withColumn(
        "band", ifnull("market_band", "level_band")
    )


def build_offer_features(
    offers: DataFrame, applications: DataFrame, jobs: DataFrame, salary_bands: DataFrame
) -> DataFrame:
    """Return one row per offer with its date, features and ``accepted`` label (null unless the candidate decided)."""
    applications = applications.select(
        "application_id", "job_id", "source", "application_date"
    )
    joined = lookup_join(offers, applications, "application_id")
    joined = lookup_join(
        joined, _join_salary_bands(jobs, salary_bands), "job_id", keys_like=applications
    )

    status = col("offer_status")
    band_min = col("band")[0]
    band_max = col("band")[1]
    pay_position = try_divide(
        col("offer_amount").cast("double") - (band_min + band_max) / 2,
        band_max - band_min,
    )
    wait_months = datediff("offer_date", "application_date") / 30
    return joined.select(
        "offer_id",
        "offer_date",
        when(
            status.isin("accepted", "declined", "expired"), status == "accepted"
        ).alias("accepted"),
        # Amounts far outside the band and implausible wait times are data entry errors, so set them to null.
        when(
            F.abs(pay_position) <= 1.5, _clip_and_round(pay_position * 4, -3.0, 3.0)
        ).alias("pay_position"),
        when(
            wait_months.between(0, 6), _clip_and_round(wait_months - 1, -1.0, 1.5)
        ).alias("wait"),
        col("equity_offered").alias("equity"),
        folded("offer_currency").alias("currency"),
        "source",
        "department",
        "level",
        "country",
    )


def predict_acceptance(features: DataFrame, cutoff: date) -> DataFrame:
    """Train on the decided offers dated before ``cutoff`` and score every offer dated on or after it."""
    features = materialize(features, "offer-features")
    offer_date = col("offer_date")
    train_df = features.filter((offer_date < cutoff) & col("accepted").isNotNull())
    new_offers = features.filter(offer_date >= cutoff)
    scored = predict_probability(
        train_df,
        new_offers,
        "accepted",
        _FEATURES,
        "accept_probability",
        prior_strength=20,
    )
    return scored.select("offer_id", "accepted", "accept_probability")
