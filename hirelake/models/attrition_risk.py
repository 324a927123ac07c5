"""Predict each employee's near-term attrition risk from historical cohorts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    datediff,
    lit,
    log1p,
    posexplode,
    when,
)

from hirelake.analytics.attrition import is_terminated
from hirelake.functions.dates import shift_months
from hirelake.functions.text import folded
from hirelake.models.logistic import predict_probability
from hirelake.operators.intervals import is_employed_on

_FEATURES = (
    "department",
    "level",
    "employment_type",
    "country",
    "is_remote",
    "tenure",
    "rating",
)


def build_cohorts(
    employees: DataFrame,
    reviews: DataFrame,
    cohort_dates: Sequence[date],
    horizon_months: int,
) -> DataFrame:
    """Build one row per cohort date and active employee, with features as of that date and a ``has_left`` label."""
    valid_rating = when(col("rating").between(1, 5), col("rating"))
    day = col("day")
    avg_ratings = reviews.groupBy("employee_id").agg(
        array(
            *(
                avg(when(col("submitted_date") < cutoff, valid_rating))
                for cutoff in cohort_dates
            )
        ).alias("ratings")
    )
    snapshots = employees.join(avg_ratings, "employee_id", "left").select(
        "*", posexplode(lit(list(cohort_dates))).alias("position", "day")
    )
    has_left = is_terminated() & (
        col("termination_date") < add_months(day, horizon_months)
    )
    return snapshots.filter(is_employed_on(day)).select(
        "employee_id",
        has_left.eqNullSafe(True).alias("has_left"),
        folded("department_canonical").alias("department"),
        folded("job_level").alias("level"),
        folded("employment_type").alias("employment_type"),
        folded("location_country").alias("country"),
        "is_remote",
        F.round(log1p(datediff(day, "start_date") / 90), 1).alias("tenure"),
        F.round(col("ratings")[col("position")] - 3, 1).alias("rating"),
    )


def predict_attrition(
    employees: DataFrame,
    reviews: DataFrame,
    as_of: date,
    horizon_months: int = 6,
    training_cohorts: int = 2,
) -> DataFrame:
    """Predict the probability that each employee active on ``as_of`` leaves within the horizon.

    Training cohorts are offset from ``as_of`` by whole horizons, so all their outcomes are observed by that date.
    """
    training_dates = [
        shift_months(as_of, -horizon_months * lag)
        for lag in range(1, training_cohorts + 1)
    ]
    training, scoring = (
        build_cohorts(employees, reviews, dates, horizon_months)
        for dates in (training_dates, [as_of])
    )
    scored = predict_probability(
        training, scoring, "has_left", _FEATURES, "exit_probability", prior_strength=8
    )
    return scored.select("employee_id", "has_left", "exit_probability")
