"""Pay history, manager team profiles and post-review attrition."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    median,
    struct,
    to_json,
    when,
)

from hirelake.analytics.attrition import is_terminated
from hirelake.functions.measures import percent
from hirelake.functions.text import folded, matches_code
from hirelake.gold.facts import mean_ratings
from hirelake.operators.ordering import with_neighbours
from hirelake.operators.relational import deduplicate_by_key
from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import materialize
from hirelake.vocabulary import (
    INVOLUNTARY_REASONS,
    UNKNOWN_EXIT_REASON,
    VOLUNTARY_REASONS,
)


def build_pay_history(salary_changes: DataFrame) -> DataFrame:
    """Return each complete salary change with its validity period, raise percentage and cumulative growth.

    ``valid_to`` is the date of the next change, so a change superseded on the same day has an empty period.
    ``chain_break`` flags a change whose ``old_salary`` differs from the previous change's ``new_salary``.
    """
    order_cols = ["change_date", "change_id", "old_salary", "new_salary"]
    valid_changes = salary_changes.dropna(subset=["employee_id", *order_cols])

    def growth_pct(base_salary: Column) -> Column:
        return when(
            base_salary > 0, percent(col("new_salary") - base_salary, base_salary)
        )

    return with_neighbours(
        deduplicate_by_key(valid_changes, "change_id"),
        "employee_id",
        order_cols,
        keys_like=salary_changes,
    ).select(
        "change_id",
        "employee_id",
        col("number").cast("int").alias("change_number"),
        col("change_date").alias("valid_from"),
        col("next.change_date").alias("valid_to"),
        "change_reason",
        "old_salary",
        "new_salary",
        growth_pct(col("old_salary")).alias("raise_pct"),
        growth_pct(col("first.old_salary")).alias("total_growth_pct"),
        (col("old_salary") != col("previous.new_salary"))
        .eqNullSafe(True)
        .alias("chain_break"),
    )


def build_team_profiles(employees: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each manager's active direct report count and mean team rating, with department benchmarks."""
    rating = col("avg_performance_rating")
    teams = (
        employees.filter(
            matches_code("status", "active") & (col("manager_id") != col("employee_id"))
        )
        .join(mean_ratings(reviews), "employee_id", "left")
        .groupBy("manager_id")
        .agg(
            count("*").alias("team_size"),
            count(rating).alias("rated_reports"),
            avg(rating).alias("team_rating"),
        )
    )
    managers = employees.select(
        col("employee_id").alias("manager_id"), "department_canonical"
    )
    # Serialize to JSON for a null-safe join key, so that managers without a department still match.
    department_key = to_json(struct("department_canonical"))
    teams = materialize(
        managers.join(teams, "manager_id").withColumn("department", department_key),
        "teams",
    )
    department_stats = teams.groupBy("department").agg(
        median("team_size").alias("department_median_span"),
        avg("team_rating").alias("department_team_rating"),
    )
    return lookup_join(teams, department_stats, "department").drop("department")


def count_exits_after_review(
    reviews: DataFrame, employees: DataFrame, as_of: date, window_days: int = 90
) -> DataFrame:
    """Count reviews followed by an exit within ``window_days``, by department, rating and exit type.

    A review is included only if its full window has elapsed and the employee was still employed at submission.
    """
    submitted_date = col("submitted_date")
    termination_date = col("termination_date")
    eligible_reviews = reviews.filter(
        col("rating").between(1, 5)
        & (submitted_date <= as_of - timedelta(days=window_days))
    )
    employee_lookup = employees.select(
        "employee_id",
        "department_canonical",
        "status",
        "termination_date",
        "termination_reason",
    )
    enriched_reviews = lookup_join(
        deduplicate_by_key(eligible_reviews, "review_id"),
        employee_lookup,
        "employee_id",
        "inner",
        keys_like=reviews,
    )
    is_exit = is_terminated() & (
        datediff(termination_date, submitted_date) <= window_days
    )
    reasons_by_type = {
        "voluntary": VOLUNTARY_REASONS,
        "involuntary": INVOLUNTARY_REASONS,
        "unknown_reason": [UNKNOWN_EXIT_REASON],
    }
    return (
        enriched_reviews.filter(
            (termination_date > submitted_date)
            | (termination_date.isNull() & ~is_terminated())
        )
        .groupBy("department_canonical", "rating")
        .agg(
            count("*").alias("reviews"),
            count_if(is_exit).alias("exits"),
            *(
                count_if(
                    is_exit
                    & folded("termination_reason").isin(*reasons_by_type[exit_type])
                ).alias(exit_type)
                for exit_type in reasons_by_type
            ),
        )
        .withColumn("exit_pct", percent(col("exits"), col("reviews")))
    )
