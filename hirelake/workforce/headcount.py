"""Point-in-time headcount and payroll, derived from employment dates regardless of current status."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from hirelake.functions.dates import quarter_end, quarter_label
from hirelake.functions.measures import percent
from hirelake.functions.text import matches_code
from hirelake.operators.intervals import daily_headcounts, is_employed_on
from hirelake.operators.relational import grand_total
from hirelake.settings import DEFAULTS, Settings
from hirelake.sources.lookups import Lookups


def compute_daily_headcount(
    employees: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily headcount, joiners and leavers per canonical department since ATS go-live."""
    departments = lookups.departments.select(col("canonical_name").alias("department"))
    mapped_employees = employees.withColumn("department", col("department_canonical"))
    return daily_headcounts(
        mapped_employees, departments, settings.ats_go_live, settings.as_of
    )


def compute_quarter_end_headcount(
    employees: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return quarter-end headcount per finance department through year end, null for dates after ``as_of``."""
    calendar_date = col("calendar_date")
    departments = lookups.departments.select(
        col("finance_name").alias("finance_department")
    ).distinct()
    mapped_employees = lookups.from_hris_name("finance_name").attach(
        employees, "department", "finance_department"
    )
    daily_counts = daily_headcounts(
        mapped_employees,
        departments,
        settings.first_plan_quarter,
        date(settings.as_of.year, 12, 31),
    )
    return daily_counts.filter(calendar_date == quarter_end(calendar_date)).select(
        "finance_department",
        quarter_label(calendar_date).alias("quarter"),
        calendar_date.alias("quarter_end"),
        when(calendar_date <= settings.as_of, col("headcount")).alias("headcount"),
    )


def compute_headcount_by_location(employees: DataFrame) -> DataFrame:
    """Return active headcount and workforce share by country, lowercased city and remote status."""
    location_counts = (
        employees.filter(matches_code("status", "active"))
        .groupBy(
            "location_country",
            lower("location_city").alias("location_city"),
            "is_remote",
        )
        .agg(count("*").alias("headcount"))
    )
    return location_counts.withColumn(
        "pct_of_workforce",
        percent(col("headcount"), grand_total(location_counts, "headcount")),
    )


def compute_annual_payroll(
    employees: DataFrame, salary_changes: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return annual payroll per department and currency, using the salary effective on each snapshot date.

    The effective salary comes from the latest change on or before the date, falling back to the first later change's
    ``old_salary`` and then to the current salary. Changes are aggregated to one row per employee before the join,
    which avoids sorting long histories.
    """
    salary_changes = salary_changes.dropna(
        subset=["change_date", "old_salary", "new_salary"]
    )
    change_struct = struct("change_date", "change_id", "old_salary", "new_salary")
    as_of_salaries = [
        F.max(when(col("change_date") <= as_of, change_struct))["new_salary"]
        for as_of in snapshot_dates
    ]
    salary_histories = salary_changes.groupBy("employee_id").agg(
        array(*as_of_salaries).alias("salaries"),
        F.min(change_struct)["old_salary"].alias("first_salary"),
    )
    snapshots = employees.join(salary_histories, "employee_id", "left").select(
        "*",
        posexplode(lit(list(snapshot_dates)).cast("array<date>")).alias(
            "position", "quarter_end"
        ),
    )
    salary = coalesce(col("salaries")[col("position")], "first_salary", "salary_amount")
    return (
        snapshots.filter(is_employed_on(col("quarter_end")))
        .groupBy("quarter_end", "department_canonical", "salary_currency")
        .agg(
            count("*").alias("headcount"),
            count_if(salary.isNull()).alias("without_salary"),
            zeroifnull(F.sum(salary)).cast("decimal(25,2)").alias("annual_payroll"),
        )
    )
