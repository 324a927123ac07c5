"""Point-in-time counts over employment intervals, computed from start and end events to avoid a range join."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    stack,
    when,
)


def is_employed_on(day: Column | date) -> Column:
    """Check whether ``day`` is in [``start_date``, ``termination_date``). A null start date never evaluates to true."""
    end = col("termination_date")
    return (col("start_date") <= day) & (end.isNull() | (end > day))


def employment_changes(employees: DataFrame, group_col: str) -> DataFrame:
    """Emit a ``change`` of +1 on the ``day`` each employee joins the group and -1 on the day they leave it.

    Records that end on or before their start date are empty intervals and produce no rows.
    """
    start = col("start_date")
    end = col("termination_date")
    changes = employees.filter(is_employed_on(start)).select(
        group_col, stack(lit(2), start, lit(1), end, lit(-1)).alias("day", "change")
    )
    return changes.filter(col("day").isNotNull())


def daily_headcounts(
    employees: DataFrame, groups: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return ``headcount``, ``joiners`` and ``leavers`` per group and ``calendar_date`` in the inclusive date range.

    ``groups`` holds the distinct values of one ``employees`` column; employees in other groups are excluded. Each
    employee contributes one start and at most one end event, so the cost does not depend on the number of days.
    """
    (group_col,) = groups.columns
    day, change = col("day"), col("change")
    # Roll earlier events into the first day to get the opening headcount.
    daily_changes = (
        employment_changes(employees, group_col)
        .filter(day <= last_day)
        .groupBy(group_col, greatest(day, lit(first_day)).alias("calendar_date"))
        .agg(
            F.sum(change).alias("net"),
            count_if((day >= first_day) & (change > 0)).alias("joiners"),
            count_if((day >= first_day) & (change < 0)).alias("leavers"),
        )
    )
    dates = when(lit(first_day <= last_day), sequence(lit(first_day), lit(last_day)))
    date_spine = groups.withColumn("calendar_date", explode(dates))
    running_window = Window.partitionBy(group_col).orderBy("calendar_date")
    return (
        date_spine.join(daily_changes, [group_col, "calendar_date"], "left")
        .fillna(0, ["net", "joiners", "leavers"])
        .select(
            group_col,
            "calendar_date",
            F.sum("net").over(running_window).alias("headcount"),
            "joiners",
            "leavers",
        )
    )
