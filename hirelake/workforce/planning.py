"""Align the finance plan with the other systems by allocating it to canonical departments and filling missing rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    substring,
    trim,
    trunc,
    when,
)

from hirelake.functions.measures import integer_divide, to_wide_decimal
from hirelake.functions.text import folded
from hirelake.operators.intervals import employment_changes
from hirelake.operators.relational import union_all


def _compute_quarterly_headcount(
    employees: DataFrame, required_quarters: DataFrame
) -> DataFrame:
    """Return quarter-end headcount (``staff``) per department for quarters with changes or in ``required_quarters``."""
    group_cols = ["department", "quarter_start_date"]
    headcount_deltas = employment_changes(employees, "department_canonical").select(
        col("department_canonical").alias("department"),
        trunc("day", "quarter").alias("quarter_start_date"),
        "change",
    )
    grouped_deltas = union_all(
        [
            headcount_deltas,
            required_quarters.select(*group_cols, lit(0).alias("change")),
        ]
    ).groupBy(*group_cols)
    cumulative_window = Window.partitionBy("department").orderBy("quarter_start_date")
    return grouped_deltas.agg(
        F.sum(F.sum("change")).over(cumulative_window).alias("staff")
    )


def allocate_plan(
    plan_facts: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Allocate each plan row's approved headcount to its canonical departments in proportion to actual headcount.

    Departments are weighted equally when none has employees. The largest remainder method ensures that allocations
    are integers that sum to the approved total.
    """
    department_mapping = departments.select(
        folded("finance_name").alias("_finance"),
        col("canonical_name").alias("department"),
    )
    dated_plans = plan_facts.filter(col("quarter_start_date").isNotNull())
    shares = dated_plans.withColumn("_finance", folded("finance_department")).join(
        department_mapping, "_finance"
    )
    shares = shares.join(
        _compute_quarterly_headcount(employees, shares),
        ["department", "quarter_start_date"],
    )

    plan_window = Window.partitionBy("plan_id")
    approved_total = col("headcount_total_approved")
    shares = shares.withColumn(
        "weight", when(F.sum("staff").over(plan_window) > 0, col("staff")).otherwise(1)
    )
    numerator = to_wide_decimal(approved_total) * col("weight")
    total_weight = F.sum("weight").over(plan_window)
    remainder = pmod(numerator, total_weight)
    shares = shares.withColumns(
        {
            "remainder": remainder,
            "floor": integer_divide(numerator - remainder, total_weight),
        }
    )
    unallocated = approved_total - F.sum("floor").over(plan_window)
    should_round_up = (
        row_number().over(plan_window.orderBy(desc("remainder"), "department"))
        <= unallocated
    )
    allocated = (col("floor") + should_round_up.cast("int")).cast("int")
    return shares.select(
        "plan_id",
        "department",
        "quarter",
        "staff",
        allocated.alias("allocated_headcount"),
    )


def fill_missing_plan_rows(plan: DataFrame) -> DataFrame:
    """Add a placeholder row with null approved headcount for each department and quarter missing from the plan."""
    submitted = plan.select(
        "plan_id",
        trim("department").alias("department"),
        trim("quarter").alias("quarter"),
        "headcount_approved",
        "headcount_actual",
        "notes",
        "dq_plan_flag",
        lit(False).alias("is_placeholder"),
    )
    # The number of distinct quarters does not grow with company size, so they fit in a single array.
    quarters = submitted.agg(collect_set("quarter")).scalar()
    grid = (
        submitted.select("department")
        .dropna()
        .distinct()
        .withColumn("quarters", quarters)
    )
    grid = grid.select("department", explode("quarters").alias("quarter"))
    placeholders = grid.join(
        submitted, ["department", "quarter"], "left_anti"
    ).withColumns(
        {
            "notes": concat(substring("quarter", 1, 2), lit(" plan not submitted")),
            "dq_plan_flag": lit("PLAN_NOT_SUBMITTED"),
            "is_placeholder": lit(True),
        }
    )
    return union_all([submitted, placeholders])
