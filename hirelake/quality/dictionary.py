"""Data dictionary: column-level validation rules for the exports, and functions that report violations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from hirelake import vocabulary
from hirelake.functions.dates import iso_date, mixed_date
from hirelake.functions.measures import ratio
from hirelake.functions.numbers import (
    money,
    spreadsheet_count,
    typed_amount,
    whole_number,
)
from hirelake.functions.text import folded
from hirelake.operators.relational import union_all, union_labelled
from hirelake.operators.translation import ValueMapping
from hirelake.schemas import EXPORTS

# A rule takes a non-null value and returns a violation code, or null if the value is valid.
Rule = Callable[[Column], Column]


def _parseable_rule(parse: Callable[[Column], Column]) -> Rule:
    return lambda cell: when(parse(cell).isNull(), "UNREADABLE")


def _allowed_values_rule(allowed_values: Sequence[str]) -> Rule:
    return lambda cell: when(~folded(cell).isin(*allowed_values), "NOT_ALLOWED")


_ISO_DATE = _parseable_rule(iso_date)
_MIXED_DATE = _parseable_rule(mixed_date)
_MONEY = _parseable_rule(money)
_TRUE_OR_FALSE = _allowed_values_rule(("true", "false"))
_CURRENCY = _allowed_values_rule(vocabulary.CURRENCIES)


def _validate_rating(cell: Column) -> Column:
    return _parseable_rule(whole_number)(cell).when(
        ~whole_number(cell).between(1, 5), "NOT_ALLOWED"
    )


def _validate_start_date(cell: Column) -> Column:
    return _ISO_DATE(cell).when(
        iso_date(cell) < iso_date("hire_date"), "START_BEFORE_HIRE"
    )


_ROLE_RULES = {
    "employment_type": _allowed_values_rule(vocabulary.EMPLOYMENT_TYPES),
    "job_level": _allowed_values_rule(vocabulary.JOB_LEVELS),
}

RULES: dict[str, dict[str, Rule]] = {
    "job_requisitions": {
        **dict.fromkeys(
            ("requisition_open_date", "requisition_close_date", "target_fill_date"),
            _ISO_DATE,
        ),
        **_ROLE_RULES,
        "headcount_approved": _parseable_rule(whole_number),
        "status": _allowed_values_rule(vocabulary.JOB_STATUSES),
    },
    "candidates": {"created_date": _ISO_DATE},
    "applications": {
        **dict.fromkeys(("application_date", "current_stage_date"), _MIXED_DATE),
        **dict.fromkeys(("hired", "rejected", "withdrawn"), _TRUE_OR_FALSE),
    },
    "stage_events": {
        "event_date": _MIXED_DATE,
        "event_type": _allowed_values_rule(vocabulary.EVENT_TYPES),
    },
    "offers": {
        **dict.fromkeys(("offer_date", "accepted_date"), _MIXED_DATE),
        "offer_amount": _parseable_rule(typed_amount),
        "offer_currency": _CURRENCY,
        "equity_offered": _TRUE_OR_FALSE,
        "offer_status": _allowed_values_rule(vocabulary.OFFER_STATUSES),
        "decline_reason": _allowed_values_rule(vocabulary.DECLINE_REASONS),
    },
    "employees": {
        **dict.fromkeys(("hire_date", "termination_date"), _ISO_DATE),
        **_ROLE_RULES,
        "start_date": _validate_start_date,
        "salary_amount": _MONEY,
        "salary_currency": _CURRENCY,
        "salary_type": _allowed_values_rule(vocabulary.SALARY_TYPES),
        "gender": _allowed_values_rule(vocabulary.GENDERS),
        "status": _allowed_values_rule(vocabulary.EMPLOYEE_STATUSES),
        "termination_reason": _allowed_values_rule(vocabulary.EXIT_REASONS),
    },
    "performance_reviews": {"rating": _validate_rating, "submitted_date": _ISO_DATE},
    "compensation_changes": {
        **dict.fromkeys(("old_salary", "new_salary"), _MONEY),
        "change_date": _ISO_DATE,
        "change_reason": _allowed_values_rule(vocabulary.PAY_CHANGE_REASONS),
    },
    "headcount_plan": dict.fromkeys(
        ("headcount_approved", "headcount_actual"), _parseable_rule(spreadsheet_count)
    ),
}

# The crosswalk column that each export's department is validated against.
DEPARTMENT_NAME_COLUMNS = {
    "job_requisitions": "canonical_name",
    "employees": "hris_name",
    "headcount_plan": "finance_name",
}

# Exports that may contain duplicate records.
_TABLES_WITH_DUPLICATES = (
    "stage_events",
    "performance_reviews",
    "compensation_changes",
)


def _deduplicate_if_needed(table: str, df: DataFrame) -> DataFrame:
    return df.distinct() if table in _TABLES_WITH_DUPLICATES else df


def _find_table_violations(
    table: str, raw_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    checks = {column: rule(col(column)) for column, rule in RULES[table].items()}
    if table in DEPARTMENT_NAME_COLUMNS:
        known_departments = ValueMapping(
            departments_df.select(folded(DEPARTMENT_NAME_COLUMNS[table]), lit(1))
        )
        raw_df = known_departments.attach(raw_df, "department", "_known")
        checks["department"] = when(col("_known").isNull(), "NOT_ALLOWED")
    # Filter first so that only the few invalid records are exploded into one row per cell.
    violation_columns = {
        f"_{column}": when(col(column).isNotNull(), rule)
        for column, rule in checks.items()
    }
    invalid_df = raw_df.withColumns(violation_columns).filter(
        coalesce(*violation_columns).isNotNull()
    )
    cells = (
        struct(
            lit(column).alias("column_name"),
            col(f"_{column}").alias("rule"),
            col(column).alias("value"),
        )
        for column in checks
    )
    cells = invalid_df.select(
        col(EXPORTS[table][0]).alias("record_id"), inline(array(*cells))
    )
    return cells.dropna(subset="rule").distinct()


def find_violations(
    read_raw: Callable[[str], DataFrame], departments_df: DataFrame
) -> DataFrame:
    """Return every cell that violates a rule, scanning each export once. ``read_raw`` returns an export by name."""
    return union_labelled(
        {
            table: _find_table_violations(table, read_raw(table), departments_df)
            for table in EXPORTS
        },
        "table_name",
    )


def fault_shares(
    read_raw: Callable[[str], DataFrame], violations_df: DataFrame
) -> DataFrame:
    """Return each export's distinct record count, and the count and fraction of records with a violation."""
    record_counts = {
        table: _deduplicate_if_needed(table, read_raw(table).select(columns[0])).agg(
            count("*").alias("records")
        )
        for table, columns in EXPORTS.items()
    }
    invalid_counts_df = violations_df.groupBy("table_name").agg(
        count_distinct("record_id").alias("faulty_records")
    )
    counts = union_all(
        [union_labelled(record_counts, "table_name"), invalid_counts_df]
    ).groupBy("table_name")
    counts = counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("records", "faulty_records"))
    )
    return counts.withColumn(
        "faulty_share", ratio(col("faulty_records"), col("records"))
    )
