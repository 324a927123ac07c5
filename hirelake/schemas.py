"""Declared schemas of every stored table. Reads never infer a schema and writes resolve columns by name."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Columns of the raw exports in file order. All are strings, and the first is the primary key.
EXPORTS = {
    "job_requisitions": """
        job_id job_title department location employment_type requisition_open_date requisition_close_date
        hiring_manager_id recruiter_id headcount_approved status target_fill_date job_level""".split(),
    "candidates": """
        candidate_id first_name last_name email phone location_city location_country current_company current_title
        linkedin_url created_date""".split(),
    "applications": """
        application_id candidate_id job_id source source_subtype application_date current_stage current_stage_date
        hired rejected withdrawn""".split(),
    "stage_events": """
        event_id application_id from_stage to_stage event_date event_type rejection_reason interviewer_id
        notes""".split(),
    "offers": """
        offer_id application_id offer_date offer_amount offer_currency equity_offered offer_status decline_reason
        accepted_date""".split(),
    "employees": """
        employee_id first_name last_name email department sub_department job_title job_level employment_type
        hire_date start_date manager_id location_city location_country salary_amount salary_currency salary_type
        gender nationality status termination_date termination_reason ats_candidate_id
        quota_carrying ramp_target_days ramp_actual_days manager_change_date""".split(),
    "performance_reviews": "review_id employee_id review_period rating reviewer_id submitted_date".split(),
    "compensation_changes": "change_id employee_id change_date old_salary new_salary change_reason".split(),
    "headcount_plan": "plan_id department quarter headcount_approved headcount_actual notes".split(),
}

# Columns that older versions of an export do not have.
OPTIONAL_COLUMNS = {
    "employees": (
        "quota_carrying",
        "ramp_target_days",
        "ramp_actual_days",
        "manager_change_date",
    )
}

LOOKUPS = {
    "departments": "canonical_name string, hris_name string, finance_name string",
    "name_aliases": "kind string, spelling string, maps_to string",
    "salary_bands": "country string, job_level string, currency string, band_min bigint, band_max bigint",
}

SILVER = {
    "silver_jobs": """
        job_id string, job_title string, department string, location string, employment_type string,
        requisition_open_date date, requisition_close_date date, target_fill_date date, hiring_manager_id string,
        recruiter_id string, headcount_approved int, status string, job_level string, dq_unclosed_flag string""",
    "silver_candidates": """
        candidate_id string, first_name string, last_name string, email string, phone string, location_city string,
        location_country string, current_company string, current_title string, linkedin_url string,
        created_date date, dq_duplicate_flag string""",
    "silver_applications": """
        application_id string, candidate_id string, job_id string, source string, source_subtype string,
        application_date date, current_stage_date date, current_stage string, hired boolean, rejected boolean,
        withdrawn boolean""",
    "silver_stage_events": """
        event_id string, application_id string, from_stage string, to_stage string, event_date date,
        event_type string, rejection_reason string, interviewer_id string, notes string,
        dq_date_sequence_flag string, dq_stage_skip_flag string""",
    "silver_offers": """
        offer_id string, application_id string, offer_date date, offer_amount decimal(12,2), offer_currency string,
        equity_offered boolean, offer_status string, decline_reason string, accepted_date date,
        dq_amount_flag string""",
    "silver_employees": """
        employee_id string, first_name string, last_name string, email string, department string,
        department_canonical string, sub_department string, job_title string, job_level string,
        employment_type string, hire_date date, start_date date, termination_date date, manager_id string,
        location_city string, location_country string, is_remote boolean, salary_amount decimal(15,2),
        salary_dq_flag string, salary_type string, salary_currency string, gender string, nationality string,
        status string, termination_reason string, ats_candidate_id string, pre_ats boolean""",
    "silver_performance": """
        review_id string, employee_id string, review_period string, rating int, reviewer_id string,
        submitted_date date""",
    "silver_compensation": """
        change_id string, employee_id string, change_date date, old_salary decimal(12,2), new_salary decimal(12,2),
        change_reason string""",
    "silver_headcount_plan": """
        plan_id string, department string, department_canonical string, quarter string, headcount_approved int,
        headcount_actual int, headcount_emergency_approved int, headcount_total_approved int, notes string,
        dq_plan_flag string""",
}

# The source export of each silver table.
SILVER_SOURCES = {
    "silver_jobs": "job_requisitions",
    "silver_candidates": "candidates",
    "silver_applications": "applications",
    "silver_stage_events": "stage_events",
    "silver_offers": "offers",
    "silver_employees": "employees",
    "silver_performance": "performance_reviews",
    "silver_compensation": "compensation_changes",
    "silver_headcount_plan": "headcount_plan",
}

DIMENSIONS = {
    "dim_date": """
        date_key int, calendar_date date, year int, month int, month_name string, month_short string, quarter int,
        quarter_label string, week_of_year int, day_of_week int, day_name string, is_weekend boolean""",
    "dim_department": "department_key bigint, canonical_name string, hris_name string, finance_name string",
    "dim_source": "source_key bigint, source_name string, source_category string",
    "dim_job": """
        job_key string, job_title string, department string, department_key bigint, location string,
        job_level string, employment_type string, hiring_manager_id string, recruiter_id string,
        headcount_approved int, status string, requisition_open_date date, requisition_close_date date,
        target_fill_date date, days_open int, dq_unclosed_flag string""",
    "dim_candidate": """
        candidate_key string, first_name string, last_name string, full_name string, location_city string,
        location_country string, current_company string, current_title string, created_date date,
        dq_duplicate_flag string""",
}

FACTS = {
    "fact_applications": """
        application_id string, candidate_key string, job_key string, source_key bigint, department_key bigint,
        application_date_key int, hired_date_key int, application_date date, current_stage string, hired boolean,
        rejected boolean, withdrawn boolean, hired_date date, days_to_hire int, days_to_offer int,
        offer_amount decimal(12,2), offer_currency string, offer_status string, equity_offered boolean,
        source_name string, source_category string, job_title string, job_level string, department string,
        recruiter_id string, hiring_manager_id string, avg_performance_rating double, pre_ats boolean""",
    "fact_stage_events": """
        event_id string, application_id string, from_stage string, to_stage string, event_date date,
        event_type string, rejection_reason string, dq_date_sequence_flag string, dq_stage_skip_flag string,
        job_key string, department string, job_level string, recruiter_id string, department_key bigint,
        event_date_key int, days_in_stage int, application_hired boolean""",
    "fact_offers": """
        offer_id string, application_id string, candidate_key string, job_key string, department string,
        job_level string, recruiter_id string, department_key bigint, offer_date_key int, accepted_date_key int,
        offer_date date, accepted_date date, offer_amount decimal(12,2), offer_currency string, offer_status string,
        equity_offered boolean, decline_reason string, days_to_accept int, is_accepted boolean""",
    "fact_headcount": """
        plan_id string, finance_department string, department_canonical string, quarter string,
        headcount_approved int, headcount_emergency_approved int, headcount_total_approved int,
        headcount_actual int, dq_plan_flag string, headcount_variance int, headcount_variance_pct double,
        quarter_start_date date, quarter_date_key int""",
}

GOLD = DIMENSIONS | FACTS

AUDIT = {
    "run_log": """
        log_id bigint, run_start timestamp, run_end timestamp, status string, rows_silver bigint, rows_gold bigint,
        error_message string, triggered_by string""",
}

# Enables partition pruning: most reports and the forecast read only hires, a small fraction of the application fact.
PARTITIONED_BY = {"fact_applications": "hired"}

# The fact builds join these tables on application_id, so they are bucketed by it and sorted by the listed columns.
BUCKET_KEY = "application_id"
BUCKETED_BY = {
    "silver_applications": (BUCKET_KEY,),
    "silver_stage_events": (BUCKET_KEY, "event_date", "event_id"),
    "silver_offers": (BUCKET_KEY, "offer_id"),
}

# Join keys that may be skewed. Their most frequent values are stored with the table.
KEY_COUNT_COLUMNS = {
    "silver_applications": ("job_id", "candidate_id", "source"),
    "silver_stage_events": (BUCKET_KEY,),
    "silver_offers": (BUCKET_KEY,),
    "silver_employees": ("ats_candidate_id",),
}

LAYERS = {"bronze": EXPORTS, "silver": SILVER, "gold": GOLD, "audit": AUDIT}

_TYPED_SCHEMAS = LOOKUPS | SILVER | GOLD | AUDIT


def get_layer(table: str) -> str:
    """Return the warehouse layer in which a declared table is stored."""
    return next(layer for layer, tables in LAYERS.items() if table in tables)


def string_schema(columns: list[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of a table."""
    return (
        string_schema(EXPORTS[table])
        if table in EXPORTS
        else StructType.fromDDL(_TYPED_SCHEMAS[table])
    )


def require_columns(df: DataFrame, table: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing a declared column, which Spark would otherwise fill with nulls."""
    if missing := sorted(set(schema_of(table).names) - set(df.columns)):
        raise ValueError(f"rows for {table} lack the columns {missing}")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, reorder and cast the columns to match the table's declared schema."""
    require_columns(df, table)
    return df.to(schema_of(table))
