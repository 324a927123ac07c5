"""Silver transformations for the HRIS exports: employees, performance reviews and salary changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, ifnull, lit, trim, when

from hirelake.functions.dates import iso_date
from hirelake.functions.numbers import money, whole_number
from hirelake.functions.text import NULL_TOKENS, folded, matches_code
from hirelake.settings import DEFAULTS, Settings
from hirelake.sources.lookups import Lookups
from hirelake.vocabulary import REMOTE_CITIES, UNKNOWN_EXIT_REASON, UNKNOWN_LOCATION

ANNUAL_SALARY_TYPE = "decimal(15,2)"


def parse_employees(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse employment dates, normalize emails, fill missing termination reasons and flag pre-ATS employees."""
    reason = coalesce(
        "termination_reason",
        when(matches_code("status", "terminated"), UNKNOWN_EXIT_REASON),
    )
    employees = raw_df.withColumns(
        {
            name: iso_date(name)
            for name in ("hire_date", "start_date", "termination_date")
        }
        | {"email": folded("email"), "termination_reason": reason}
    )
    is_pre_ats = (col("start_date") < settings.ats_go_live) & col(
        "ats_candidate_id"
    ).isNull()
    return employees.withColumn("pre_ats", is_pre_ats.eqNullSafe(True))


def annualize_salaries(employees: DataFrame, annual_floor: int) -> DataFrame:
    """Annualize monthly salaries, including full-time ones that are marked annual but fall below ``annual_floor``."""
    amount = col("salary_amount")
    is_likely_monthly = (
        matches_code("salary_type", "annual")
        & matches_code("employment_type", "full_time")
        & (amount < annual_floor)
    )
    conversion_flag = (
        when(matches_code("salary_type", "monthly"), "MONTHLY_CONVERTED")
        .when(is_likely_monthly, "PROBABLE_MONTHLY_CONVERTED")
        .otherwise("")
    )
    annual_amount = when(col("salary_dq_flag") == "", amount).otherwise(amount * 12)
    return (
        employees.withColumn("salary_amount", money(amount))
        .withColumn("salary_dq_flag", conversion_flag)
        .withColumns(
            {
                "salary_amount": annual_amount.cast(ANNUAL_SALARY_TYPE),
                "salary_type": lit("annual"),
            }
        )
    )


def conform_departments(employees: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``department_canonical``, the recruiting name of the HRIS department. Unmapped names are only trimmed."""
    return lookups.from_hris_name("canonical_name").translate(
        employees, "department", into="department_canonical"
    )


def normalize_department_names(employees: DataFrame, lookups: Lookups) -> DataFrame:
    """Normalize ``department`` to the crosswalk's HRIS name so that case and whitespace do not split a group."""
    return lookups.from_hris_name("hris_name").translate(employees, "department")


def clean_locations(employees: DataFrame, lookups: Lookups) -> DataFrame:
    """Replace "remote" city values with an ``is_remote`` flag and infer missing countries for on-site employees."""
    is_remote = folded("location_city").isin(*REMOTE_CITIES).eqNullSafe(True)
    country = trim("location_country")
    keep_country = is_remote | ~country.isin(*NULL_TOKENS)
    enriched_df = lookups.city_countries.attach(employees, "location_city", "_inferred")
    inferred_country = ifnull("_inferred", lit(UNKNOWN_LOCATION))
    return enriched_df.withColumns(
        {
            "is_remote": is_remote,
            "location_city": when(~is_remote, trim("location_city")),
            "location_country": when(keep_country, country).otherwise(inferred_country),
        }
    ).drop("_inferred")


def clean_employees(
    raw_df: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply all employee cleaning rules: dates, termination reasons, salaries, departments and locations."""
    employees = annualize_salaries(
        parse_employees(raw_df, settings), settings.annual_salary_floor
    )
    return clean_locations(conform_departments(employees, lookups), lookups)


def clean_performance(raw_df: DataFrame) -> DataFrame:
    """Parse review ratings and dates. Out-of-range ratings are kept."""
    return raw_df.withColumns(
        {"rating": whole_number("rating"), "submitted_date": iso_date("submitted_date")}
    )


def clean_compensation(raw_df: DataFrame) -> DataFrame:
    """Parse salary change amounts and dates. Amounts that appear to be monthly are not annualized."""
    return raw_df.withColumns(
        {
            "change_date": iso_date("change_date"),
            "old_salary": money("old_salary"),
            "new_salary": money("new_salary"),
        }
    )
