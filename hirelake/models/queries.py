"""Query entry points that run the models against an export directory or a warehouse.

Predictive models are trained on data before the as-of year and scored from the start of that year, so their results
include the actual outcomes for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.models import (
    attrition_risk,
    employee_matching,
    offer_acceptance,
    pay_equity,
)
from hirelake.settings import DEFAULTS, Settings
from hirelake.tables import Tables


def _year_start(settings: Settings) -> date:
    return date(settings.as_of.year, 1, 1)


def offer_acceptance_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the acceptance probability of each offer made since the start of the as-of year."""
    tables = Tables.open(spark, data_dir, settings)
    features = offer_acceptance.build_offer_features(
        tables.silver_offers,
        tables.silver_applications,
        tables.silver_jobs,
        tables.lookups.salary_bands,
    )
    return offer_acceptance.predict_acceptance(features, _year_start(settings))


def attrition_risk_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the six-month attrition probability of everyone employed on the first day of the as-of year."""
    tables = Tables.open(spark, data_dir, settings)
    employees = tables.employees(departments=True, locations=True)
    return attrition_risk.predict_attrition(
        employees, tables.silver_performance, _year_start(settings)
    )


def pay_equity_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare actual pay per department and gender with the pay expected from level, country and department."""
    return pay_equity.compute_pay_ratios(
        Tables.open(spark, data_dir, settings).silver_employees
    )


def learned_employee_linkage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the highest-scoring candidate match for each employee outside the training set."""
    tables = Tables.open(spark, data_dir, settings)
    return employee_matching.match_employees(
        tables.employees(departments=True, salaries=True),
        tables.candidates(),
        tables.applications(),
        tables.silver_offers,
        tables.silver_jobs,
        _year_start(settings),
    )
