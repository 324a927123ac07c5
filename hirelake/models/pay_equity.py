"""Pay equity by gender, controlling for level, country and department."""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat_ws, count, exp, lit, log

from hirelake.functions.text import matches_code
from hirelake.sources.scratch import materialize

PAY_FACTORS = ("job_level", "location_country", "department_canonical")

# One-hot encoding every category makes the normal equations singular. This small ridge penalty selects one of the
# equivalent solutions and changes the fitted values by less than one part in a billion.
_RIDGE_PENALTY = 1e-11


def _with_expected_log_pay(group_means: DataFrame) -> DataFrame:
    """Add ``expected`` log pay by headcount-weighted least squares on group means, equivalent to a per-employee fit."""
    if group_means.isEmpty():
        return group_means.withColumn("expected", col("log_pay"))
    group_means = group_means.withColumn(
        "values",
        array(*(concat_ws("=", lit(factor), factor) for factor in PAY_FACTORS)),
    )
    encoder = CountVectorizer(
        inputCol="values", outputCol="features", vocabSize=2**31 - 1
    )
    encoded = encoder.fit(group_means).transform(group_means)
    regression = LinearRegression(
        labelCol="log_pay",
        weightCol="staff",
        predictionCol="expected",
        regParam=_RIDGE_PENALTY,
        # Only used above 4096 features, where MLlib switches from the normal equations to an iterative solver.
        tol=0,
        maxIter=1000,
    )
    return regression.fit(encoded).transform(encoded)


def compute_pay_ratios(employees: DataFrame) -> DataFrame:
    """Return the geometric mean actual and expected pay of active full-time employees per department and gender.

    Gender is not a model feature, so a ratio other than 1 indicates a pay gap that the other factors do not explain.
    """
    is_eligible = (
        matches_code("status", "active")
        & matches_code("employment_type", "full_time")
        & (col("salary_amount") > 0)
    )
    group_means = (
        employees.filter(is_eligible)
        .groupBy(*PAY_FACTORS, "gender")
        .agg(count("*").alias("staff"), avg(log("salary_amount")).alias("log_pay"))
    )
    headcount = col("staff")
    actual, expected = (
        exp(F.sum(headcount * col(name)) / F.sum(headcount))
        for name in ("log_pay", "expected")
    )
    return (
        _with_expected_log_pay(materialize(group_means, "pay-cells"))
        .groupBy("department_canonical", "gender")
        .agg(
            F.sum(headcount).alias("employees"),
            actual.alias("actual_salary"),
            expected.alias("expected_salary"),
            (actual / expected).alias("pay_ratio"),
        )
    )
