"""Exact statistics for durations in days, computed from a histogram."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when

from hirelake.functions.measures import (
    ratio,
    rounded_ratio,
    rounded_stdev,
    to_wide_decimal,
)


class DayHistogram:
    """Histogram of durations in days per group, with aggregate expressions for ``groups.agg(...)``.

    Even a group that holds most of the table has few distinct durations, so exact quantiles stay cheap. Rows with a
    null duration contribute only to ``count_without_days``.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str], days: Column) -> None:
        histogram = rows.groupBy(*by, days.alias("days")).agg(
            F.count("*").alias("frequency")
        )
        self.groups: GroupedData = histogram.groupBy(*by)
        self._days = col("days")
        self._frequency = col("frequency")

    def _count_if(self, condition: Column) -> Column:
        return F.sum(when(condition, self._frequency).otherwise(0))

    def _total(self) -> Column:
        return F.sum(to_wide_decimal(self._frequency) * self._days)

    def count(self) -> Column:
        """Count the rows with a non-null duration."""
        return self._count_if(self._days.isNotNull())

    def count_without_days(self) -> Column:
        """Count the rows with a null duration."""
        return self._count_if(self._days.isNull())

    def count_over(self, days: int) -> Column:
        """Count the rows with a duration greater than ``days``."""
        return self._count_if(self._days > days)

    def min(self) -> Column:
        """Return the minimum duration."""
        return F.min(self._days)

    def max(self) -> Column:
        """Return the maximum duration."""
        return F.max(self._days)

    def mean(self, places: int | None = None) -> Column:
        """Return the mean duration, rounded if ``places`` is given."""
        if places is None:
            return ratio(self._total(), self.count())
        return rounded_ratio(self._total(), self.count(), places)

    def stdev(self, places: int) -> Column:
        """Return the sample standard deviation, rounded to ``places`` decimal places."""
        sum_of_squares = F.sum(
            to_wide_decimal(self._frequency) * self._days * self._days
        )
        return rounded_stdev(self.count(), self._total(), sum_of_squares, places)

    def quantile(self, fraction: float) -> Column:
        """Return the exact quantile, interpolating between adjacent values."""
        return percentile(self._days, fraction, self._frequency)
