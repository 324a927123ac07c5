"""Business parameters. No job derives a business date from the system clock, so every run is reproducible."""

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class EmergencyApproval:
    """Headcount approved outside the finance plan for one finance department and quarter."""

    department: str
    quarter: str
    heads: int


@dataclass(frozen=True)
class Scenario:
    """A forecast scenario: multipliers on the observed monthly hires and attrition."""

    name: str
    column_prefix: str
    hire_multiplier: float
    attrition_multiplier: float


@dataclass(frozen=True)
class ForecastSettings:
    """Horizon, lookback, target and scenarios of the headcount forecast."""

    first_month: date = date(2025, 6, 1)
    months: int = 7
    lookback_months: int = 6
    target: int = 500
    scenarios: tuple[Scenario, ...] = (
        Scenario("Base case", "base", 1.00, 1.00),
        Scenario("Optimistic", "optimistic", 1.20, 0.90),
        Scenario("Pessimistic", "pessimistic", 0.85, 1.20),
    )
    # Whether to include months with no activity when averaging company-wide rates.
    count_empty_months: bool = False

    def __post_init__(self) -> None:
        if min(self.months, self.lookback_months, self.target) < 1:
            raise ValueError("months, lookback_months and target must be positive")
        names = {scenario.name for scenario in self.scenarios}
        prefixes = {scenario.column_prefix for scenario in self.scenarios}
        if not 0 < len(self.scenarios) == len(names) == len(prefixes):
            raise ValueError(
                "a forecast needs scenarios with distinct names and column prefixes"
            )


@dataclass(frozen=True)
class Settings:
    """Dates and thresholds shared by the jobs."""

    as_of: date = date(2025, 7, 1)
    ats_go_live: date = date(2024, 1, 1)
    first_plan_quarter: date = date(2023, 7, 1)
    calendar_start: date = date(2023, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    stale_job_days: int = 120
    # A full-time salary marked annual but below this amount is treated as monthly.
    annual_salary_floor: int = 10_000
    emergency_approvals: tuple[EmergencyApproval, ...] = (
        EmergencyApproval("Engineering & Product", "Q2_2024", 7),
    )
    forecast: ForecastSettings = ForecastSettings()

    def at(self, as_of: date) -> "Settings":
        """Return a copy for another export date. The forecast starts in the month of the day before ``as_of``."""
        first_month = (as_of - timedelta(days=1)).replace(day=1)
        return replace(
            self, as_of=as_of, forecast=replace(self.forecast, first_month=first_month)
        )


DEFAULTS = Settings()
