"""Every silver and gold table as a lazy DataFrame, derived from the exports or read from a warehouse.

This is the one place that says which table is built from which. Loaders store these DataFrames, and queries use
them, so a query gives the same answer on a folder of raw exports as on a refreshed warehouse.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import cached_property, partial, wraps

from pyspark.sql import DataFrame, SparkSession

from hirelake.gold import dimensions, facts
from hirelake.operators.relational import union_all
from hirelake.schemas import GOLD, SILVER, conform_to_schema, get_layer
from hirelake.settings import DEFAULTS, Settings
from hirelake.silver import finance, people, recruiting
from hirelake.sources.exports import read_export
from hirelake.sources.files import exists, join_path
from hirelake.sources.lookups import Lookups
from hirelake.sources.warehouse import MODEL_TABLES, Warehouse


def _table(derive: Callable[["Tables"], DataFrame]) -> cached_property:
    """A declared table: read if it is stored, else derived and given its declared schema."""

    @wraps(derive)
    def resolve(self: "Tables") -> DataFrame:
        name = derive.__name__
        return (
            self.stored(name)
            if self.is_stored(name)
            else conform_to_schema(derive(self), name)
        )

    return cached_property(resolve)


def _make_projection_reader(table: str) -> Callable:
    """Some of a table's columns: read from the table if it is stored, else derived without the work for the rest."""

    def decorate(derive: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(derive)
        def resolve(self: "Tables", **options: bool) -> DataFrame:
            return (
                self.stored(table) if self.is_stored(table) else derive(self, **options)
            )

        return resolve

    return decorate


class Tables:
    """The data model over one set of exports. Tables named in ``stored`` are read from the given warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        raw: Callable[[str], DataFrame],
        lookups: Lookups,
        settings: Settings = DEFAULTS,
        stored: Mapping[str, Warehouse] | None = None,
    ) -> None:
        self.spark = spark
        self.raw = raw
        self.lookups = lookups
        self.settings = settings
        self._stored = dict(stored or {})

    @classmethod
    def from_exports(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> "Tables":
        """Derive everything from a folder of Parquet or CSV exports and lookup tables."""
        return cls(
            spark, partial(read_export, spark, folder), Lookups(spark, folder), settings
        )

    @classmethod
    def from_bronze(
        cls, warehouse: Warehouse, lookups: Lookups, settings: Settings = DEFAULTS
    ) -> "Tables":
        """Derive everything from a warehouse's bronze layer."""
        return cls(
            warehouse.spark, partial(warehouse.read, "bronze"), lookups, settings
        )

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> "Tables":
        """Open a warehouse, recognised by its gold layer, or else a folder of exports."""
        warehouse = Warehouse(spark, path)
        if not (
            exists(spark, join_path(path, "gold"))
            or warehouse.exists("gold", "dim_date")
        ):
            return cls.from_exports(spark, path, settings)
        return cls.from_bronze(warehouse, warehouse.lookups(), settings).reading(
            warehouse, MODEL_TABLES
        )

    def reading(self, warehouse: Warehouse, names: Collection[str]) -> "Tables":
        """The same model with these tables, too, read from a warehouse. They must reflect the same day's exports."""
        warehouse.as_of(names)
        return Tables(
            self.spark,
            self.raw,
            self.lookups,
            self.settings,
            self._stored | dict.fromkeys(names, warehouse),
        )

    def deriving(self, names: Collection[str]) -> "Tables":
        """The same model with these tables built anew from their inputs, as they must be before being replaced."""
        stored = {
            name: warehouse
            for name, warehouse in self._stored.items()
            if name not in names
        }
        return (
            self
            if stored == self._stored
            else Tables(self.spark, self.raw, self.lookups, self.settings, stored)
        )

    def is_stored(self, table: str) -> bool:
        """Whether the table is read from the warehouse."""
        return table in self._stored

    def stored(self, table: str) -> DataFrame:
        """Scan a stored silver or gold table."""
        return self._stored[table].read(get_layer(table), table)

    def silver_as_of(self) -> date:
        """The day that the silver tables reflect: the recorded one where they are stored, else that of the settings."""
        recorded = (
            self._stored[name].as_of([name]) for name in SILVER if self.is_stored(name)
        )
        return next(filter(None, recorded), self.settings.as_of)

    def _per_application(
        self, build: Callable[..., DataFrame], **inputs: DataFrame
    ) -> DataFrame:
        """Build a fact from silver tables that it joins by application, using their buckets if they are stored."""
        warehouse, *others = {self._stored.get(name) for name in inputs}
        if warehouse is None or others:
            return build(*inputs.values())
        return union_all(
            build(*part) for part in warehouse.read_by_application("silver", inputs)
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SILVER and table not in GOLD:
            raise KeyError(f"{table} is not a silver or gold table")
        return getattr(self, table)

    @_table
    def silver_jobs(self) -> DataFrame:
        return recruiting.clean_jobs(self.raw("job_requisitions"), self.settings)

    @_table
    def silver_candidates(self) -> DataFrame:
        return recruiting.clean_candidates(self.raw("candidates"))

    @_table
    def silver_applications(self) -> DataFrame:
        return recruiting.clean_applications(self.raw("applications"), self.lookups)

    @_table
    def silver_stage_events(self) -> DataFrame:
        return recruiting.clean_stage_events(self.raw("stage_events"), self.lookups)

    @_table
    def silver_offers(self) -> DataFrame:
        return recruiting.clean_offers(self.raw("offers"))

    @_table
    def silver_employees(self) -> DataFrame:
        return people.clean_employees(
            self.raw("employees"), self.lookups, self.settings
        )

    @_table
    def silver_performance(self) -> DataFrame:
        return people.clean_performance(self.raw("performance_reviews"))

    @_table
    def silver_compensation(self) -> DataFrame:
        return people.clean_compensation(self.raw("compensation_changes"))

    @_table
    def silver_headcount_plan(self) -> DataFrame:
        return finance.clean_headcount_plan(
            self.raw("headcount_plan"), self.lookups, self.settings
        )

    @_table
    def dim_date(self) -> DataFrame:
        return dimensions.build_calendar(self.spark, self.settings)

    @_table
    def dim_department(self) -> DataFrame:
        return dimensions.build_departments(self.lookups)

    @_table
    def dim_source(self) -> DataFrame:
        return dimensions.build_sources(self.lookups)

    @_table
    def dim_job(self) -> DataFrame:
        return dimensions.build_jobs(self.silver_jobs, self.dim_department)

    @_table
    def dim_candidate(self) -> DataFrame:
        return dimensions.build_candidates(self.silver_candidates)

    @_table
    def fact_applications(self) -> DataFrame:
        def build(applications: DataFrame, offers: DataFrame) -> DataFrame:
            return facts.build_application_facts(
                applications,
                self.employees(),
                reviews=self.silver_performance,
                offers=offers,
                jobs=self.dim_job,
                sources=self.dim_source,
                settings=self.settings,
            )

        applications = self.silver_applications
        return self._per_application(
            build, silver_applications=applications, silver_offers=self.silver_offers
        )

    @_table
    def fact_stage_events(self) -> DataFrame:
        def build(applications: DataFrame, events: DataFrame) -> DataFrame:
            return facts.build_stage_facts(
                events,
                facts.application_context(applications, self.dim_job),
                self.settings,
            )

        events = self.silver_stage_events
        return self._per_application(
            build, silver_applications=self.applications(), silver_stage_events=events
        )

    @_table
    def fact_offers(self) -> DataFrame:
        def build(applications: DataFrame, offers: DataFrame) -> DataFrame:
            return facts.build_offer_facts(
                offers, applications, self.dim_job, self.settings
            )

        return self._per_application(
            build,
            silver_applications=self.applications(),
            silver_offers=self.silver_offers,
        )

    @_table
    def fact_headcount(self) -> DataFrame:
        return facts.build_plan_facts(self.silver_headcount_plan, self.settings)

    @_make_projection_reader("dim_job")
    def jobs(self) -> DataFrame:
        """The job dimension without the department key."""
        return dimensions.enrich_jobs(self.silver_jobs)

    @_make_projection_reader("silver_candidates")
    def candidates(self) -> DataFrame:
        """Cleaned candidates without the duplicate flag."""
        return recruiting.parse_candidates(self.raw("candidates"))

    @_make_projection_reader("silver_applications")
    def applications(self) -> DataFrame:
        """Cleaned applications without the source."""
        return recruiting.parse_applications(self.raw("applications")).drop("source")

    @_make_projection_reader("silver_employees")
    def employees(
        self,
        *,
        departments: bool = False,
        locations: bool = False,
        salaries: bool = False,
    ) -> DataFrame:
        """Cleaned employees, with the canonical department, location and salary only if asked for."""
        rows = people.parse_employees(self.raw("employees"), self.settings)
        if departments:
            rows = people.conform_departments(rows, self.lookups)
        if locations:
            rows = people.clean_locations(rows, self.lookups)
        if salaries:
            rows = people.annualize_salaries(rows, self.settings.annual_salary_floor)
        still_raw = [] if locations else ["location_city", "location_country"]
        still_raw += [] if salaries else ["salary_amount", "salary_type"]
        return rows.drop(*still_raw)

    @_make_projection_reader("silver_headcount_plan")
    def plan(self) -> DataFrame:
        """The cleaned plan without the canonical departments."""
        return finance.parse_headcount_plan(self.raw("headcount_plan"), self.settings)

    @_make_projection_reader("fact_applications")
    def application_facts(
        self,
        *,
        jobs: bool = False,
        ratings: bool = False,
        offers: bool = False,
        sources: bool = False,
        hires_only: bool = False,
    ) -> DataFrame:
        """The application fact's outcomes and hire dates, with the other context only if asked for."""
        rows = facts.build_application_facts(
            self.silver_applications if sources else self.applications(),
            self.employees(),
            reviews=self.silver_performance if ratings else None,
            offers=self.silver_offers if offers else None,
            jobs=self.jobs() if jobs else None,
            hires_only=hires_only,
            settings=self.settings,
        )
        return (
            self.lookups.source_categories.attach(
                rows, "source_name", "source_category"
            )
            if sources
            else rows
        )

    def hires(self, **context: bool) -> DataFrame:
        """The hired rows of ``application_facts``, built without joining anything to the other applications."""
        return self.application_facts(hires_only=True, **context).filter("hired")

    @_make_projection_reader("fact_stage_events")
    def stage_facts(self, *, jobs: bool = False) -> DataFrame:
        """The stage-move fact, with the job context only if asked for."""
        context = self.application_context() if jobs else None
        return facts.build_stage_facts(self.silver_stage_events, context, self.settings)

    @_make_projection_reader("fact_offers")
    def offer_facts(self) -> DataFrame:
        """The offer fact without the department key."""
        return facts.build_offer_facts(
            self.silver_offers, self.applications(), self.jobs(), self.settings
        )

    @_make_projection_reader("fact_headcount")
    def plan_facts(self) -> DataFrame:
        """The plan fact without the canonical departments."""
        return facts.build_plan_facts(self.plan(), self.settings)

    def application_context(self) -> DataFrame:
        """One row per application with its candidate, outcome and job attributes."""
        return facts.application_context(self.applications(), self.jobs())

    def employees_by_hr_department(self) -> DataFrame:
        """Cleaned employees whose ``department`` is spelled as the crosswalk has it."""
        return people.normalize_department_names(self.employees(), self.lookups)
