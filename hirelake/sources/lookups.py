"""Lookup tables: department crosswalk, name aliases and salary bands."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, sort_array

from hirelake import vocabulary
from hirelake.functions.text import folded
from hirelake.operators.translation import ValueMapping
from hirelake.schemas import LOOKUPS, schema_of
from hirelake.sources.constants import constant_table
from hirelake.sources.exports import MissingExportError, read_table
from hirelake.sources.files import exists

log = logging.getLogger(__name__)


def get_default_aliases() -> Iterable[tuple[str, str, str]]:
    """Yield the built-in vocabulary as ``name_aliases`` rows. Every source and stage is also an alias of itself."""
    for source, (category, aliases) in vocabulary.SOURCES.items():
        yield "category", source.lower(), category
        yield from (("source", alias, source) for alias in (source.lower(), *aliases))
    for stage in vocabulary.STAGES:
        aliases = vocabulary.STAGE_ALIASES.get(stage, ())
        yield from (("stage", alias, stage) for alias in (stage.lower(), *aliases))
    yield from (
        ("city", city.lower(), country)
        for city, country in vocabulary.CITY_COUNTRIES.items()
    )


class Lookups:
    """Lookup tables loaded lazily from a folder. Missing tables fall back to the built-in vocabulary.

    A nonexistent folder raises an error, since a mistyped path would otherwise silently change results.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        if folder is not None and not exists(spark, str(folder)):
            raise FileNotFoundError(f"the folder {folder} does not exist")
        self._spark = spark
        self._folders = {} if folder is None else dict.fromkeys(LOOKUPS, folder)

    @classmethod
    def in_folders(cls, spark: SparkSession, folders: Mapping[str, str]) -> "Lookups":
        """Create lookups from a mapping of table name to folder. The folders do not have to exist."""
        lookups = cls(spark)
        lookups._folders = dict(folders)
        return lookups

    def _find(self, table: str) -> DataFrame | None:
        try:
            return (
                read_table(self._spark, self._folders[table], table)
                if table in self._folders
                else None
            )
        except MissingExportError:
            return None

    def supplied(self) -> dict[str, DataFrame]:
        """Return the lookup tables found in storage, excluding built-in defaults."""
        return {table: df for table in LOOKUPS if (df := self._find(table)) is not None}

    def _read(self, table: str, default_rows: Iterable[Sequence]) -> DataFrame:
        if (df := self._find(table)) is not None:
            return df
        log.warning("no %s table was supplied, using the built-in one", table)
        return constant_table(self._spark, default_rows, schema_of(table))

    @cached_property
    def departments(self) -> DataFrame:
        """Crosswalk of department names across applicant tracking, the HRIS and the finance plan."""
        return self._read("departments", vocabulary.DEPARTMENTS)

    @cached_property
    def name_aliases(self) -> DataFrame:
        """Normalized aliases and their mapped values, by kind (source, category, stage or city)."""
        return self._read("name_aliases", get_default_aliases())

    @cached_property
    def salary_bands(self) -> DataFrame:
        """Expected annual salary per country and job level. There are no built-in bands."""
        return self._read("salary_bands", ())

    def aliases(self, kind: str) -> DataFrame:
        """Return the ``spelling`` and ``maps_to`` columns for one kind of alias."""
        return self.name_aliases.filter(col("kind") == kind).select(
            "spelling", "maps_to"
        )

    @cached_property
    def sources(self) -> ValueMapping:
        """Mapping from source alias to canonical source name."""
        return ValueMapping(self.aliases("source"))

    @cached_property
    def source_categories(self) -> ValueMapping:
        """Mapping from source name to category."""
        return ValueMapping(self.aliases("category"))

    @cached_property
    def stages(self) -> ValueMapping:
        """Mapping from stage alias to canonical stage name."""
        return ValueMapping(self.aliases("stage"))

    @cached_property
    def city_countries(self) -> ValueMapping:
        """Mapping from city to country."""
        return ValueMapping(self.aliases("city"))

    def from_hris_name(self, target_column: str) -> ValueMapping:
        """Return a mapping from HRIS department name to one of the crosswalk's three name columns."""
        return ValueMapping(self.departments.select(folded("hris_name"), target_column))

    @cached_property
    def finance_to_canonical(self) -> ValueMapping:
        """Finance department to the canonical departments it covers, such as ``Technology / Product``."""
        canonical_names = array_join(
            sort_array(collect_set("canonical_name"), asc=False), " / "
        )
        return ValueMapping(
            self.departments.groupBy(folded("finance_name")).agg(canonical_names)
        )
