"""Test helpers for building data directories and comparing results with the reference SQL."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake import vocabulary
from hirelake.schemas import EXPORTS, LOOKUPS
from hirelake.sources.constants import constant_table
from hirelake.sources.lookups import get_default_aliases

SALARY_BANDS = [
    ("Lithuania", "ic1", "EUR", 24_000, 36_000),
    ("Lithuania", "ic3", "EUR", 46_000, 72_000),
    ("Germany", "ic1", "EUR", 39_000, 60_000),
]


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Build export records from space-separated column names and one sequence of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    return constant_table(spark, rows, StructType.fromDDL(schema))


def _fill_defaults(table: str, rows: Iterable[dict]) -> list[dict]:
    """Fill missing export columns with nulls and assign a sequential ID where none is given."""
    columns = EXPORTS[table]
    filled_rows = [
        dict.fromkeys(columns) | {columns[0]: f"{row_number:03d}"} | row
        for row_number, row in enumerate(rows, 1)
    ]
    assert all(
        list(row) == columns for row in filled_rows
    ), f"unknown column for {table}"
    return filled_rows


def write_exports(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the nine exports and three lookup tables as Parquet and return the output directory."""
    assert set(tables) <= set(EXPORTS)
    for table, columns in EXPORTS.items():
        schema = pa.schema((name, pa.string()) for name in columns)
        pq.write_table(
            pa.Table.from_pylist(_fill_defaults(table, tables.get(table, ())), schema),
            output_dir / f"{table}.parquet",
        )
    lookups = {
        "departments": vocabulary.DEPARTMENTS,
        "name_aliases": get_default_aliases(),
        "salary_bands": SALARY_BANDS,
    }
    for table, rows in lookups.items():
        column_names = [
            column_ddl.split()[0] for column_ddl in LOOKUPS[table].split(",")
        ]
        pq.write_table(
            pa.table([list(values) for values in zip(*rows)], column_names),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def write_csv_exports(
    output_dir: Path, parquet_dir: str, line_ending: str = "\r\n"
) -> str:
    """Write each Parquet export as one CSV file, as an upstream system would, and return the output directory."""
    for table, columns in EXPORTS.items():
        with open(
            output_dir / f"{table}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, columns, lineterminator=line_ending)
            writer.writeheader()
            writer.writerows(
                pq.read_table(f"{parquet_dir}/{table}.parquet").to_pylist()
            )
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in (*EXPORTS, *LOOKUPS):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and optionally selecting a subset of columns."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def collect_by_key(df: DataFrame, *columns: str) -> dict:
    """Collect a dict keyed by the first column, with scalar values for one requested column or tuples for several."""
    rows = collect_rows(df, df.columns[0], *columns)
    values_by_key = {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }
    assert len(values_by_key) == len(rows), "the first column repeats a value"
    return values_by_key


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _cells_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in value, type and duplicate count, ignoring order. Floats use a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan in Spark's ``formatted`` explain mode."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_executed_nodes(df: DataFrame, node_name: str) -> list[dict]:
    """Execute a non-adaptive plan and return the ``text``, ``columns`` and metrics of each ``node_name`` node."""
    df.collect()
    matches = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    as_java = df._sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == node_name:
            metrics = {
                name: metric.value() for name, metric in as_java(node.metrics()).items()
            }
            matches.append(
                {
                    "text": node.simpleString(100),
                    "columns": node.schema().catalogString(),
                    **metrics,
                }
            )
    return matches
