"""Data profiling operators with long-format output. Each one aggregates before shuffling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    posexplode,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, StructField, StructType

from hirelake.functions.measures import percent
from hirelake.operators.relational import union_all
from hirelake.operators.skew import HotKeys
from hirelake.sources.constants import constant_table


def aggregate_measures(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Return one row per named aggregate, with columns ``measure`` and ``row_count``."""
    summary = df.agg(*(measure.alias(name) for name, measure in measures.items()))
    return summary.unpivot([], list(measures), "measure", "row_count")


def value_counts(df: DataFrame, columns: Mapping[str, Column | None]) -> DataFrame:
    """Return ``row_count`` per ``column_name`` and string ``value``. Each column maps to an optional row filter."""
    group_exprs = {}
    for name, condition in columns.items():
        group_exprs[name] = (
            col(name) if condition is None else when(condition, col(name))
        )
        group_exprs[f"counts_{name}"] = lit(True) if condition is None else condition
    # Aggregate first so that only the few distinct value combinations are unpivoted, not every input row.
    combination_counts = df.withColumns(group_exprs).groupBy(*group_exprs).count()
    stack_args = (f"'{name}', string(`{name}`), `counts_{name}`" for name in columns)
    stack_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, value, counted)"
    unpivoted = combination_counts.selectExpr(stack_expr, "count").filter("counted")
    return unpivoted.groupBy("column_name", "value").agg(
        F.sum("count").alias("row_count")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``key_value`` and ``row_count`` for each key that appears in more than one row."""
    counts = df.groupBy(col(key).alias("key_value")).agg(count("*").alias("row_count"))
    return counts.filter(col("row_count") > 1)


def find_heavy_hitters(df: DataFrame, key: str, min_percent: int) -> DataFrame:
    """Return each ``key_value``, including null, in at least ``min_percent`` of rows, with its count and percentage.

    Candidate keys are found by sampling at about half that threshold, and only those keys are counted exactly.
    """
    total = df.count()
    hot_keys = HotKeys.above(df, key, max(total * min_percent // 200, 1))
    counts = (
        df.filter(hot_keys.is_hot())
        .groupBy(col(key).alias("key_value"))
        .agg(count("*").alias("row_count"))
    )
    heavy_hitters = counts.filter(col("row_count") * 100 >= total * min_percent)
    return heavy_hitters.withColumn(
        "pct_of_rows", percent(col("row_count"), lit(total))
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``total_chars`` per ``column_name`` of an all-string table."""
    profile_exprs = (
        f"struct('{name}' AS column_name, count(*) AS row_count, count(*) - count(`{name}`) AS null_count, "
        f"coalesce(sum(length(`{name}`)), 0) AS total_chars)"
        for name in df.columns
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").select(
        inline("profiles")
    )


def _to_comparable_string(field: StructField) -> Column:
    """Cast a field to a string that preserves equality. Dates use epoch days, which are much cheaper to format."""
    value = (
        unix_date(field.name)
        if isinstance(field.dataType, DateType)
        else col(field.name)
    )
    return value.cast("string")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count``, ``null_count`` and the exact ``distinct_count`` per ``table_name`` and ``column_name``."""
    unpivoted_dfs, column_info = [], []
    for name, table in tables.items():
        values = table.select(
            posexplode(array(*map(_to_comparable_string, table.schema))).alias(
                "position", "value"
            )
        )
        unpivoted_dfs.append(
            values.select(
                (col("position") + len(column_info)).alias("column_id"), "value"
            )
        )
        column_info += [
            (column_id, name, column)
            for column_id, column in enumerate(table.columns, len(column_info))
        ]
    frequencies = union_all(unpivoted_dfs).groupBy("column_id", "value").count()
    profiles = frequencies.groupBy("column_id").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
    )
    schema = StructType.fromDDL("column_id int, table_name string, column_name string")
    column_lookup = constant_table(profiles.sparkSession, column_info, schema)
    return column_lookup.join(profiles, "column_id", "left").drop("column_id").fillna(0)
