"""Small DataFrames built from literal job parameters."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a DataFrame from literal rows.

    Unlike ``createDataFrame``, this needs no Python workers and the result has a known size.
    """
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        default=lambda d: d.isoformat(),
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )
