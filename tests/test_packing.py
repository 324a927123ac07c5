"""Test that a packed shuffle preserves rows and assigns the same partitions as a plain repartition."""

import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id

from hirelake.operators.packing import BUFFER_BYTES, MAX_PARTITIONS, repartition_packed
from hirelake.session import clone_session
from tests.support import (
    assert_same_rows,
    collect_executed_nodes,
    get_physical_plan,
    collect_rows,
)

# The last text value is synthetic and deliberately invalid UTF-8.
EDGE_CASE_COLUMN_EXPRS = (
    "id % 700 AS key",
    r"get(array('', ' Örė 😀', 'a\r\n\u0000b', repeat('x', 9000), string(X'FF61')), int(id % 7)) AS text",
    "string(NULL) AS unfilled",
    "get(array(DATE'0001-01-01', DATE'1582-10-10', DATE'9999-12-31'), int(id % 4)) AS day",
    "decimal(nullif(id % 5, 0)) * -0.01 AS amount",
    "nullif(id % 5, 0) > 2 AS flag",
    "int(id % 2) AS number",
    "id % 2 / 3 AS share",
)


def _assert_matches_plain_repartition(df, expect_packed: bool) -> None:
    def collect_with_partition_id(partitioned_df):
        return collect_rows(
            partitioned_df.withColumns(
                {"text": F.hex("text"), "partition": spark_partition_id()}
            )
        )

    partition_id = pmod(F.hash("key"), 5)
    result_df = repartition_packed(df, 6, partition_id)
    assert (
        result_df.schema == df.schema
        and ("MapInArrow" in get_physical_plan(result_df)) == expect_packed
    )
    assert_same_rows(
        collect_with_partition_id(result_df),
        collect_with_partition_id(df.repartitionById(6, partition_id)),
    )


@pytest.mark.parametrize("count", [0, 1, 2100])
def test_packed_shuffle_preserves_edge_case_values_and_duplicates(spark, count):
    _assert_matches_plain_repartition(
        spark.range(2100, numPartitions=3)
        .filter(f"id < {count}")
        .selectExpr(*EDGE_CASE_COLUMN_EXPRS),
        True,
    )


def test_flushes_buffer_at_size_limit(spark):
    conf = {
        BUFFER_BYTES.name: "2000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    df = clone_session(spark, conf | {"spark.sql.adaptive.enabled": "false"}).range(
        900, numPartitions=1
    )
    result_df = repartition_packed(df, 2, (col("id") % 2).cast("int"))
    assert [
        node["shuffleRecordsWritten"]
        for node in collect_executed_nodes(result_df, "Exchange")
    ] == [10]
    assert_same_rows(collect_rows(result_df), collect_rows(df))


def test_falls_back_to_plain_shuffle_above_max_partitions(spark):
    _assert_matches_plain_repartition(
        clone_session(spark, {MAX_PARTITIONS.name: "5"})
        .range(50)
        .selectExpr(*EDGE_CASE_COLUMN_EXPRS),
        False,
    )


@pytest.mark.parametrize("column", ["array(id) AS ids", "id AS `dotted.name`"])
def test_falls_back_to_plain_shuffle_for_unsupported_columns(spark, column):
    _assert_matches_plain_repartition(
        spark.range(50).selectExpr(*EDGE_CASE_COLUMN_EXPRS, column), False
    )


def test_falls_back_to_plain_shuffle_without_pyarrow(spark, monkeypatch):
    monkeypatch.setitem(sys.modules, "pyarrow", None)
    _assert_matches_plain_repartition(
        spark.range(50).selectExpr(*EDGE_CASE_COLUMN_EXPRS), False
    )
