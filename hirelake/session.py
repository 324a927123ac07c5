"""Spark session setup for the CLI. The warehouse jobs work with any session and never modify its configuration."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes building a plan a third slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("hirelake").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return an isolated copy of a session with config overrides, for a scan or write that needs them."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def clone_session_with_task_size(
    spark: SparkSession, input_bytes: int, task_bytes: int
) -> SparkSession:
    """Clone a session, sizing shuffle partitions at about ``task_bytes`` each regardless of the input size.

    AQE coalesces small partitions but does not add any, so a fixed partition count would let tasks grow with the input.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        min(input_bytes // task_bytes, _MAX_PARTITIONS),
    )
    overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }
    return clone_session(spark, {key: str(value) for key, value in overrides.items()})


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to another session of the same application. A union inherits the session of its left side."""
    return spark.range(0).limit(0).select().unionByName(df, allowMissingColumns=True)
