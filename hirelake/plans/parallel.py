"""Submit independent Spark jobs concurrently so that small tables use the capacity that large ones leave idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``job`` concurrently for each name. Wait for all jobs to finish before raising the first failure."""

    def run_with_active_session(name: str) -> Result:
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return job(name)

    with ThreadPoolExecutor(thread_name_prefix="hirelake") as pool:
        # Wrap each job separately so that each thread gets its own copy of the caller's job group and scheduler pool.
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(run_with_active_session), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
