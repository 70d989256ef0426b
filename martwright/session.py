"""SparkSession setup for the CLI, and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Apply AQE skew join optimization even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs run many short queries. These settings reduce per-query planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the session time zone set to UTC.

    Master, memory and shuffle partitions are left to ``spark-submit``. No job depends on this
    function: each uses the caller's session without modifying its configuration.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_CONFIG, **(config or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Executors that finish one write start on the next instead of waiting for straggler tasks. All
    actions have finished by the time this returns or raises.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
