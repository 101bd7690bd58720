"""SparkSession helpers. Library functions use the caller's session and leave it unchanged."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Recommended settings. They do not affect query results.
SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which a long rule list would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "gatekit") -> SparkSession:
    """Get or create the CLI's session. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config(map=SESSION_OPTIONS).getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        # Each wrapper gets its own copy of the caller's job properties; threads must not share one.
        wrapped_actions = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]
