"""Spark session setup for the CLI. The jobs themselves work with any session."""

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a builder with the library defaults. Master, memory and checkpoint directory come from `spark-submit`."""
    return SparkSession.builder.appName(f"leadmill {name}").config(map=SESSION_DEFAULTS)
