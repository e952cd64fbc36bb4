"""A SparkSession tuned for local mode. On a cluster, pass your own session to the jobs instead."""

from pyspark.sql import SparkSession


def create_local_session(cores: int, **settings: str) -> SparkSession:
    """Start a session on `cores` local threads; `settings` override the defaults."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Capturing each expression's call site makes building a plan much slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # On local disk, the driver lists a few years of date partitions faster than a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tillhouse")
    return builder.config(map=defaults | settings).getOrCreate()
