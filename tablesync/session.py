"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Checkpoints are only intermediate data; let Spark clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load writes to a few output partitions at once. Concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by ``conf``.

    Using this session is optional; the library produces the same results in any session.
    """
    builder = SparkSession.builder.appName("tablesync")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
