"""SparkSession creation and configuration for the lake's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_cluster_session(app_name: str = "flatlake") -> SparkSession:
    """Create a session for ``spark-submit``, which sets the master, resources and shared directory."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_COMMON_SPARK_CONF)
        .getOrCreate()
    )


def create_local_session(
    cores: int, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for development and tests."""
    local_conf = {
        "spark.sql.shuffle.partitions": str(cores),
        # Required for random forest split selection to use more cores than there are partitions.
        "spark.default.parallelism": str(cores),
        "spark.driver.memory": "8g",
        # Listing a local directory on the driver is cheaper than scheduling a job to list it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    builder = SparkSession.builder.appName("flatlake").master(f"local[{cores}]")
    return builder.config(
        map={**_COMMON_SPARK_CONF, **local_conf, **(conf_overrides or {})}
    ).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config. If overlapping blocks set the same value, the first restores it."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
