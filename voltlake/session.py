"""SparkSession setup for the CLI, and helpers for inspecting any session's configuration."""

import os
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot change after the application starts.
APPLICATION_SETTINGS = {
    # Unattended jobs need no Spark UI, and progress bars would clutter their logs.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings from spark-submit or the cluster override these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has column statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state off the JVM heap, since it grows with fleet size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Maps each S3A client timeout to its environment variable and default value, in seconds.
_STORE_TIMEOUTS = {
    "connection.establish.timeout": ("VOLTLAKE_STORE_CONNECT_SECONDS", 5),
    "connection.timeout": ("VOLTLAKE_STORE_ANSWER_SECONDS", 10),
}


def get_object_store_settings(
    environment: Mapping[str, str] = os.environ,
) -> dict[str, str]:
    """Build the settings for ``s3a://`` access from the standard AWS environment variables.

    A custom endpoint implies a self-hosted store and enables path-style access. Unset variables
    fall back to Hadoop's default credential provider chain. Timeouts are short so that a hung
    request is retried within a micro-batch.
    """
    env_vars = {
        "endpoint": "AWS_ENDPOINT_URL",
        "endpoint.region": "AWS_REGION",
        "access.key": "AWS_ACCESS_KEY_ID",
        "secret.key": "AWS_SECRET_ACCESS_KEY",
        "session.token": "AWS_SESSION_TOKEN",
    }
    options = {
        key: environment[name]
        for key, name in env_vars.items()
        if environment.get(name)
    }
    for key, (name, default) in _STORE_TIMEOUTS.items():
        options[key] = str(round(1000 * float(environment.get(name) or default)))
    if "endpoint" in options:
        options["path.style.access"] = "true"
        if options["endpoint"].startswith("http://"):
            options["connection.ssl.enabled"] = "false"
    return {f"spark.hadoop.fs.s3a.{key}": value for key, value in options.items()}


def build_session(app_name: str) -> SparkSession:
    """Build the SparkSession for a job. The master and resources are set by ``spark-submit``."""
    static_settings = APPLICATION_SETTINGS | get_object_store_settings()
    spark = (
        SparkSession.builder.appName(app_name).config(map=static_settings).getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
