"""Scratch directories and intermediate tables under the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from voltlake.sources.storage import ManagedLocation

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voltlake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared directory, kept until application exit so lazy DataFrames can read it."""
    scratch_dir = ManagedLocation(spark, _get_scratch_root(spark), f"voltlake-{label}")
    scratch_dir.make_folder()
    scratch_dir.remove_at_exit()
    return scratch_dir.uri


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a shared temporary directory that is deleted when the context exits."""
    temp_dir = ManagedLocation(spark, _get_scratch_root(spark), f"voltlake-{label}")
    try:
        yield temp_dir.uri
    finally:
        temp_dir.remove()


def _write_and_reload(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table that survives executor loss, and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so the result is only
    broadcast in a join when it is below the broadcast threshold.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession, "table"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running jobs do not leak files."""
    with temporary_folder(rows.sparkSession, "table") as temp_dir:
        yield _write_and_reload(rows, temp_dir)
