"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
