"""Parquet tables as batch and streaming sources."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.sources.releases import BlueGreenReleases
from voltlake.sources.storage import Location

# By default Spark silently skips a new file that is over a week old, such as a restored one.
_MAX_FILE_AGE = "36500d"


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory. For streaming sink output, only committed files are read."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    max_files: int | None = None,
    latest_first: bool = False,
) -> DataFrame:
    """Stream a Parquet file or growing directory tree, reading up to ``max_files`` per micro-batch."""
    if BlueGreenReleases(spark, path).resolve() != path:
        raise ValueError(
            f"{path} is republished as a whole, so a stream would repeat its rows"
        )
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, latestFirst=latest_first, maxFileAge=_MAX_FILE_AGE
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file name to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.parquet(path)
