"""Input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltlake import schemas
from voltlake.sources.files import read_files, stream_files


@dataclass(frozen=True)
class InputTable:
    """A table's name and declared schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_files(spark, self.path(data_dir), self.schema)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_files(spark, self.path(data_dir), self.schema)


TOPIC = InputTable("telemetry_topic", schemas.TOPIC_SCHEMA)
BRONZE = InputTable("telemetry_bronze", schemas.BRONZE_SCHEMA)
SILVER = InputTable("telemetry_silver", schemas.SILVER_SCHEMA)
SAVED_CHARTS = InputTable("saved_charts", schemas.SAVED_CHARTS_SCHEMA)
