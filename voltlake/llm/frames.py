"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.sources.scratch import materialized, create_scratch_dir
from voltlake.sources.storage import Location

MAX_LOOKUP_BYTES = 8 * 1024 * 1024


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack_columns(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Undo :func:`pack_columns` and add ``result_columns``, replacing columns of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names),
        *_alias_columns(result_columns)
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def with_struct_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct goes through ``explode``, so a downstream filter cannot make Spark evaluate it twice.
    """
    packed_df = pack_columns(df, record=F.explode(F.array(record)))
    field_names = packed_df.schema["record"].dataType.names
    return unpack_columns(
        packed_df, **{name: F.col("record")[name] for name in field_names}
    )


def replicate_rows(df: DataFrame, times: Column) -> DataFrame:
    """Return ``times`` copies of each row. A count of zero drops the row."""
    return unpack_columns(
        pack_columns(df, copy=F.explode(F.array_repeat(F.lit(True), times.cast("int"))))
    )


def sample_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform random sample of approximately ``sample_size`` rows."""
    return df.sample(min(1.0, sample_size / max(1, df.count())), seed)


def create_lookup_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a settings table in shared storage, so reading it does not start a Python worker."""
    file = Location(spark, create_scratch_dir(spark, "settings")) / "records.json"
    file.write_json(list(records))
    return spark.read.schema(schema).json(file.uri, multiLine=True, mode="FAILFAST")


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a materialized table is small enough to broadcast, based on its JSON size."""
    size_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_LOOKUP_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized right side of a join if it is small enough.

    Larger tables use a shuffle join. A materialized table carries no partitioning into that join,
    which lets adaptive query execution split skewed keys on the other side.
    """
    return F.broadcast(table) if is_broadcastable(table) else table


class Workspace:
    """Manages one operator's intermediate tables in the shared checkpoint directory."""

    def __init__(self, exit_stack: ExitStack):
        self._cleanup = exit_stack

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that survives executor loss."""
        return self._cleanup.enter_context(materialized(df))

    def lookup(self, df: DataFrame) -> DataFrame:
        """Materialize the right side of a join with :meth:`table`, broadcasting it if small."""
        return broadcast_if_small(self.table(df))


@contextmanager
def workspace() -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted when the context exits."""
    with ExitStack() as exit_stack:
        yield Workspace(exit_stack)
