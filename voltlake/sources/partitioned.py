"""Plain partitioned Parquet tables with partition-level updates."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.functions.times import hour_of_day, utc_date
from voltlake.operators.joins import filter_by_keys, fits_broadcast
from voltlake.sources.files import create_empty_df, read_files
from voltlake.sources.scratch import materialized
from voltlake.sources.storage import Location, ManagedLocation

Partitioning = Mapping[str, Column]
"""One or two partition columns, top level first, each mapped to the expression that derives it."""

Partitions = Collection[str | None]
"""Partition labels like ``2026-03-02/7``. A top-level value (None for null) covers all its subpartitions."""

Transform = Callable[[DataFrame], DataFrame]

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_TARGET_FILE_BYTES = 128 * 1024 * 1024
_LIVE = ""
_SPARE = "_spare/"
_RETIRING = "_retiring/"


def partition_by_day(timestamp_col: Column | str) -> Partitioning:
    """Partition by ``event_date``, the UTC date of ``timestamp_col``."""
    return {"event_date": utc_date(timestamp_col)}


def partition_by_hour(timestamp_col: Column | str) -> Partitioning:
    """Partition by ``event_date`` and ``event_hour``, for tables where small updates must stay cheap."""
    return {**partition_by_day(timestamp_col), "event_hour": hour_of_day(timestamp_col)}


def partition_by_hash(key: str, num_buckets: int) -> Partitioning:
    """Partition by ``bucket``, hashing ``key`` evenly across ``num_buckets`` partitions."""
    return {"bucket": F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")}


def get_top_level_partitions(partitions: Partitions) -> list[str]:
    """Return the top-level partitions, such as dates, that contain the given partitions."""
    return sorted(
        {(label or NULL_PARTITION_VALUE).split("/")[0] for label in partitions}
    )


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A single-writer partitioned Parquet table that any Spark job can read.

    Every rewritten partition has a staging directory under ``_spare/``, hidden from readers. A change
    is written once to the staging directories, which are then swapped with the live ones. If the
    application crashes mid-swap, the next change completes the swap first. Rows are therefore never
    lost, and a change with an id is applied exactly once.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning

    def exists(self) -> bool:
        return self._root.exists()

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A table that does not exist yet reads as empty."""
        if partitions is None and self.exists():
            return read_files(self.spark, self.path, self.schema)
        return self._scan(_LIVE, self._folders(_LIVE, partitions or ()))

    def partitions(self) -> list[str]:
        """List the existing top-level partitions."""
        return self._labels(_LIVE)

    def total_bytes(self, partitions: Partitions) -> int:
        """Return the total file size of the given partitions, in bytes."""
        return sum(
            (self._root / directory).total_bytes()
            for directory in self._folders(_LIVE, partitions)
        )

    def stored_columns(self) -> list[str] | None:
        """Return the partition columns found in the directory layout, or None if there are no files."""
        for prefix in (_LIVE, _RETIRING):
            for top_level_dir in (
                name for name in (self._root / prefix).children() if "=" in name
            ):
                if first_child := next(
                    iter((self._root / (prefix + top_level_dir)).children()), None
                ):
                    return [
                        name.partition("=")[0]
                        for name in (top_level_dir, first_child)
                        if "=" in name
                    ]
        return None

    def label(self) -> Column:
        """Return a column expression for each row's partition label."""
        values = (value.cast("string") for value in self.partitioning.values())
        return F.concat_ws(
            "/", *(F.coalesce(value, F.lit(NULL_PARTITION_VALUE)) for value in values)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition labels of ``df``: one per directory, regardless of row count."""
        return [label for (label,) in df.select(self.label()).distinct().collect()]

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. The table directory must not already exist."""
        self._writer(self._balanced(df)).save(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table, preserving the commit markers of applied changes."""
        self.recover()
        if self._receipts().exists():
            self._receipts().move_to(self._parked_receipts())
        writer = self._writer(self._balanced(df))
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="static")
        self.recover()

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append ``df`` as new files, unless ``change_id`` has already been applied."""
        if self.has_applied(change_id):
            return
        temp_dir = ManagedLocation(self.spark, self.path, "_adding")
        try:
            self._writer(self._balanced(df)).save(temp_dir.uri)
        except Exception:
            temp_dir.remove()
            raise
        dirs = [name for name in temp_dir.children() if "=" in name]
        self._commit(change_id, dirs, [(f"{temp_dir.name}/", _LIVE, dirs)])
        temp_dir.remove()

    def rewrite(
        self,
        partitions: Partitions,
        transform: Transform,
        change_id: str | None = None,
        only: DataFrame | None = None,
    ) -> bool:
        """Rewrite ``partitions`` by applying ``transform`` to their rows. Other files are untouched.

        If the transform only affects certain keys, pass a materialized DataFrame of those keys as
        ``only``. When it is small enough to broadcast, all other rows are copied without a shuffle.

        Returns False, and does nothing, if ``change_id`` has already been applied.
        """
        if self.has_applied(change_id):
            return False
        live_dirs = self._folders(_LIVE, partitions)
        written_dirs = []
        if partitions:
            written_dirs = self._stage(
                self._changed(live_dirs, partitions, transform, only), partitions
            )
        for directory in set(live_dirs) - set(written_dirs):
            empty_writer = create_empty_df(self.spark, self.schema).write.mode(
                "overwrite"
            )
            empty_writer.parquet(f"{self.path}/{_SPARE}{directory}")
        staged_dirs = sorted({*live_dirs, *written_dirs})
        moves = [
            (_LIVE, _RETIRING, live_dirs),
            (_SPARE, _LIVE, staged_dirs),
            (_RETIRING, _SPARE, live_dirs),
        ]
        self._commit(change_id, staged_dirs, moves)
        return True

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], change_id: str | None = None
    ) -> bool:
        """Insert ``updates_df``, replacing rows with matching keys. The keys must determine the partition."""
        keys_df = updates_df.select(*keys)
        return self.rewrite(
            self.partitions_of(updates_df),
            lambda existing_df: filter_by_keys(
                existing_df, keys_df, "anti"
            ).unionByName(updates_df),
            change_id,
            keys_df,
        )

    def restate(
        self, before_df: DataFrame, after_df: DataFrame, change_id: str | None = None
    ) -> bool:
        """Delete rows found only in ``before_df`` and insert rows found only in ``after_df``.

        Neither input may contain duplicates. Only the partitions in which they differ are rewritten.
        """
        if self.has_applied(change_id):
            return False
        columns = self.schema.names
        signed_df = before_df.select(*columns, F.lit(-1).alias("_sign")).union(
            after_df.select(*columns, F.lit(1))
        )
        net_counts_df = signed_df.groupBy(*columns).agg(F.sum("_sign").alias("_sign"))
        with materialized(net_counts_df.filter("_sign != 0")) as diff_df:
            deletes_df, inserts_df = (
                diff_df.filter(condition).drop("_sign")
                for condition in ("_sign < 0", "_sign > 0")
            )
            return self.rewrite(
                self.partitions_of(diff_df),
                lambda existing_df: filter_by_keys(
                    existing_df, deletes_df, "anti"
                ).union(inserts_df),
                change_id,
                deletes_df,
            )

    def purge(self, condition: Column, partitions: Partitions | None = None) -> None:
        """Delete rows matching ``condition`` from both the live and staging directories.

        If all partitions with matching rows are known, pass them as ``partitions`` to avoid a table scan.
        """
        self.recover()
        if partitions is None:
            partitions = self.partitions_of(self.read().filter(condition))
        self.rewrite(
            partitions,
            lambda existing_df: existing_df.filter(~condition.eqNullSafe(True)),
        )
        # The swap moved the deleted rows to staging. Earlier changes may have left matching rows
        # in the staging directories of other partitions too.
        staging_dirs = set(self._folders(_SPARE, self._labels(_SPARE)))
        other_staging_df = self._scan(
            _SPARE, sorted(staging_dirs - set(self._folders(_SPARE, partitions)))
        )
        self.blank_spares(
            [*partitions, *self.partitions_of(other_staging_df.filter(condition))]
        )

    def blank_spares(self, partitions: Partitions) -> None:
        """Overwrite the staging directories of ``partitions`` to remove all stale rows.

        Each gets one all-null placeholder row, because dynamic partition overwrite only replaces
        partitions that receive rows. Readers never see that row, since a staging directory is
        always rewritten before it goes live.
        """
        self.recover()
        if dirs := self._folders(_SPARE, partitions):
            dirs_df = self.spark.range(1).select(F.explode(F.lit(dirs)).alias("folder"))
            partition_values = F.str_to_map("folder", F.lit("/"), F.lit("="))
            placeholders_df = dirs_df.select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in self.schema
                ),
                *(partition_values[name].alias(name) for name in self.partitioning),
            )
            self._stage(placeholders_df, partitions)

    def has_applied(self, change_id: str | None) -> bool:
        """Complete any interrupted commit, then return whether ``change_id`` has been applied."""
        self.recover()
        return change_id is not None and (self._receipts() / change_id).exists()

    def applied_changes(self) -> set[str]:
        return set(self._receipts().children())

    def recover(self) -> None:
        """Complete the last change if its data was written but its commit was interrupted."""
        if self._parked_receipts().exists():
            self._parked_receipts().move_to(self._receipts())
        if intent := self._intent().read_json():
            self._move_in(intent)

    def mark_as_copied(self) -> None:
        """Record that an external copy is in sync with the table, and track subsequent changes."""
        self._uncopied().write_json([])

    def changed_since_copy(self) -> list[str] | None:
        """Return top-level partitions changed since the last sync; None if never synced or after an overwrite."""
        return self._uncopied().read_json()

    def _changed(
        self,
        dirs: list[str],
        partitions: Partitions,
        transform: Transform,
        only: DataFrame | None,
    ) -> DataFrame:
        """Read ``partitions`` from ``dirs``, apply ``transform`` and prepare the result for writing."""
        existing_df = self._scan(_LIVE, dirs)
        guarded_partitioning = self._confined(partitions)
        if only is None or not dirs or not fits_broadcast(only):
            return self._balanced(transform(existing_df), guarded_partitioning)
        matched_df, unmatched_df = (
            filter_by_keys(existing_df, F.broadcast(only), how)
            for how in ("semi", "anti")
        )
        num_files = sum(
            1 + (self._root / directory).total_bytes() // _TARGET_FILE_BYTES
            for directory in dirs
        )
        transformed_df = self._balanced(transform(matched_df), guarded_partitioning)
        return (
            unmatched_df.coalesce(num_files)
            .withColumns(dict(self.partitioning))
            .union(transformed_df)
        )

    def _confined(self, partitions: Partitions) -> Partitioning:
        """Return partition expressions that fail the write instead of overwriting an unread partition."""
        labels = [label or NULL_PARTITION_VALUE for label in partitions]
        top_level_value = F.substring_index(self.label(), "/", 1)
        is_allowed = self.label().isin(labels) | top_level_value.isin(
            [label for label in labels if "/" not in label]
        )
        error_message = F.concat(
            F.lit("the change moves rows into other partitions: "), self.label()
        )
        name, expr = next(iter(self.partitioning.items()))
        guarded_expr = F.when(is_allowed, expr).otherwise(F.raise_error(error_message))
        return {**self.partitioning, name: guarded_expr}

    def _stage(self, partitioned_df: DataFrame, partitions: Partitions) -> list[str]:
        """Overwrite staging directories and return those that received rows, detected by new file names."""
        staging_root = self._root / _SPARE
        old_files = {
            directory: (staging_root / directory).children()
            for directory in self._folders(_SPARE, partitions)
        }
        self._writer(partitioned_df).save(
            staging_root.uri, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        return [
            directory
            for directory in self._folders(_SPARE, partitions)
            if directory not in old_files
            or (staging_root / directory).children().keys()
            != old_files[directory].keys()
        ]

    def _commit(
        self, change_id: str | None, dirs: list[str], moves: list[tuple]
    ) -> None:
        if (unsynced_partitions := self.changed_since_copy()) is not None:
            changed_partitions = (directory.partition("=")[2] for directory in dirs)
            self._uncopied().write_json(
                get_top_level_partitions([*unsynced_partitions, *changed_partitions])
            )
        intent = {"id": change_id, "moves": [move for move in moves if move[-1]]}
        self._intent().write_json(intent)
        self._move_in(intent)

    def _move_in(self, intent: dict) -> None:
        """Apply the directory moves recorded in ``intent``.

        Each step is resumable and is removed from the intent log before the next one starts.
        """
        root, moves = self._root, intent.get("moves", [])
        for step, (source, target, dirs) in enumerate(moves):
            if step:
                self._intent().write_json(intent | {"moves": moves[step:]})
            for directory in dirs:
                if (source_dir := root / (source + directory)).exists():
                    source_dir.move_to(root / (target + directory))
        if intent["id"]:
            (self._receipts() / intent["id"]).touch()
        self._intent().write_json(None)

    def _labels(self, prefix: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in (self._root / prefix).children()
            if "=" in name
        ]

    def _folders(self, prefix: str, partitions: Partitions) -> list[str]:
        """Return the existing leaf directories of ``partitions`` without listing any other partition."""
        top_level_col, *subpartition_cols = self.partitioning
        labels = {label or NULL_PARTITION_VALUE for label in partitions}
        root = self._root / prefix
        top_level_values = sorted(
            set(get_top_level_partitions(labels)) & set(self._labels(prefix))
        )
        if not subpartition_cols:
            return [f"{top_level_col}={value}" for value in top_level_values]
        return [
            f"{top_level_col}={value}/{name}"
            for value in top_level_values
            for name in sorted((root / f"{top_level_col}={value}").children())
            if value in labels or f"{value}/{name.partition('=')[2]}" in labels
        ]

    def _scan(self, prefix: str, dirs: list[str]) -> DataFrame:
        if not dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(
            *(f"{self.path}/{prefix}{directory}" for directory in dirs)
        )

    def _balanced(
        self, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Add partition columns and rebalance, so small partitions get one file and large ones span many tasks."""
        partitioned_df = df.select(*self.schema.names).withColumns(
            dict(partitioning or self.partitioning)
        )
        return partitioned_df.hint("rebalance", *self.partitioning)

    def _writer(self, partitioned_df: DataFrame) -> DataFrameWriter:
        return partitioned_df.write.format("parquet").partitionBy(*self.partitioning)

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _intent(self) -> Location:
        return self._root / "_last_change.json"

    def _uncopied(self) -> Location:
        return self._root / "_uncopied.json"

    def _receipts(self) -> Location:
        return self._root / "_applied"

    def _parked_receipts(self) -> Location:
        """Return the sibling directory that holds the commit markers during a full table overwrite."""
        return Location(self.spark, f"{self._root.uri}_applied")
