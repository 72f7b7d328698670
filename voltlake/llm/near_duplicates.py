"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact Jaccard verification.

Texts with identical shingle sets are deduplicated first. Those that share an LSH bucket with
another text are candidates, and only their shingle sets are materialized. Candidates that are close
in the bucket graph form a neighbourhood, which is split into blocks of bounded size. Tasks then
link them in two passes:

1. Within each block, adding the lowest-id member of each large bucket. This resolves all small
   neighbourhoods and connects even a very large cluster of near duplicates in linear time.
2. Across blocks, for bucket members still in different components. This finds all remaining links.

Each task compares only unconnected documents and returns a forest, so candidate pairs are never
materialized.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.components import connected_components
from voltlake.llm.frames import (
    Workspace,
    broadcast_if_small,
    pack_columns,
    unpack_columns,
    with_struct_fields,
    workspace,
)
from voltlake.llm.minhash import MinHashConfig
from voltlake.llm.tasks import apply_text_udf
from voltlake.session import get_shuffle_partitions
from voltlake.sources.scratch import materialize

BLOCK_SHINGLES = 500_000
_MIN_BLOCK_SIZE = 32
_LARGE_BUCKET_THRESHOLD = 32
# Per-document overhead of the bands and sketch in a block, measured in shingles.
_SIGNATURE_WEIGHT = 200
_EDGES_SCHEMA = "node long, root long"


def _compute_signature(config: MinHashConfig) -> Column:
    def build_signature(shingles: np.ndarray) -> tuple:
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            config.band_keys(shingles),
        )

    return apply_text_udf(
        "text",
        "n_shingles long, fingerprint binary, bands array<long>",
        lambda texts: [
            build_signature(shingles) for shingles in config.shingle_sets(texts)
        ],
    )


def _evidence(config: MinHashConfig) -> Column:
    def serialize_features(shingles: np.ndarray) -> tuple:
        arrays = config.band_keys(shingles), config.odd_sketch(shingles), shingles
        return tuple(array.tobytes() for array in arrays)

    return apply_text_udf(
        "text",
        "bands binary, sketch binary, shingles binary",
        lambda texts: [
            serialize_features(shingles) for shingles in config.shingle_sets(texts)
        ],
    )


def _merge_tile_components(config: MinHashConfig, tile: pa.Table) -> pa.Table:
    """Merge near-duplicate components in one tile, skipping pairs with the same non-zero side."""
    bands, sketches, shingle_sets = (
        [np.frombuffer(value, np.uint64) for value in tile[name].to_pylist()]
        for name in ("bands", "sketch", "shingles")
    )
    bands = np.stack(bands)
    sketches = np.stack(sketches)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(vocabulary), bool)
    sides = tile["side"].to_numpy()
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()

    for row in range(len(tile) - 1):
        should_compare = (labels != labels[row]) & (
            (sides != sides[row]) | (sides == 0)
        )
        candidates = row + np.flatnonzero(should_compare[row:])
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        candidates = candidates[
            config.sketches_agree(sketches[row], sketches[candidates])
        ]
        if not len(candidates):
            continue
        in_current_set[encoded_sets[row]] = True
        in_both = in_current_set[
            np.concatenate([encoded_sets[candidate] for candidate in candidates])
        ]
        in_current_set[encoded_sets[row]] = False
        intersection_sizes = np.add.reduceat(
            in_both, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matches = candidates[
            config.reaches_threshold(
                intersection_sizes, sizes[row] + sizes[candidates] - intersection_sizes
            )
        ]
        labels_to_merge = labels[np.append(matches, row)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()

    nodes, first_rows = np.unique(initial_labels, return_index=True)
    label_changed = labels[first_rows] != nodes
    return pa.table(
        {"node": nodes[label_changed], "root": labels[first_rows][label_changed]}
    )


class _CandidateLinker:
    """Links the candidates in ``members``, which has one row per candidate and shared bucket.

    ``documents`` must contain at least the candidates' texts and have no duplicate rows.
    """

    def __init__(
        self,
        ws: Workspace,
        documents: DataFrame,
        members: DataFrame,
        config: MinHashConfig,
        block_shingles: int,
    ):
        self._work = ws
        self._members = members
        self._resemblance = config
        self._block_shingles = block_shingles
        self._tasks = get_shuffle_partitions(documents.sparkSession)
        block_assignments = self._cut_into_blocks(
            self._neighbourhoods(), "neighbourhood", self._tasks
        )
        self._suspects = ws.table(block_assignments.drop("group_size"))
        self._suspect_lookup = broadcast_if_small(self._suspects)
        texts = documents.join(self._suspect_lookup, "doc_id", "semi")
        features = with_struct_fields(texts, _evidence(config)).drop("text")
        self._evidence = ws.table(features.filter(F.length("shingles") > 0))

    def components(self) -> DataFrame:
        initial_components = connected_components(
            self._work, self._links(self._seats_within_blocks())
        )
        unresolved = self._work.table(self._unsettled_members(initial_components))
        if unresolved.isEmpty():
            return initial_components
        cross_block_edges = self._links(self._seats_between_blocks(unresolved))
        return connected_components(
            self._work, initial_components.union(cross_block_edges)
        )

    def _neighbourhoods(self) -> DataFrame:
        """Key each candidate by the largest bucket of any document it shares a bucket with."""
        rank = F.shiftleft("size", 28) + F.pmod("bucket", 2**28)
        max_rank = F.max(rank).over(Window.partitionBy("doc_id")).alias("largest")
        bucket_labels = (
            self._members.select("bucket", max_rank).groupBy("bucket").max("largest")
        )
        labelled = self._members.join(
            self._work.lookup(bucket_labels.toDF("bucket", "name")), "bucket"
        )
        return labelled.groupBy("doc_id").agg(
            F.max("name").alias("neighbourhood"), F.max("weight").alias("weight")
        )

    def _oversized(
        self, candidates: DataFrame, group_col: str, parallelism: int
    ) -> DataFrame:
        """Find groups that must be split to fit a task or 1 / ``parallelism`` of the total load."""
        weight = F.sum("weight")
        total_weight = candidates.agg(F.sum("weight")).first()[0] or 1
        blocks_for_balance = F.least(
            weight * parallelism / total_weight, F.count("*") / _MIN_BLOCK_SIZE
        )
        n_blocks = F.ceil(
            F.greatest(weight / self._block_shingles, blocks_for_balance)
        ).alias("blocks")
        groups = candidates.groupBy(group_col).agg(
            n_blocks, F.count("*").alias("group_size")
        )
        return self._work.lookup(groups.filter(F.col("blocks") > 1))

    def _cut_into_blocks(
        self, candidates: DataFrame, group_col: str, parallelism: int
    ) -> DataFrame:
        materialized = self._work.table(candidates)
        block = F.xxhash64(group_col, F.pmod(F.xxhash64("doc_id"), "blocks")).alias(
            "block"
        )
        with_block_counts = materialized.join(
            self._oversized(materialized, group_col, parallelism), group_col, "left"
        )
        return with_block_counts.select(*candidates.columns, block, "group_size")

    def _links(self, tile_assignments: DataFrame) -> DataFrame:
        """Compare the documents assigned to each tile and return the resulting edges."""
        config = self._resemblance
        tiles = (
            tile_assignments.distinct().join(self._evidence, "doc_id").groupBy("tile")
        )
        return tiles.applyInArrow(
            lambda tile: _merge_tile_components(config, tile), _EDGES_SCHEMA
        )

    def _seats_within_blocks(self) -> DataFrame:
        large_bucket_members = self._members.filter(
            F.col("size") >= _LARGE_BUCKET_THRESHOLD
        )
        representatives = large_bucket_members.join(
            self._suspect_lookup, "doc_id"
        ).select("block", "first_id")
        tile_assignments = (
            self._suspects.select("block", "doc_id")
            .union(representatives)
            .toDF("tile", "doc_id")
        )
        return tile_assignments.withColumns(
            {"component": F.col("doc_id"), "side": F.lit(0)}
        )

    def _unsettled_members(self, components: DataFrame) -> DataFrame:
        """Return the members of buckets that still span multiple blocks and multiple components."""
        members = (
            self._members.select("bucket", "size", "doc_id")
            .join(self._suspect_lookup, "doc_id")
            .join(
                broadcast_if_small(components).toDF("doc_id", "component"),
                "doc_id",
                "left",
            )
            .withColumn("component", F.coalesce("component", "doc_id"))
        )
        is_unresolved = (F.min("block") != F.max("block")) & (
            F.min("component") != F.max("component")
        )
        unresolved_buckets = (
            members.groupBy("bucket")
            .agg(is_unresolved.alias("is_open"))
            .filter("is_open")
        )
        return members.join(self._work.lookup(unresolved_buckets), "bucket", "semi")

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Return the block pairs whose members in a shared bucket span multiple components.

        Joining by group (``party``) before block avoids pairing the blocks of one large component.
        """
        bucket_blocks = self._work.table(
            members.groupBy("bucket", "party", "block", "roster").agg(
                F.min("component").alias("lowest"), F.max("component").alias("highest")
            )
        )
        other_blocks = bucket_blocks.withColumnsRenamed(
            {"party": "other_party", "block": "other_block"}
        )
        bounds = F.min("lowest").alias("floor"), F.max("highest").alias("ceiling")
        spans_components = F.least("lowest", "floor") < F.greatest("highest", "ceiling")
        pairs, join_keys = bucket_blocks, ["bucket"]
        for level in ("other_party", "other_block"):
            component_ranges = self._work.lookup(
                other_blocks.groupBy(*join_keys, level).agg(*bounds)
            )
            pairs = (
                pairs.join(component_ranges, join_keys)
                .filter(spans_components)
                .drop("floor", "ceiling")
            )
            join_keys.append(level)
        return pairs

    def _seats_between_blocks(self, unresolved: DataFrame) -> DataFrame:
        """Assign documents to tiles that pair blocks with different components in a shared bucket.

        Blocks are reassigned by group (``party``). A component too large for one block is its own
        group, whose blocks need no comparison with each other. The rest of a neighbourhood forms
        one mixed group.
        """
        # This many blocks yields about one block pair per task.
        target_blocks = math.isqrt(2 * self._tasks)
        candidate_rows = unresolved.select(
            "doc_id", "weight", "neighbourhood", "component"
        )
        candidates = self._work.table(candidate_rows.distinct())
        large_components = self._oversized(candidates, "component", target_blocks)
        is_mixed = F.isnull("blocks")
        group_key = F.when(is_mixed, F.xxhash64("neighbourhood")).otherwise(
            F.col("component")
        )
        group_assignments = candidates.join(
            large_components, "component", "left"
        ).select("doc_id", "component", "weight", group_key.alias("party"))
        blocks = self._work.table(
            self._cut_into_blocks(group_assignments, "party", target_blocks)
        )

        # Compare whole blocks if a bucket is large relative to its group, else only its members.
        is_small_bucket = F.col("size") < F.greatest(
            F.col("group_size") / 64, F.lit(_LARGE_BUCKET_THRESHOLD)
        )
        members = (
            unresolved.select("bucket", "size", "doc_id")
            .join(broadcast_if_small(blocks), "doc_id")
            .withColumn(
                "roster", F.xxhash64("block", F.when(is_small_bucket, F.col("bucket")))
            )
        )
        comparisons = self._meetings(members).select("roster", "other_block").distinct()
        block_members = blocks.select(
            F.xxhash64("block"), "doc_id", "component", "block"
        )
        small_bucket_members = members.filter(is_small_bucket).select(
            "roster", "doc_id", "component", "block"
        )
        doc_block_pairs = small_bucket_members.union(block_members).join(
            self._work.lookup(comparisons), "roster"
        )

        block = F.col("block")
        other_block = F.col("other_block")
        return doc_block_pairs.select(
            F.xxhash64(
                F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            "doc_id",
            "component",
            F.when(block < other_block, 1)
            .when(block > other_block, 2)
            .otherwise(0)
            .alias("side"),
        )


def _find_bucket_members(ws: Workspace, signatures: DataFrame) -> DataFrame:
    weight = (F.col("n_shingles") + _SIGNATURE_WEIGHT).alias("weight")
    members = signatures.select("doc_id", weight, F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first_id")
    )
    return ws.table(
        members.join(ws.lookup(buckets.filter(F.col("size") > 1)), "bucket")
    )


def _drop_exact_duplicates(
    ws: Workspace, texts: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Deduplicate rows with a non-null id, shuffling only the texts of duplicated ids."""
    id_counts = signatures.filter(F.isnotnull("doc_id")).groupBy("doc_id").count()
    duplicate_ids = ws.table(id_counts.filter(F.col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return texts
    ids = broadcast_if_small(duplicate_ids)
    return texts.join(ids, "doc_id", "anti").union(
        texts.join(ids, "doc_id", "semi").distinct()
    )


def find_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component of near duplicates, and that
    document is the one kept. Words are split on ASCII whitespace and compared ignoring ASCII case.
    ``block_shingles`` limits the work per task and does not affect the result.

    A ``text`` that is null or has no words has no shingles and matches nothing. Duplicate rows get
    the same result, and an id that is the smallest for two different texts merges their components.
    A row with a null id matches nothing, has a null component and is kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with workspace() as ws:
        signatures = ws.table(
            with_struct_fields(texts, _compute_signature(config)).drop("text")
        )
        is_linkable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        unique_signatures = ws.table(
            signatures.filter(is_linkable)
            .groupBy("fingerprint", "n_shingles", "bands")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        members = _find_bucket_members(ws, unique_signatures)
        deduplicated = _drop_exact_duplicates(ws, texts, signatures)
        roots = _CandidateLinker(
            ws, deduplicated, members, config, block_shingles
        ).components()

        clustered = unique_signatures.join(
            broadcast_if_small(roots).toDF("doc_id", "root"), "doc_id", "left"
        ).filter((F.col("copies") > 1) | F.isnotnull("root"))
        fingerprint_roots = clustered.select(
            "fingerprint", F.coalesce("root", "doc_id").alias("root")
        )
        labelled = signatures.join(ws.lookup(fingerprint_roots), "fingerprint", "left")
        component = F.when(is_linkable, F.coalesce("root", "doc_id")).otherwise(
            F.col("doc_id")
        )
        return materialize(
            labelled.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the original rows whose id :func:`find_near_duplicates` marks as kept.

    Rows are also deduplicated by id and text. All rows with a null id are retained.
    """
    results_by_id = find_near_duplicates(documents, config).groupBy("doc_id")
    duplicate_ids = materialize(
        results_by_id.agg(
            F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
        ).filter(F.isnotnull("doc_id") & (~F.col("kept") | (F.col("rows") > 1)))
    )
    flagged = pack_columns(documents, doc_id=F.col("doc_id")).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left"
    )
    retained_rows = flagged.filter(F.isnull("kept")).select("row")
    if not duplicate_ids.filter("kept").isEmpty():
        duplicate_rows = flagged.filter("kept").select("doc_id", "row.text", "row")
        retained_rows = retained_rows.union(
            duplicate_rows.dropDuplicates(["doc_id", "text"]).select("row")
        )
    return unpack_columns(retained_rows)
