"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first stage drops null and empty texts, and the second drops duplicate rows. Long texts are never
truncated, nulls in other columns pass through, and empty input produces empty output. Extra columns
are preserved, except that the last stage overwrites any named ``shard`` or ``slot``.

Submit this file with two arguments: the directory containing ``documents.parquet`` and
``benchmark.parquet``, and a new output directory for the shards.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from voltlake.llm import quality, recipe
from voltlake.llm.decontamination import drop_contaminated
from voltlake.llm.mixing import mix_sources
from voltlake.llm.near_duplicates import drop_near_duplicates
from voltlake.llm.sharding import shuffle_into_shards, write_shards
from voltlake.llm.tables import read_table
from voltlake.llm.text import word_count
from voltlake.session import build_session
from voltlake.sources.scratch import materialize, materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs, quality.plan_cascade(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group, plus any with a null ID or no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    n_words = word_count("text")
    return mix_sources(
        docs,
        recipe.build_training_mix(docs),
        size=n_words,
        priority=recipe.length_priority(n_words),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a random ``shard`` and ``slot`` to every row, including nulls and duplicates."""
    return shuffle_into_shards(docs, recipe.NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet.

    Each intermediate table is deleted as soon as the next is written. Only the final one is kept.
    """
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as previous_stack:
        for stage in intermediate_stages:
            with ExitStack() as current_stack:
                docs = current_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and the benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
