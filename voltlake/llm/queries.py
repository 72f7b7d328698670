"""Named queries: functions of ``(spark, data_dir)`` that apply one operator to a whole table."""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import (
    chat,
    licenses,
    mixing,
    quality,
    recipe,
    sanitization,
    sharding,
    urls,
)
from voltlake.llm.decontamination import find_leaks
from voltlake.llm.detectors import DETECTORS
from voltlake.llm.frames import create_lookup_table
from voltlake.llm.license_templates import NAMING_PHRASES
from voltlake.llm.minhash import MinHashConfig
from voltlake.llm.near_duplicates import find_near_duplicates
from voltlake.llm.tables import read_table
from voltlake.llm.text import text_or_empty, word_count
from voltlake.llm.token_counts import count_tokens
from voltlake.sources.scratch import materialize

URL_RULES = (
    {"verdict": urls.ALLOW, "host": "com", "path": "/"},
    {"verdict": urls.BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": urls.ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": urls.BLOCK, "host": "net", "path": "/es/"},
    {"verdict": urls.BLOCK, "host": "net", "path": "/fr/"},
)
CONTEXT_TOKENS = 2048


def expected_sql(name: str) -> str:
    """Load the DuckDB reference SQL for query ``name``, covering the output SQL can express."""
    return (files("voltlake.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation from each participant's perspective, with the loss mask."""
    return chat.rotate_perspectives(
        read_table(spark, data_dir, "conversations"), speaker="role"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the training mix, including repeats."""
    documents = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    size = F.col("size")
    mix_plan = mixing.plan_mix(
        sizes_df,
        recipe.build_training_mix(sizes_df),
        size=size,
        priority=recipe.length_priority(size),
    )
    sampled_words = (size * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "probability",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text."""
    text_bytes = text_or_empty("text").cast("binary")
    manifest = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(manifest, recipe.NUM_SHARDS).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules = create_lookup_table(spark, URL_RULES, urls.RULE_SCHEMA)
    return urls.classify_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHashConfig(shingle_words=3, threshold=0.85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every benchmark passage that appears in a document."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. The ``base`` columns cover license-name matches."""

    def join_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices.label)), ",")

    notices = F.col("notices")
    name_matches = F.filter(
        notices, lambda notice: notice.template < len(NAMING_PHRASES)
    )
    return licenses.scan_licenses(
        _read_documents(spark, data_dir), keep_text=False
    ).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches.start).alias("first_word"),
        F.array_max(name_matches.start).alias("last_word"),
        join_labels(name_matches).alias("base_labels"),
        join_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices.score), F.lit(0.0)).alias("score"),
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer)
    return count_tokens(_read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. ``base_sha256`` hashes the entity spans, not the term spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    entity_spans = F.filter("spans", lambda s: s.kind != sanitization.TERM)
    return sanitization.find_disclosures(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        F.sha2(format_spans(entity_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and verdicts. ``base_failed`` flags short or repetitive documents."""
    documents = _read_documents(spark, data_dir)
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.evaluate_quality(
        documents, quality.plan_cascade(documents), report=metrics
    )
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * n_words
    )
    base_failed = (n_words < quality.MIN_WORDS) | is_repetitive
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )
