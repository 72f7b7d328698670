"""Audits of the raw topic: layer reconciliation, offset gaps, partition skew and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.functions import json_text
from voltlake.functions.columns import all_of, evaluate_once, integer_divide
from voltlake.functions.times import HOUR, floor_time, parse_iso_timestamp
from voltlake.operators.cleaning import DEFAULT_CHECKS, RangeChecks
from voltlake.operators.messages import message_text, parse_messages
from voltlake.operators.sequences import SequenceSpec, with_neighbours
from voltlake.sources.scratch import materialize

OFFSETS_PER_BLOCK = 250_000


def reconcile_layers(
    messages_df: DataFrame, checks: RangeChecks = DEFAULT_CHECKS
) -> DataFrame:
    """Count messages that are blank, rejected or accepted into Silver, per topic partition and hour.

    ``untimed_rows`` and ``unowned_rows`` count the Silver rows that Gold groups under a null minute
    and a null vehicle id, respectively.
    """
    fields = [
        *schemas.ENVELOPE_SCHEMA.names,
        *(f"payload.{name}" for name in schemas.PAYLOAD_SCHEMA.names),
    ]
    is_valid = checks.passed()
    blank_count = F.count_if(all_of(F.col(name).isNull() for name in fields))
    silver_count = F.count_if(is_valid)
    return (
        parse_messages(
            messages_df, "msg_partition", floor_time("msg_ts", HOUR).alias("hour_ts")
        )
        .groupBy("msg_partition", "hour_ts")
        .agg(
            F.count("*").alias("messages"),
            blank_count.alias("blank_rows"),
            (F.count("*") - blank_count - silver_count).alias("rejected_rows"),
            silver_count.alias("silver_rows"),
            F.count_if(is_valid & parse_iso_timestamp("event_time").isNull()).alias(
                "untimed_rows"
            ),
            F.count_if(is_valid & F.col("vehicle_id").isNull()).alias("unowned_rows"),
        )
    )


def find_offset_gaps(
    messages_df: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find missing offset ranges per topic partition, with the timestamps before and after each."""
    offset = F.col("msg_offset")
    previous_offset = F.col("previous.msg_offset")
    offset_spec = SequenceSpec(
        ["msg_partition"], "msg_offset", integer_divide(offset, offsets_per_block)
    )
    offsets_df = messages_df.select("msg_partition", "msg_offset", "msg_ts")
    return with_neighbours(
        offsets_df, offset_spec, keep=offset - previous_offset > 1
    ).select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        F.col("previous.msg_ts").alias("ts_before"),
        F.col("msg_ts").alias("ts_after"),
    )


def compute_partition_skew(messages_df: DataFrame) -> DataFrame:
    """Compute the topic's hourly volume and partition skew.

    ``imbalance`` is the ratio of the busiest partition's load to the mean load across all
    partitions ever seen. That partition is the bottleneck for a consumer with one task per partition.
    """
    partition_stats_df = materialize(
        messages_df.groupBy(
            floor_time("msg_ts", HOUR).alias("hour_ts"), "msg_partition"
        ).agg(
            F.count("*").alias("sent"),
            F.sum(F.octet_length("msg_value")).alias("bytes"),
        )
    )
    num_partitions = partition_stats_df.select("msg_partition").distinct().count()
    busiest_partition = F.min_by(
        "msg_partition", F.struct(-F.col("sent"), "msg_partition")
    )
    busiest_share = F.max("sent") / F.sum("sent")
    return partition_stats_df.groupBy("hour_ts").agg(
        F.sum("sent").alias("messages"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("value_bytes"),
        F.count("*").alias("active_partitions"),
        busiest_partition.alias("busiest_partition"),
        busiest_share.alias("busiest_share"),
        (busiest_share * num_partitions).alias("imbalance"),
    )


def _describe_fields(scope: str, fields: Column) -> Column:
    return F.transform(
        fields,
        lambda field: F.struct(
            F.lit(scope).alias("scope"),
            field["name"].alias("field_name"),
            json_text.token_type(field["token"]).alias("json_type"),
        ),
    )


def _infer_message_schema(fields: Column) -> Column:
    """Return the names and types of a message's top-level fields, then of its payload fields."""
    payloads = F.filter(
        fields,
        lambda field: (field["name"] == "payload")
        & (json_text.token_type(field["token"]) == "object"),
    )
    payload_fields = F.flatten(
        F.transform(payloads, lambda field: json_text.all_field_tokens(field["token"]))
    )
    return F.concat(
        _describe_fields("message", fields), _describe_fields("payload", payload_fields)
    )


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """List every observed field name and JSON type, and whether the schema declares the name.

    Messages are first grouped by JSON outline, so that only distinct outlines are parsed.
    """
    outline = F.col("outline")
    field_name = F.col("field_name")
    outlines_df = messages_df.groupBy(
        json_text.outline(message_text()).alias("outline")
    ).agg(
        F.count("*").alias("messages"),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
    )
    inferred_schema = evaluate_once(
        json_text.all_field_tokens(json_text.tag_strings(outline)),
        _infer_message_schema,
    )
    is_declared = F.when(
        F.col("scope") == "message", field_name.isin(schemas.BRONZE_SCHEMA.names)
    ).otherwise(field_name.isin(schemas.PAYLOAD_SCHEMA.names))
    return (
        outlines_df.select(
            "*", F.inline(F.when(json_text.is_object(outline), inferred_schema))
        )
        .groupBy("scope", "field_name", "json_type")
        .agg(
            is_declared.alias("declared"),
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
