"""URL filtering by hashed host suffixes and path prefixes.

Each URL is expanded into every expression a rule could match: a host suffix followed by a path
prefix. Expressions are equi-joined to rules on a SHA-256 prefix, matches are verified against the
full digest, and the longest matching rule determines the verdict.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm import frames
from voltlake.llm.text import ascii_lower, text_or_empty
from voltlake.operators.joins import join_lookup
from voltlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _with_hash_prefix(
    df: DataFrame, input_col: str, digest_col: str, prefix_bytes: int
) -> DataFrame:
    with_digest = df.withColumn(digest_col, F.unhex(F.sha2(input_col, 256)))
    prefix = F.conv(F.hex(F.substring(digest_col, 1, prefix_bytes)), 16, 10).cast(
        "long"
    )
    return with_digest.withColumn("prefix", prefix)


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate and hash the valid rules. A greater ``ruling`` value takes precedence."""
    host, path = F.col("host"), F.col("path")
    valid_rules = rules.select(
        ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    ).filter(
        host.rlike(r"\A[^/?#]+\z")
        & ((path == "") | path.startswith("/"))
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    distinct_rules = valid_rules.groupBy("host", "path").agg(verdict.alias("verdict"))
    rule_expressions = distinct_rules.withColumn("rule", F.concat(host, path))
    lengths = F.length("rule").alias("length"), F.length(host).alias("host_length")
    return _with_hash_prefix(
        rule_expressions, "rule", "rule_digest", prefix_bytes
    ).select(
        "prefix",
        "rule_digest",
        F.struct(*lengths, "rule", "verdict").alias("ruling"),
        F.size(F.split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
    )


def _expand_url_expressions(
    urls: DataFrame, index: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Explode each URL into hashed combinations of host suffix and path prefix.

    Only label counts and path lengths that occur in the rules are used, since no others can match.
    Each URL also gets one null expression, which matches nothing and represents the original row.
    """
    rule_sizes = index.agg(
        F.collect_set("host_labels"), F.collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )

    def get_host_suffix(num_labels: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -num_labels
        )

    host_suffixes = F.array_distinct(F.transform(label_counts, get_host_suffix))
    path_prefixes = F.array_distinct(
        F.transform(path_lengths, lambda n: F.left("path", n))
    )
    combinations = F.transform(
        host_suffixes,
        lambda host: F.transform(path_prefixes, lambda path: F.concat(host, path)),
    )
    expressions = F.array_prepend(F.flatten(combinations), F.lit(None).cast("string"))
    exploded = urls.withColumn("expression", F.explode(expressions))
    hashed = _with_hash_prefix(exploded, "expression", "digest", prefix_bytes)
    return hashed.select(*urls.columns, "prefix", "digest")


def _join_on_prefix(urls: DataFrame, index: DataFrame, prefix_bytes: int) -> DataFrame:
    """Join URL expressions to rules on hash prefix, keeping one null-``digest`` row per input row.

    A small rule index is broadcast. A large one is filtered to the prefixes in use, and hot keys
    are salted. That path reads the URLs three times, so they are materialized first.
    """
    entries = index.select("prefix", "rule_digest", "ruling")
    if frames.is_broadcastable(entries):
        return _expand_url_expressions(urls, index, prefix_bytes).join(
            F.broadcast(entries), "prefix", "left"
        )
    materialized_urls = materialize(urls)
    expressions = _expand_url_expressions(
        materialized_urls, index, prefix_bytes
    ).filter(F.isnotnull("prefix"))
    used_rules = materialize(
        entries.join(expressions.groupBy("prefix").count(), "prefix")
    )
    matches = join_lookup(
        expressions, used_rules, ["prefix"], "count", frames.MAX_LOOKUP_BYTES
    )
    return matches.unionByName(materialized_urls, allowMissingColumns=True)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    keep: Sequence[str] = ("page_id",),
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each row's ``keep`` columns with the host, path, rule and verdict for its ``url``.

    The host follows the first ``://`` and is lowercased; the path ends before ``?`` or ``#``.
    Both are empty for a null URL or one without ``://``. A rule (``host``, ``path``, ``verdict``)
    matches its host and all subdomains when the URL's path starts with the rule's path. The longest
    rule wins, with ties going to the longer host and then to ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Duplicate rows are preserved.

    A rule with a null path matches every path. Rules are ignored if they have no host, a verdict
    other than ``allow`` or ``block``, or a non-empty path without a leading slash.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("a hash prefix has 1 to 7 bytes")
    index = materialize(_build_rule_index(rules, prefix_bytes))
    url = text_or_empty("url")
    urls = pages.select(
        F.struct(*keep).alias("row"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.spark_partition_id().alias("task"),
    )
    is_input_row = F.isnull("digest")
    is_match = F.col("digest") == F.col("rule_digest")
    # Aggregate matches back onto their input rows. Duplicates are counted per input partition to
    # avoid skew: neither a popular URL nor a heavily duplicated row ends up in a single group.
    classified = (
        _join_on_prefix(urls, index, prefix_bytes)
        .filter(is_input_row | is_match)
        .groupBy(*urls.columns)
        .agg(F.count_if(is_input_row).alias("times"), F.max("ruling").alias("ruling"))
    )
    return frames.unpack_columns(
        frames.replicate_rows(classified, F.col("times")),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("ruling.rule"),
        verdict=F.coalesce("ruling.verdict", F.lit(default)),
    )
