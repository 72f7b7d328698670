"""Column expressions for text processing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    """Cast the column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(col_name: str) -> Column:
    """Count the words in the column, returning 0 for null."""
    return F.regexp_count(text_or_empty(col_name), F.lit(WORD_PATTERN)).cast("long")
