"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from voltlake.llm.text import WORD_PATTERN

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def make_arrow_table(records, schema):
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def table(spark, records, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_input_table(data_dir, name, records, schema=DOCUMENTS_SCHEMA):
    """Write tuples to the Parquet table ``name`` in ``data_dir`` and return the directory."""
    pq.write_table(make_arrow_table(records, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir, name, *columns):
    records = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [tuple(row[column] for column in columns) for row in records]


def generate_words(n_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    ]


def generate_text(n_words, seed):
    return " ".join(generate_words(n_words, seed))


def replace_random_words(text, n_replacements, seed):
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def uses_python_workers(plan):
    return re.search("Python|Pandas|InArrow|ExistingRDD", plan) is not None
