"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedlake.sources.datasets import create_inline_table

DOCUMENT_SCHEMA = {"doc_id": "BIGINT", "text": "STRING"}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """cell class component_id content count group_size hash host ids is_gap keep keep_id
    kept key label license lines matches n_lines n_shingles n_tokens offset place rank row rule
    score sequence_id size text_sha256 verdict _salt""".split()


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a multi-partition DataFrame with conflicting columns from a dict or (ID, text) pairs."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return with_conflicting_columns(
        create_inline_table(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns]
    return df.select("*", *(lit("clash").alias(name) for name in names))


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random pseudo-words, most of which occur only once in a corpus."""
    syllables = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the word list with random substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + 1] = words(rng, rng.randrange(3))
    return edited
