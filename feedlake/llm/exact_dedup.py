"""Exact deduplication using only built-in Spark functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. Documents are grouped by a 128-bit hash of the normalized text. Only those that share a hash
are re-read and compared byte by byte, so a hash collision cannot merge different texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    substring,
)

from feedlake.llm.lookups import broadcast_if_small, drop_null_doc_ids
from feedlake.operators.joins import salted_join
from feedlake.sources.scratch import materialize

HASH_BITS = 128

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def exact_duplicates(docs: DataFrame, hash_bits: int = HASH_BITS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the minimum ID in the duplicate group, and the digest is computed on normalized
    text. Null text is treated as empty, and texts are compared in full regardless of length.
    Repeated rows are each returned and counted. Rows with a null ID are dropped, and empty input
    produces empty output.
    """
    digests = _compute_digests(docs)
    candidate_ids = _find_candidate_ids(digests, hash_bits)
    unique_docs = digests.join(candidate_ids, "doc_id", "anti").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    candidates = materialize(
        docs.join(candidate_ids, "doc_id", "semi")
        .select("doc_id", _normalized_text().alias("content"))
        .withColumn("text_sha256", sha2("content", 256))
    )
    groups = candidates.groupBy("text_sha256", "content").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified = salted_join(candidates, groups, ["text_sha256", "content"], ["doc_id"])
    is_canonical = (col("doc_id") == col("keep_id")).alias("kept")
    labeled_docs = unique_docs.unionByName(verified.drop("content"))
    return labeled_docs.select(
        "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, hash_bits: int = HASH_BITS) -> DataFrame:
    """Return the rows ``exact_duplicates`` keeps, with all columns. Repeated rows appear once."""
    candidate_ids = _find_candidate_ids(_compute_digests(docs), hash_bits)
    # Both joins use identical inputs so that Spark can reuse the shuffle, if one is needed.
    valid_docs = drop_null_doc_ids(docs)
    is_candidate = docs["doc_id"] == candidate_ids["doc_id"]
    deduplicated = (
        valid_docs.join(candidate_ids, is_candidate, "semi")
        .groupBy(_normalized_text())
        .agg(min_by(struct("*"), "doc_id").alias("row"))
    )
    return valid_docs.join(candidate_ids, is_candidate, "anti").union(
        deduplicated.select("row.*")
    )


def _normalized_text() -> Column:
    return regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")


def _compute_digests(docs: DataFrame) -> DataFrame:
    digest = sha2(_normalized_text(), 256).alias("text_sha256")
    return materialize(drop_null_doc_ids(docs).select("doc_id", digest))


def _find_candidate_ids(digests: DataFrame, hash_bits: int) -> DataFrame:
    hashes = digests.select(
        "doc_id", substring("text_sha256", 1, hash_bits // 4).alias("hash")
    )
    duplicate_hashes = hashes.groupBy("hash").count().filter(col("count") > 1)
    candidates = salted_join(hashes, duplicate_hashes, ["hash"], ["doc_id"])
    return broadcast_if_small(candidates.select("doc_id").distinct())
