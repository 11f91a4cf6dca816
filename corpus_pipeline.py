"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder. The classifiers
are trained on that folder's labelled documents and score the given ``docs``. Every stage except
the last returns a subset of ``docs`` with its rows unchanged. Null text is treated as empty.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlake.llm import queries
from feedlake.llm.exact_dedup import drop_exact_duplicates
from feedlake.llm.jaccard_join import drop_near_duplicates
from feedlake.llm.tables import read_table
from feedlake.session import build_session
from feedlake.sources.scratch import passing_scratch, create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score below the quality threshold. Rows are scored independently."""
    score = queries.train_quality_model(spark, sf_dir).score(col("text"))
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score at or above the toxicity threshold. Rows are scored independently."""
    score = queries.train_toxicity_model(spark, sf_dir).score(col("text"))
    return docs.filter(score < queries.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Drop null ids."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster.

    Texts match at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts without
    words never match and are kept. Null ids are dropped, and repeated ids are deduplicated.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. An empty text yields only its end token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with passing_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
