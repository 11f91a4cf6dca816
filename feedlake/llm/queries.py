"""Named queries over a corpus directory. Each applies one operator to an entire table."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, try_element_at

from feedlake.llm import bpe, line_dedup, packing, url_filter, vector_search
from feedlake.llm.exact_dedup import exact_duplicates
from feedlake.llm.jaccard_join import near_duplicate_classes
from feedlake.llm.parity_sketch import Similarity
from feedlake.llm.quality import QualityModel, fit_quality
from feedlake.llm.tables import read_table
from feedlake.llm.toxicity import ToxicityModel, fit_toxicity
from feedlake.llm.training import in_fold
from feedlake.llm.vocabulary import load_vocabulary

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=4, threshold=Fraction(85, 100))
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

# Decision threshold and holdout fold (ids excluded from training) for each classifier.
QUALITY_THRESHOLD = 0.5
QUALITY_HOLDOUT = {"remainder": 1, "folds": 3}
TOXICITY_THRESHOLD = 0.3
TOXICITY_HOLDOUT = {"remainder": 2, "folds": 4}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model with a third of the labels held out, and score every document."""
    score = train_quality_model(spark, data_dir).score(col("text"))
    docs = read_table(spark, data_dir, "documents")
    return _predict_holdout(docs, in_fold(**QUALITY_HOLDOUT), score, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model with a quarter of the labels held out, and score every document."""
    score = train_toxicity_model(spark, data_dir).score(col("text"))
    docs = read_table(spark, data_dir, "documents")
    return _predict_holdout(
        docs, in_fold(**TOXICITY_HOLDOUT), score, TOXICITY_THRESHOLD
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return vector_search.search(vector_search.build_index(vectors), queries, k=10)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to its aliases' rules."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.apply_url_rules(
        pages, url_filter.build_rule_table(spark, URL_RULES)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document and return the SHA-256 of each deduplicated text."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = line_dedup.apply_keep_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs)
    )
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning both digests and the tokens' character coverage."""
    vocabulary = load_vocabulary("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, offsets=True
    )
    chars_covered = coalesce(try_element_at("ends", lit(-1)), lit(0)).alias(
        "chars_covered"
    )
    summary = encoded.select(
        "doc_id", "n_tokens", "ids", sha2("ids", 256).alias("ids_sha256"), chars_covered
    )
    decoded_sha256 = sha2("bytes", 256).alias("decoded_sha256")
    decoded = bpe.decode(summary, vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", decoded_sha256, "chars_covered"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates linked by Jaccard similarity >= 0.85 over four-word shingles."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's placement."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk with its token checksum, assigned sequence and offset."""
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    chunks = packing.tokenize_and_chunk(
        docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    summaries = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_best_fit(summaries, SEQUENCE_TOKENS)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier on the corpus's quality labels, excluding the holdout fold."""
    labels = _read_training_labels(
        spark, data_dir, "quality", in_fold(**QUALITY_HOLDOUT)
    )
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a classifier on the corpus's toxicity labels, excluding the holdout fold."""
    labels = _read_training_labels(
        spark, data_dir, "toxic", in_fold(**TOXICITY_HOLDOUT)
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_holdout).select("doc_id", col(label_col).alias("label"))


def _predict_holdout(
    docs: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
