"""Train classifiers on size-limited samples of labelled documents, and score text with them."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from feedlake.llm.tasks import map_batches, release_memory
from feedlake.llm.texts import iter_row_slices
from feedlake.operators.ranking import top_n_per_group
from feedlake.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum training sample size, split evenly between the two labels."""

    documents: int = 8_000
    text_bytes: int = 16 << 20


def in_fold(remainder: int, folds: int) -> Column:
    """Test ``crc32(doc_id) % folds == remainder``, hashing the id as a string. False if null."""
    checksum = crc32(col("doc_id").cast("string"))
    return (checksum % folds).eqNullSafe(remainder)


def sample_labelled_docs(
    docs: DataFrame, text: Column, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Sample full texts, stratified by label. ``labels`` has a ``doc_id`` and a 0/1 ``label``.

    Documents are selected in id hash order, so the sample is deterministic regardless of
    partitioning. Null ids and labels are ignored, and duplicate ids are reduced to their highest
    label. Texts are also deduplicated within each label, and any single text that exceeds the
    per-label byte limit is skipped.
    """
    bytes_per_label = limit.text_bytes // 2
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_ids = broadcast(
        _sample_by_lowest_hash(materialize(valid_labels), limit.documents // 2)
    )
    texts = materialize(
        docs.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .groupBy("label", "place")
        .agg(F.min(text).alias("text"))
        .groupBy("label", "text")
        .agg(F.min("place").alias("place"))
        .withColumn("size", octet_length("text"))
        .filter(col("size") <= bytes_per_label)
    )
    running_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("place"))
    within_limit = texts.select("label", "place", running_bytes.alias("so_far")).filter(
        f"so_far <= {bytes_per_label}"
    )
    return texts.join(broadcast(within_limit), ["label", "place"], "semi").drop("size")


def fit_on_sample(
    sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], tuple]
) -> tuple:
    """Run ``fit(texts, labels)`` on ``sample_labelled_docs`` output and collect the parameters.

    Online learning is sequential, so it runs in a single task. The sample limit bounds its input.
    """
    schema = pa.schema({"place": pa.int32(), "label": pa.int32(), "text": pa.binary()})

    def fit_batches(batches: Iterable[pa.RecordBatch]) -> tuple:
        table = pa.Table.from_batches((batch.cast(schema) for batch in batches), schema)
        table = table.sort_by([("place", "ascending"), ("label", "ascending")])
        return tuple(fit(table["text"].combine_chunks(), table["label"].to_numpy()))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"pickled": [pickle.dumps(fit_batches(batches))]})

    results = map_batches(
        sample.select(*schema.names).coalesce(1), fit_partition, "pickled BINARY"
    ).collect()
    return pickle.loads(results[0].pickled) if results else fit_batches([])


def score_text(predict_proba: Callable[[pa.Array], np.ndarray], text: Column) -> Column:
    """Score a text column with an Arrow UDF. The model is serialised in the task closure."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_row_slices(texts):
                yield pa.array(predict_proba(texts[row_slice]), pa.float64())
        release_memory()

    return score(text)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _sample_by_lowest_hash(labels: DataFrame, n: int) -> DataFrame:
    """Select the ``n`` lowest id hashes per label, prefiltering to about 2n before the shuffle."""
    hash_fraction = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    counts = dict(labels.groupBy("label").count().collect())
    label_count = when(col("label") == 1, counts.get(1, 0)).otherwise(counts.get(0, 0))
    candidates = labels.filter(hash_fraction * label_count <= 2 * n + 100)
    return top_n_per_group(candidates, ["label"], [hash_fraction, "doc_id"], n)
