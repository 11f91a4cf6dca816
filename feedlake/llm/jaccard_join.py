"""Exact Jaccard self-join on word shingles, and near-duplicate clustering based on it.

``build_candidate_cells`` groups candidate documents into cells. This module verifies each cell in
tiles of bounded size, first by the Hamming distance of the sketches and then on the shingle sets.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedlake.llm.components import min_id_components
from feedlake.llm.jaccard_cells import build_candidate_cells
from feedlake.llm.lookups import broadcast_if_small, drop_null_doc_ids
from feedlake.llm.parity_sketch import Similarity
from feedlake.llm.tasks import map_batches
from feedlake.llm.texts import as_bytes
from feedlake.sources.scratch import materialize

BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1 << 20

_TILE = ["cell", "probe_block", "other_block"]
_LINKS_PER_BATCH = 10_000


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum ID).

    Links are transitive and the similarity threshold is inclusive. Texts that are null or have no
    words never match, and texts are compared in full regardless of length. Rows that share an ID
    are treated as one document with the union of their links. Rows with a null ID are dropped, and
    empty input produces empty output.

    Oversized cells are split into blocks that each include the leader, which connects a large group
    of near-duplicates in linear time. Members still outside the cell's largest cluster are then
    compared with all other members, so only pairs already in the same cluster are skipped.
    """
    cells = build_candidate_cells(docs, similarity)

    def find_spanning_links(tiles: DataFrame) -> DataFrame:
        return _find_tile_links(tiles, cells.sets, similarity, merge=True).drop(
            "jaccard"
        )

    num_blocks = _required_block_count(lit(True), block_documents).alias("blocks")
    oversized_cells = broadcast_if_small(
        cells.members.groupBy("cell").agg(num_blocks).filter("blocks > 1")
    )
    clusters = _label_components(
        cells.copies.union(
            find_spanning_links(_assign_blocks(cells.members, oversized_cells))
        )
    )
    if not oversized_cells.isEmpty():
        flagged_members = _flag_outsiders(
            cells.members.join(oversized_cells, "cell", "semi"), clusters
        )
        extra_links = materialize(
            find_spanning_links(_build_outsider_tiles(flagged_members, block_documents))
        )
        if not extra_links.isEmpty():
            clusters = _label_components(clusters.union(extra_links))
    return cells.sizes.join(clusters, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return all similar pairs of shingle sets as IDs ``one`` < ``other``, with their ``jaccard``.

    Each distinct set is represented by its minimum ID, and its duplicates are paired only with that
    ID. Edge cases are handled as in ``near_duplicate_classes``. The number of pairs is quadratic in
    the size of a near-duplicate group, so prefer that function when cluster labels are enough.
    """
    cells = build_candidate_cells(docs, similarity)
    singletons = cells.members.withColumns(
        {"class": col("doc_id"), "is_outsider": lit(True)}
    )
    links = _find_tile_links(
        _build_outsider_tiles(singletons, block_documents),
        cells.sets,
        similarity,
        merge=False,
    )
    distinct_pairs = links.groupBy("one", "other").agg(
        F.max("jaccard").alias("jaccard")
    )
    return distinct_pairs.union(
        cells.copies.select("original_id", "doc_id", lit(1.0)).distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the row with the minimum ID from each ``near_duplicate_classes`` cluster, unchanged.

    If several rows share that ID, the one whose text sorts first is kept.
    """
    is_canonical = col("doc_id") == col("component_id")
    duplicate_ids = broadcast_if_small(
        near_duplicate_classes(docs, similarity)
        .groupBy("doc_id", "component_id")
        .count()
        .filter(~is_canonical | (col("count") > 1))
    )
    rows = drop_null_doc_ids(docs).select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids, "doc_id", "anti")
    if not (tied_ids := duplicate_ids.filter(is_canonical)).isEmpty():
        first_row = min_by("row", as_bytes(col("row.text")))
        deduplicated = deduplicated.union(
            rows.join(tied_ids, "doc_id", "semi").groupBy("doc_id").agg(first_row)
        )
    return deduplicated.select("row.*")


def _required_block_count(condition: Column, block_documents: int) -> Column:
    """Return an aggregate for the number of blocks needed by members matching ``condition``."""
    block_fraction = greatest(
        col("n_shingles") / BLOCK_SHINGLES, lit(1 / block_documents)
    )
    return ceil(F.sum(when(condition, least(block_fraction, lit(1.0))).otherwise(0)))


def _assign_blocks(members: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Hash each member to one block of its cell, and replicate the leader to every block."""
    num_blocks = coalesce("blocks", lit(1))
    is_leader = col("doc_id") == col("cell")
    hashed_block = array(pmod(xxhash64("cell", "doc_id"), num_blocks))
    block_ids = when(is_leader, sequence(lit(0), num_blocks - 1)).otherwise(
        hashed_block
    )
    return (
        members.join(oversized_cells, "cell", "left")
        .select("cell", "doc_id", explode(block_ids).alias("probe_block"))
        .withColumns(
            {
                "other_block": col("probe_block"),
                "class": col("doc_id"),
                "probes": lit(True),
            }
        )
    )


def _flag_outsiders(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add ``class`` (the cluster ID) and ``is_outsider`` (not in the cell's largest cluster)."""
    cluster_id = coalesce("component_id", "doc_id")
    labeled = materialize(
        members.join(clusters, "doc_id", "left").withColumn("class", cluster_id)
    )
    largest = max_by("class", struct("count", "class")).alias("main")
    largest_clusters = (
        labeled.groupBy("cell", "class").count().groupBy("cell").agg(largest)
    )
    return labeled.join(broadcast_if_small(largest_clusters), "cell").withColumn(
        "is_outsider", col("class") != col("main")
    )


def _build_outsider_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles that pair each outsider with every other member of its cell exactly once.

    Within a cell, outsider blocks are numbered first, followed by those of the remaining members.
    """
    is_outsider = col("is_outsider")
    block_counts = members.groupBy("cell").agg(
        _required_block_count(is_outsider, block_documents).alias("outer"),
        _required_block_count(~is_outsider, block_documents).alias("inner"),
    )
    outer, inner, block, partner = map(col, ("outer", "inner", "block", "partner"))
    id_hash = xxhash64("doc_id")
    block_id = when(is_outsider, pmod(id_hash, outer)).otherwise(
        outer + pmod(id_hash, inner)
    )
    partner_blocks = sequence(
        lit(0), when(is_outsider, outer + inner).otherwise(outer) - 1
    )
    return (
        members.join(broadcast_if_small(block_counts.filter(outer > 0)), "cell")
        .withColumn("block", block_id)
        .withColumn("partner", explode(partner_blocks))
        .withColumns(
            {
                "probe_block": least(block, partner),
                "other_block": greatest(block, partner),
                "probes": block <= partner,
            }
        )
    )


def _find_tile_links(
    tiles: DataFrame, sets: DataFrame, similarity: Similarity, merge: bool
) -> DataFrame:
    """Run ``Similarity.links`` on each tile, with the cell leader as the first probe."""

    def iter_verified_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, float]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile in groupby(rows, key=itemgetter(slice(len(_TILE)))):
            *_, doc_ids, cluster_ids, is_probe, packed_sets = zip(*tile)
            tile_sets = [np.frombuffer(shingles, np.uint64) for shingles in packed_sets]
            for left, right, jaccard in similarity.links(
                tile_sets, cluster_ids, sum(is_probe), merge
            ):
                yield *sorted((doc_ids[left], doc_ids[right])), jaccard

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in batched(iter_verified_links(batches), _LINKS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*links))), ["one", "other", "jaccard"]
            )

    partitioned_tiles = (
        tiles.join(sets, "doc_id")
        .select(*_TILE, "doc_id", "class", "probes", "shingles")
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE, desc("probes"), col("doc_id") != col("cell"))
    )
    return map_batches(
        partitioned_tiles, verify_batches, "one BIGINT, other BIGINT, jaccard DOUBLE"
    )


def _label_components(links: DataFrame) -> DataFrame:
    return min_id_components(links).toDF("doc_id", "component_id")
