"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each signature chunk is indexed once per combination of allowed error positions. This guarantees
   that two signatures within the distance threshold share a bucket.
3. Each document is assigned a `home`: the most frequent pivot (smallest member) of its buckets.
   Documents are compared in bounded blocks per `home`, which connects even very large clusters in
   linear time.
4. Buckets that still span multiple components are searched in bounded tiles for close signatures.
   The resulting candidates are compared once per pair of blocks.

Candidate pairs exist only within a task. Each task emits a spanning forest of verified edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pricewright.llm.batches import (
    SLICE_BYTES,
    chunk_by_size,
    counts_to_offsets,
    split_batches,
)
from pricewright.llm.components import connected_components
from pricewright.llm.hamming_join import (
    find_cross_block_candidates,
    doc_partition_id,
    find_shared_buckets,
)
from pricewright.llm.joins import broadcast_if_small
from pricewright.llm.minhash import MinHash
from pricewright.operators.joins import lookup_join
from pricewright.sources.outputs import materialize

# Long documents occupy multiple slots in a block, which also bounds the block's size in bytes.
_SHINGLES_PER_SLOT = 500


def near_duplicate_components(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 2000
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components of near duplicates.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest ID in the
    component) and `kept` (true for that ID). Every edge is verified against the full sets of 64-bit
    shingle hashes. `block_size` bounds memory usage and does not affect the result.

    Null, empty and blank texts have no shingles and never match. Rows with a null ID never match
    either, and are kept with a null component. Rows that share an ID are treated as one document.
    Texts are not truncated. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, minhash),
            "doc_id long, n_shingles long, fingerprint binary, signature binary",
        )
    )
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives = materialize(
        valid_sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id")
        )
    )

    bucket_members = materialize(find_shared_buckets(representatives, minhash))
    blocks = materialize(_assign_blocks(bucket_members, representatives, block_size))
    candidate_ids = broadcast_if_small(blocks.select("doc_id"))
    candidate_texts = materialize(texts.join(candidate_ids, "doc_id", "left_semi"))

    block_components = connected_components(
        _verify_candidates(_build_block_cells(blocks), candidate_texts, minhash)
    )
    labelled_members = bucket_members.join(
        block_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("key", "doc_id", F.coalesce("root", "doc_id").alias("component"))
    cells = find_cross_block_candidates(
        labelled_members, blocks, candidate_texts, minhash, block_size
    )
    cross_block_edges = _verify_candidates(cells, candidate_texts, minhash)
    return _assign_components(
        sketches,
        representatives,
        connected_components(block_components.unionByName(cross_block_edges)),
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles = minhash.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingles.sizes(),
                "fingerprint": [
                    *map(
                        xxh3_128_digest,
                        np.split(shingles.values, shingles.offsets[1:-1]),
                    )
                ],
                "signature": [row.tobytes() for row in minhash.signatures(shingles)],
            }
        )


def _assign_blocks(
    bucket_members: DataFrame, representatives: DataFrame, block_size: int
) -> DataFrame:
    """Return the sketch, `home` pivot and bounded `block` of each document in a shared bucket."""
    pivots = bucket_members.groupBy("doc_id").agg(
        F.mode("pivot", deterministic=True).alias("home")
    )
    docs_with_pivot = pivots.join(representatives.drop("fingerprint"), "doc_id")
    total_slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT))
    block_counts = docs_with_pivot.groupBy("home").agg(
        F.ceil(total_slots / block_size).alias("parts")
    )
    block_id = F.xxhash64("home", doc_partition_id("parts"))
    return (
        lookup_join(docs_with_pivot, block_counts, ["home"])
        .withColumn("block", block_id)
        .drop("parts")
    )


def _build_block_cells(blocks: DataFrame) -> DataFrame:
    """Build one comparison `cell` per block, containing its documents and their `home` pivot."""
    doc_id = F.explode(F.array("doc_id", "home")).alias("doc_id")
    return blocks.select(F.col("block").alias("cell"), doc_id).distinct()


def _verify_candidates(
    cells: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges from each verified duplicate to its component's smallest ID within a cell."""
    return (
        cells.join(texts, "doc_id")
        .groupBy("cell")
        .agg(
            F.collect_set(F.struct("doc_id", "text")).alias("docs"),
            F.sum(F.octet_length("text")).alias("bytes"),
        )
        .where(F.size("docs") > 1)
        .mapInArrow(partial(_link_cells, minhash), "node long, root long")
    )


def _link_cells(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(batch["bytes"].to_numpy(), SLICE_BYTES):
            cells = batch["docs"][chunk]
            doc_ids, texts = cells.flatten().flatten()
            shingles = minhash.shingle_sets(texts)
            signatures = minhash.signatures(shingles)
            roots = doc_ids.to_numpy().copy()
            offsets = counts_to_offsets(cells.value_lengths().to_numpy()).tolist()
            for start, stop in zip(offsets, offsets[1:]):
                cell = shingles.between(start, stop), signatures[start:stop]
                for group in minhash.linked_groups(*cell):
                    roots[start + group] = roots[start + group].min()
            edges = pa.record_batch({"node": doc_ids, "root": roots})
            yield edges.filter(pc.not_equal(doc_ids, roots))


def _assign_components(
    sketches: DataFrame, representatives: DataFrame, roots: DataFrame
) -> DataFrame:
    """Propagate each representative's component ID to all documents with the same shingle set."""
    fingerprint_roots = representatives.join(
        roots, representatives["doc_id"] == roots["node"], "left"
    ).select("fingerprint", F.coalesce("root", "doc_id").alias("root"))
    doc_id = F.col("doc_id")
    component_id = F.when(doc_id.isNotNull(), F.coalesce("root", doc_id))
    return sketches.join(fingerprint_roots, "fingerprint", "left").select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )
