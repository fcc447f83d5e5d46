"""Multi-index Hamming join: index signature chunks and search the buckets for candidate pairs.

Buckets can be arbitrarily skewed, so their members are never collected into an unbounded list.
They are either aggregated to counts and minima or partitioned into tiles of bounded size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import chunk_by_size, concat_ranges, split_batches
from pricewright.llm.minhash import SYMBOL, MinHash
from pricewright.operators.joins import lookup_join
from pricewright.sources.outputs import materialize

_ENTRIES_PER_TASK = 1_000_000
_PAIR_BATCH_SIZE = 1 << 16


def find_shared_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `key`, `doc_id` and `pivot` (the smallest id) for buckets with multiple members."""
    variants = minhash.key_positions()
    width = SYMBOL.itemsize
    key_positions = F.col("agreeing")
    symbols = [
        F.substring("signature", key_positions[i] * width + 1, width)
        for i in range(len(variants[0]))
    ]
    exploded_variants = F.posexplode(F.lit([list(positions) for positions in variants]))
    # Repartition for the exploded row count; Spark would otherwise size tasks by the input rows.
    index = (
        sketches.select("doc_id", "signature")
        .repartition(sketches.count() * len(variants) // _ENTRIES_PER_TASK + 1)
        .select("*", exploded_variants.alias("variant", "agreeing"))
        .select(F.xxhash64("variant", *symbols).alias("key"), "doc_id")
    )
    shared_buckets = (
        index.groupBy("key")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    return lookup_join(index, shared_buckets.drop("size"), ["key"], "inner")


def doc_partition_id(num_partitions_col: str) -> Column:
    """Return the hash partition of `doc_id`, reading the partition count from the given column."""
    return F.pmod(F.xxhash64("doc_id"), num_partitions_col)


def find_cross_block_candidates(
    members: DataFrame,
    blocks: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    tile_size: int,
) -> DataFrame:
    """Find similar signatures that share a bucket but differ in both `component` and `block`.

    Returns one `cell` per block pair, with a row for each `doc_id` that has a candidate in it.
    """
    grids = materialize(_plan_tile_grids(members, tile_size))
    skewed_keys = grids.where(F.col("rows") > 1).select("key")
    if not skewed_keys.isEmpty():
        members = materialize(
            _prune_skewed_buckets(members, skewed_keys, texts, minhash)
        )
        grids = _plan_tile_grids(members, tile_size)
    candidates = _tiles(members, grids, blocks).mapInArrow(
        partial(_search_tiles, minhash),
        "low_block long, high_block long, doc_ids array<long>",
    )
    return (
        candidates.groupBy(F.xxhash64("low_block", "high_block").alias("cell"))
        .agg(F.array_distinct(F.flatten(F.collect_set("doc_ids"))).alias("doc_ids"))
        .select("cell", F.explode("doc_ids").alias("doc_id"))
    )


def _plan_tile_grids(members: DataFrame, tile_size: int) -> DataFrame:
    """Compute the tile grid dimensions for each bucket that spans multiple components.

    Every cross-component pair has a member outside the bucket's largest component, so `rows` of
    those members by `columns` of all members cover every such pair.
    """
    return (
        members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / tile_size).alias("rows"),
            F.ceil(F.sum("count") / tile_size).alias("columns"),
        )
        .where(F.col("rows") > 0)
    )


def _prune_skewed_buckets(
    members: DataFrame, skewed_keys: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop documents from skewed buckets if they cannot match a document in another component.

    A common passage fills buckets with unrelated documents, making the tile count grow
    quadratically. A match requires most of a document's shingles to occur in other components,
    which can be checked in linear time.
    """
    skewed_members = members.join(skewed_keys, "key", "left_semi")
    shingles = (
        skewed_members.select("doc_id", "component")
        .distinct()
        .join(texts, "doc_id")
        .mapInArrow(
            partial(_emit_shingles, minhash),
            "doc_id long, component long, size long, shingle long",
        )
    )
    flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("far")
    )
    candidates = (
        lookup_join(shingles, flags.where("far"), ["shingle"], "inner")
        .groupBy("doc_id", "size")
        .count()
        .where(100 * F.col("count") >= minhash.min_similarity_percent * F.col("size"))
    )
    return members.join(skewed_keys, "key", "left_anti").unionByName(
        skewed_members.join(candidates, "doc_id", "left_semi")
    )


def _emit_shingles(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = minhash.shingle_sets(batch["text"])
        docs = batch.select(["doc_id", "component"]).append_column("size", sets.sizes())
        exploded = docs.take(np.repeat(np.arange(len(batch)), sets.sizes()))
        yield exploded.append_column("shingle", sets.values.view(np.int64))


def _tiles(members: DataFrame, grids: DataFrame, blocks: DataFrame) -> DataFrame:
    """Group members into tiles, each pairing a grid row (probe side) with a column (build side).

    Only members outside the bucket's largest component are on the probe side.
    """
    is_probe_side = F.col("component") != F.col("largest")
    n_columns = F.col("columns")
    last_tile = F.col("rows") * F.col("columns") - 1
    row_start = doc_partition_id("rows") * n_columns
    column_tiles = F.sequence(doc_partition_id("columns"), last_tile, n_columns)
    row_tiles = F.sequence(row_start, row_start + n_columns - 1)
    tiles = F.when(is_probe_side, F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    is_probe = is_probe_side & F.col("tile").between(
        row_start, row_start + n_columns - 1
    )
    member = F.struct(
        *("doc_id", "component", "block", "n_shingles", "signature"),
        is_probe.alias("probes"),
        (F.col("tile") % n_columns == doc_partition_id("columns")).alias("is_probed"),
    )
    return (
        lookup_join(members, grids, ["key"], "inner")
        .join(blocks, "doc_id")
        .withColumn("tile", F.explode(tiles))
        .groupBy("key", "tile")
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )


def _search_tiles(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile = pc.list_parent_indices(batch["members"]).to_numpy()
        doc_id, component, block, size, signature, is_probe, is_build = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["members"].flatten().flatten()
        )
        signature = np.frombuffer(b"".join(signature), SYMBOL).reshape(
            -1, minhash.symbols
        )
        probe_idx = np.flatnonzero(is_probe)
        build_idx = np.flatnonzero(is_build)
        starts = np.searchsorted(tile[build_idx], tile[probe_idx])
        counts = (
            np.searchsorted(tile[build_idx], tile[probe_idx], side="right") - starts
        )
        for chunk in chunk_by_size(counts, _PAIR_BATCH_SIZE):
            left = np.repeat(probe_idx[chunk], counts[chunk])
            right = build_idx[concat_ranges(starts[chunk], counts[chunk])]
            is_candidate = (component[left] != component[right]) & (
                block[left] != block[right]
            )
            is_candidate &= minhash.sizes_fit(size[left], size[right])
            pairs = np.stack([left[is_candidate], right[is_candidate]])
            pairs = pairs[:, minhash.are_close(*signature[pairs])]
            low, high = np.tile(np.sort(block[pairs], axis=0), 2)
            docs = pa.table(
                {"low_block": low, "high_block": high, "id": doc_id[pairs].ravel()}
            )
            cells = docs.group_by(["low_block", "high_block"], use_threads=False)
            cells = cells.aggregate([("id", "distinct")]).rename_columns(
                {"id_distinct": "doc_ids"}
            )
            yield from cells.to_batches()
