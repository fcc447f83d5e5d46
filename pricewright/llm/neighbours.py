"""Approximate nearest neighbour search using multi-probe p-stable LSH.

Vectors are hash-partitioned by ID into shards, and queries into blocks. Each (block, shard) pair
forms a cell of bounded size, which indexes the shard, probes it and reranks the candidates by exact
distance. This spreads skewed buckets of identical vectors across all shards, and each cell emits at
most k rows per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.multiprobe import HashTables, euclidean_distances
from pricewright.sources.outputs import materialize

# Hash keys and per-row overhead make a short vector cost about as much as one of this length.
_MIN_VECTOR_COST = 64
_RERANK_BATCH_SIZE = 1024


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    tables: HashTables | None = None,
    target_recall: float = 0.96,
    sample_rows: int = 4096,
    cell_values: int = 1 << 22,
) -> DataFrame:
    """Find the k nearest vectors to each query by Euclidean distance.

    Both inputs have `vec_id` and `embedding` columns. Returns `query_id`, 1-based `rank`, `vec_id`
    and `score` (the distance in double precision). Ties are broken by the smaller ID, and a query
    never matches its own ID. If `tables` is omitted, the slot width is tuned to reach
    `target_recall` on a sample of at most `sample_rows`. Every row is indexed. Queries with fewer
    than k results fall back to brute-force search. `cell_values` bounds the number of vector
    components on each side of a cell and does not affect the result.

    Rows with a null ID are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Only vectors of the same dimension are compared. A duplicate ID appears
    once, with its smallest distance. Other columns are ignored. The result is empty if either input
    is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    if tables is None:
        tables = HashTables().fitted(
            _sample_vectors(vectors, sample_rows), k, target_recall
        )
    results = materialize(_search_shards(vectors, queries, k, tables, cell_values))

    complete_ids = results.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id")
    )
    fallback_queries = queries.join(complete_ids, "vec_id", "left_anti")
    if fallback_queries.isEmpty():
        return results
    complete_results = results.join(
        complete_ids.toDF("query_id"), "query_id", "left_semi"
    )
    return complete_results.unionByName(
        _search_shards(vectors, fallback_queries, k, None, cell_values)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return vectors.where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda value: value != 0)
    )


def _sample_vectors(vectors: DataFrame, max_rows: int) -> np.ndarray:
    """Collect a bounded, deterministic sample, keeping vectors of the most common dimension."""
    sample = (
        vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(max_rows).toArrow()
    )
    embeddings = sample["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    if not len(lengths):
        return np.zeros((0, 1))
    return _to_matrix(embeddings.filter(lengths == np.bincount(lengths).argmax()))


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tables: HashTables | None,
    cell_values: int,
) -> DataFrame:
    def estimate_partitions(df: DataFrame) -> int:
        cost = F.greatest(F.array_size("embedding"), F.lit(_MIN_VECTOR_COST))
        return math.ceil((df.agg(F.sum(cost)).first()[0] or 1) / cell_values)

    def hash_partition_id(num_partitions: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(num_partitions))

    def explode_partition_ids(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = estimate_partitions(queries)
    num_shards = max(estimate_partitions(vectors), parallelism)
    cell_keys = ["length", "block", "shard"]
    grouped_queries, grouped_vectors = (
        df.select("*", F.array_size("embedding").alias("length"), block, shard)
        .repartition(num_shards, *cell_keys)
        .groupBy(*cell_keys)
        for df, block, shard in (
            (
                queries,
                hash_partition_id(num_blocks).alias("block"),
                explode_partition_ids(num_shards).alias("shard"),
            ),
            (
                vectors,
                explode_partition_ids(num_blocks).alias("block"),
                hash_partition_id(num_shards).alias("shard"),
            ),
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        grouped_queries.cogroup(grouped_vectors)
        .applyInArrow(
            lambda left, right: _search_cell(left, right, k, tables),
            "query_id long, vec_id long, score double",
        )
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _search_cell(
    query_block: pa.Table, shard: pa.Table, k: int, tables: HashTables | None
) -> pa.Table:
    """Return each query's k nearest candidates in a shard, by brute force if `tables` is None."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(query_block) and len(shard):
        queries, vectors = (
            _to_matrix(side["embedding"].combine_chunks())
            for side in (query_block, shard)
        )
        ids = shard["vec_id"].to_numpy()
        # Duplicate IDs could fill several of the top k positions, so rank one extra row for each.
        rank_limit = k + len(ids) - len(np.unique(ids))
        all_rows = [np.arange(len(ids))] * len(queries)
        candidates = tables.candidates(vectors, queries) if tables else all_rows
        for query_id, query, rows in zip(
            query_block["vec_id"].to_numpy(), queries, candidates
        ):
            rows = rows[ids[rows] != query_id]
            batches = np.array_split(rows, len(rows) // _RERANK_BATCH_SIZE + 1)
            scores = np.concatenate(
                [euclidean_distances(vectors[batch], query) for batch in batches]
            )
            if len(rows) > rank_limit:
                within_cutoff = (
                    scores <= np.partition(scores, rank_limit - 1)[rank_limit - 1]
                )
                rows = rows[within_cutoff]
                scores = scores[within_cutoff]
            order = np.lexsort((ids[rows], scores))
            top_k = order[
                np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]
            ]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )
