"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.joins import lookup_join
from pricewright.sources.outputs import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest id in its component.

    Root nodes have no output row. Neighbours are aggregated with min and never collected, so node
    degree is not limited. Each iteration is materialized to shared storage, and a chain of n nodes
    converges in about log n iterations.
    """
    id_cols = [pairs[name] for name in pairs.columns]
    edges = pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = materialize(edges.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    nodes = edges.select(F.posexplode(F.array("root", "node")).alias("points", "id"))
    degrees = nodes.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("points") == 1) & (F.col("edges") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, _min_neighbours(edges), ["node"])
        .select(node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )
