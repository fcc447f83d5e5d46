"""K-means clustering that iterates until nearly all cluster assignments are stable."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.sources.outputs import cached

Centroid = Sequence[float]


def standardise(df: DataFrame, columns: Sequence[Column]) -> list[Column]:
    """Scale the columns to zero mean and unit variance over `df`. Constant columns become 0."""
    stats = (F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in columns)
    return [
        (column - mean) / stddev if has_variance else F.lit(0.0)
        for column, (mean, stddev, has_variance) in zip(columns, df.agg(*stats).first())
    ]


def cluster_until_converged(
    df: DataFrame, features: Sequence[Column], num_clusters: int, tolerance: float
) -> Column:
    """Return a cluster ID column where at most a `tolerance` fraction of rows would be reassigned.

    MLlib fits the initial centroids, but its convergence criterion is centroid movement. Its result
    is therefore checked and refined until few enough rows are closer to another cluster's mean.
    """
    with cached(df.select(F.array(*features).alias("point"))) as points:
        num_points = points.count()
        if not num_points:
            return F.lit(0)
        vectors = points.select(array_to_vector("point").alias("features"))
        model = KMeans(k=num_clusters, seed=1, tol=1e-3, maxIter=100).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        coords = [F.col("point")[axis] for axis in range(len(features))]
        while True:
            label = _nearest_centroid(coords, centroids)
            mean_rows = points.groupBy(label).agg(*map(F.avg, coords)).collect()
            means = dict(enumerate(centroids)) | {
                index: mean for index, *mean in mean_rows
            }
            changed = points.where(
                label != _nearest_centroid(coords, list(means.values()))
            ).count()
            if changed <= tolerance * num_points:
                return _nearest_centroid(features, centroids)
            centroids = list(means.values())


def _nearest_centroid(
    coordinates: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        return sum((x - c) * (x - c) for x, c in zip(coordinates, centroid))

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
