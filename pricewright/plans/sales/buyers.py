"""Buyer segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import literal_array, all_not_null
from pricewright.models.segments import cluster_until_converged, standardise
from pricewright.operators.daily import with_calendar
from pricewright.operators.joins import lookup_join
from pricewright.operators.lookups import promoted_weeks
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import materialize, save_table
from pricewright.sources.schemas import DAY_KEY, WEEK_KEY


def buyer_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    segments: int = 5,
    unsettled_share: float = 0.005,
) -> DataFrame:
    """Cluster buyers by frequency, spend, recency and promotion share, and write `buyer_segments`.

    Only purchases with a positive price are included. Units and spend are log-transformed, and all
    four features are standardised for equal weight. `unsettled_share` is the convergence tolerance:
    the maximum fraction of buyers closer to another segment's centroid than to their own. Segments
    are numbered from 1 in descending order of mean spend.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    purchases = (
        inputs["purchases"].where(all_not_null(*DAY_KEY, "user_id")).where("price > 0")
    )
    buyers = materialize(
        lookup_join(
            with_calendar(purchases), promoted_weeks(inputs["promo_weeks"]), WEEK_KEY
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("units"),
            F.sum("price").alias("spend"),
            F.max("dates").alias("last_day"),
            (F.count("is_promoted") / F.count("*")).alias("promo_share"),
        )
    )
    latest_date = F.lit(buyers.agg(F.max("last_day")).first()[0])
    recency = F.datediff(latest_date, "last_day").alias("recency_days")
    buyers = buyers.select("user_id", "units", "spend", recency, "promo_share")
    features = [
        F.col("recency_days"),
        F.col("promo_share"),
        F.log("units"),
        F.log("spend"),
    ]
    cluster_id = cluster_until_converged(
        buyers, standardise(buyers, features), segments, unsettled_share
    )

    clustered = buyers.withColumn("segment", cluster_id)
    mean_spend = dict(clustered.groupBy("segment").avg("spend").collect())
    ranked_clusters = literal_array(
        sorted(mean_spend, key=mean_spend.get, reverse=True), "int"
    )
    segment = F.array_position(ranked_clusters, F.col("segment")).cast("int")
    return save_table(
        clustered.withColumn("segment", segment), f"{folder}/buyer_segments"
    )
