"""Clustering of municipalities by campaign timing, such as early, late or prolonged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit, when

from epiframe.campaign import Campaign
from epiframe.functions.dates import period_label
from epiframe.operators.aggregation import count_by, total
from epiframe.operators.clustering import refine_clusters
from epiframe.operators.ordering import quantile_bucket
from epiframe.sources.workspace import materialize


def cluster_profiles(
    doses: DataFrame,
    municipalities: DataFrame,
    campaign: Campaign,
    num_clusters: int = 4,
    min_doses: int = 20,
) -> DataFrame:
    """Cluster the municipalities with at least ``min_doses`` dated doses by their monthly shares of doses.

    k-means is initialized with equal-sized buckets by mean month of vaccination. ``distance`` is the Euclidean distance
    from a municipality's shares to its cluster centroid.
    """
    monthly_doses = count_by(doses, ["municipality", "year", "month"]).withColumn(
        "month_number", array_position(lit(campaign.periods), period_label())
    )
    month_number = col("month_number")
    count = col("doses")
    shares = [
        total(when(month_number == index + 1, count)) / F.sum(count)
        for index in range(len(campaign.periods))
    ]
    profiles = (
        monthly_doses.filter(month_number > 0)
        .join(municipalities, "municipality", "left_semi")
        .groupBy("municipality")
        .agg(
            F.sum(count).alias("doses"),
            array(*shares).alias("profile"),
            (F.sum(month_number * count) / F.sum(count)).alias("mean_month"),
        )
        .filter(count >= min_doses)
        .withColumn(
            "cluster_id", quantile_bucket(num_clusters, ["mean_month", "municipality"])
        )
    )
    clustered = refine_clusters(
        materialize(profiles), "profile", len(campaign.periods), num_clusters
    )
    return clustered.select("municipality", "doses", "cluster_id", "distance")
