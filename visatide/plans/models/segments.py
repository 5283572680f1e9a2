"""Cluster occupations by the points distribution of their EOIs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visatide.functions.text import is_non_empty
from visatide.plans.eoi.records import parse_points
from visatide.workspace import settle

MIN_RECORDS = 20

# Inclusive lower and upper bounds of each points band.
_POINTS_BANDS = {
    "low_share": (0, 74),
    "middle_share": (75, 89),
    "high_share": (90, 999),
}


def build_points_profiles(records: DataFrame) -> DataFrame:
    """Return the share of records in each points band for occupations with at least ``MIN_RECORDS`` records."""
    record_points = records.filter(is_non_empty("occupation")).select(
        "record_id", "occupation", parse_points().alias("score")
    )
    shares = (
        F.avg(F.col("score").between(*band).cast("int")).alias(name)
        for name, band in _POINTS_BANDS.items()
    )
    profiles = (
        record_points.dropna()
        .distinct()
        .groupBy("occupation")
        .agg(F.count("*").alias("record_count"), *shares)
    )
    return profiles.filter(F.col("record_count") >= MIN_RECORDS)


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster the profiles with k-means. Segments are numbered from the least to the most competitive."""
    features = settle(profiles).withColumn(
        "features", array_to_vector(F.array(*_POINTS_BANDS))
    )
    # Spark's k-means requires at least two distinct feature vectors.
    if features.select(*_POINTS_BANDS).distinct().count() < 2:
        return features.select(*profiles.columns, F.lit(0).alias("segment"))
    model = KMeans(k=num_clusters, seed=1, tol=1e-3).fit(features)
    competitiveness = [high - low for low, _, high in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(competitiveness)), key=competitiveness.__getitem__
    )
    segment = (
        F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features).select(*profiles.columns, segment.alias("segment"))
