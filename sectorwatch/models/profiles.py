"""Cluster sectors by their weekly load profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    median,
    size,
    sort_array,
    struct,
    try_divide,
)

from sectorwatch.columns import SECTOR_KEYS
from sectorwatch.functions.arrays import euclidean_distance
from sectorwatch.functions.constants import constant_array, map_lookup
from sectorwatch.functions.numbers import clip
from sectorwatch.functions.windows import window_by
from sectorwatch.models import MIN_WEEKS
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import materialize

# Cap relative volume so a single outlier week cannot determine a sector's cluster.
_MAX_RELATIVE_VOLUME = 3.0


def build_sector_profiles(analysis: SectorAnalysis) -> DataFrame:
    """Build each sector's ``profile``: its weekly volumes normalised by its own median.

    Missing weeks are filled with 1.0. Sectors with too few weeks or a non-positive median are dropped.
    """
    sector_window = window_by(*SECTOR_KEYS)
    relative_volume = clip(
        try_divide("volume_sum", "median"), 0.0, _MAX_RELATIVE_VOLUME
    )
    sectors_df = (
        analysis.totals.withColumn("median", median("volume_sum").over(sector_window))
        .filter(col("median") > 0)
        .groupBy(*SECTOR_KEYS)
        .agg(collect_list(struct("year_week", relative_volume)).alias("reported"))
        .filter(size("reported") >= MIN_WEEKS)
    )
    all_weeks = constant_array(analysis.weeks)
    defaults = map_from_arrays(all_weeks, array_repeat(lit(1.0), size(all_weeks)))
    filled = map_zip_with(
        map_from_entries("reported"), defaults, lambda _, x, y: coalesce(x, y)
    )
    profile = sort_array(map_entries(filled))["value"]
    return sectors_df.select(
        *SECTOR_KEYS,
        size("reported").cast("bigint").alias("weeks"),
        profile.alias("profile"),
    )


def cluster_sector_profiles(
    analysis: SectorAnalysis, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Return each sector's k-means ``cluster`` and its ``distance`` from the cluster centroid."""
    profiles_df = materialize(build_sector_profiles(analysis)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles_df.isEmpty():
        clustered_df = profiles_df.withColumn("cluster", lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        )
        clustered_df = kmeans.fit(profiles_df).transform(profiles_df)
    # Recompute the centroids, because the model's centres lag its final assignment by one iteration.
    cluster_means = (
        clustered_df.groupBy("cluster").agg(Summarizer.mean(col("features"))).collect()
    )
    centroids = {cluster: mean.toArray() for cluster, mean in cluster_means}
    distance = euclidean_distance(
        col("profile"), map_lookup(col("cluster"), centroids, "array<double>")
    )
    return clustered_df.select(
        *SECTOR_KEYS, "weeks", "cluster", distance.alias("distance")
    )
