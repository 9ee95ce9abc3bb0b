"""User segmentation by k-means clustering of the user factors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import SEED
from reelrank.functions.vectors import distance
from reelrank.operators.model import FactorModel
from reelrank.sources.literals import create_literal_df
from reelrank.sources.scratch import materialize

SEGMENTS = 8


def cluster_users(
    model: FactorModel, n_segments: int = SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Return each user's ``segment`` and their ``distance`` from its centroid.

    Every segment is non-empty if there are at least ``n_segments`` distinct vectors: when k-means leaves
    a segment empty, the vector farthest from its own centroid is reassigned to it.
    """
    users, rank = model.users, model.rank
    if users.isEmpty():
        return users.select(
            "user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )
    points = users.withColumn("point", array_to_vector("features"))
    kmeans_model = KMeans(
        k=n_segments, seed=seed, featuresCol="point", predictionCol="segment"
    ).fit(points)
    assignments = materialize(kmeans_model.transform(points).drop("point"))
    distances, nonempty_segments = _with_distance(assignments, rank)
    for empty_segment in sorted(set(range(n_segments)) - nonempty_segments):
        splittable_segments = (
            assignments.groupBy("segment")
            .agg((F.min("features") != F.max("features")).alias("mixed"))
            .filter("mixed")
        )
        outlier = (
            distances.join(F.broadcast(splittable_segments), "segment")
            .orderBy(F.desc("distance"), "user_id")
            .first()
        )
        if outlier is None:
            break
        matches_outlier = F.col("features") == F.lit(outlier.features)
        assignments = assignments.withColumn(
            "segment",
            F.when(matches_outlier, empty_segment).otherwise(F.col("segment")),
        )
        distances, _ = _with_distance(assignments, rank)
    return distances.select("user_id", "segment", "distance")


def _with_distance(assignments: DataFrame, rank: int) -> tuple[DataFrame, set[int]]:
    """Add each user's distance from their segment's centroid, and also return the ids of the non-empty segments."""
    centroid = F.array(*(F.avg(F.col("features")[i]) for i in range(rank)))
    centroid_rows = assignments.groupBy("segment").agg(centroid).collect()
    centroids = F.broadcast(
        create_literal_df(
            assignments.sparkSession, centroid_rows, "segment int, centre array<double>"
        )
    )
    distances = assignments.join(centroids, "segment").withColumn(
        "distance", distance("features", "centre", rank)
    )
    return distances, {row.segment for row in centroid_rows}
