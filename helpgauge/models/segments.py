"""Cluster users by read count, issue count and active days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.times import utc_date
from helpgauge.operators.actions import is_issue, is_read
from helpgauge.sources.folders import materialize

ACTIVITY_METRICS = ("read_count", "issue_count", "active_days")


def segment_users(actions: DataFrame, n_segments: int = 4, seed: int = 0) -> DataFrame:
    """Return each user's activity and k-means `segment`, numbered from least to most active.

    Log scaling prevents shared accounts from forming their own cluster. Most users have the same
    few counts, so the model is fitted on distinct points, weighted by their number of users.
    """
    users = materialize(
        actions.groupBy("uid").agg(
            F.count_if(is_read()).alias("read_count"),
            F.count_if(is_issue()).alias("issue_count"),
            F.count_distinct(utc_date("event_time")).alias("active_days"),
        )
    )
    features = [F.log1p(name) for name in ACTIVITY_METRICS]
    points = materialize(
        users.groupBy(*ACTIVITY_METRICS).count().sortWithinPartitions(*ACTIVITY_METRICS)
    )
    n_segments = min(n_segments, points.count())
    if n_segments < 2:
        return users.withColumn("segment", F.lit(0))

    k_means = KMeans(
        k=n_segments,
        weightCol="count",
        initMode="random",
        maxIter=300,
        tol=1e-9,
        seed=seed,
    )
    model = k_means.fit(
        points.withColumn("features", array_to_vector(F.array(*features)))
    )
    squared_distances = F.array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(features, centroid.tolist())
            )
            for centroid in sorted(model.clusterCenters(), key=sum)
        )
    )
    nearest_cluster = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return users.withColumn("segment", nearest_cluster.cast("int"))
