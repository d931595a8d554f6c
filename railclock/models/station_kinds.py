"""Cluster stations by their delay statistics."""

from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from railclock.sources.scratch import materialize

FEATURES = ["mean_delay", "p90_delay", "mean_delay_diff", "delayed_share"]

_MAX_ATTEMPTS = 20


def _standardise_features(stations: DataFrame) -> DataFrame:
    moment_exprs = [
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
        for name in FEATURES
    ]
    moments = zip(FEATURES, stations.selectExpr(*moment_exprs).first())
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in moments
    ]
    return stations.withColumn("scores", array(*z_scores))


def _fit_best_kmeans(points: DataFrame, n_clusters: int, n_init: int) -> KMeansModel:
    """Return the lowest-cost model from ``n_init`` k-means fits, not counting fits with an empty cluster.

    Each attempt uses one more initialization step, which helps find rare clusters among many similar points.
    """
    estimators = (
        KMeans(k=n_clusters, seed=n, initSteps=2 + n, maxIter=300, tol=1e-6)
        for n in range(_MAX_ATTEMPTS)
    )
    models = (estimator.fit(points) for estimator in estimators)
    valid_models = (
        model
        for model in models
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters
    )
    return min(
        islice(valid_models, n_init), key=lambda model: model.summary.trainingCost
    )


def cluster_stations(
    statistics: DataFrame, n_clusters: int = 4, min_known: int = 5, n_init: int = 2
) -> DataFrame:
    """Cluster the stations from ``delay_statistics`` using k-means on their standardised ``FEATURES``.

    ``cluster_id`` starts at 0 and is ordered by ascending mean delay. There are fewer than ``n_clusters``
    clusters only if there are fewer distinct feature vectors.
    """
    stations = statistics.filter(col("n_known") >= min_known).select(
        "station_code", *FEATURES
    )
    points = _standardise_features(
        materialize(stations.sortWithinPartitions("station_code"), "stations")
    )
    n_clusters = points.select("scores").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return points.select(*stations.columns, lit(0).alias("cluster_id"))

    points = points.withColumn("features", array_to_vector("scores"))
    model = _fit_best_kmeans(points, n_clusters, n_init)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    ranks = [sorted(centroids).index(centroid) for centroid in centroids]
    return model.transform(points).select(
        *stations.columns, lit(ranks)[col("prediction")].alias("cluster_id")
    )
