"""Shopper segmentation using k-means on view, favourite, add-to-cart and purchase counts."""

from itertools import cycle

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import (
    is_cart,
    is_favourite,
    is_purchase,
    is_view,
    all_not_null,
)
from footfall.storage import materialize

NUM_SEGMENTS = 5
COUNT_COLUMNS = ("views", "favs", "carts", "purchases")


def count_shopper_actions(events: DataFrame) -> DataFrame:
    """Count each shopper's views, favourites, cart additions and purchases."""
    conditions = (is_view(), is_favourite(), is_cart(), is_purchase())
    return (
        events.where(all_not_null("user_id") & F.greatest(*conditions))
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in zip(COUNT_COLUMNS, conditions)
            )
        )
    )


def _fit_kmeans(
    points: DataFrame, k: int, target_cost: float, max_attempts: int
) -> KMeansModel:
    """Return the best k-means restart, stopping once ``target_cost`` is met with no empty clusters."""

    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return k - num_non_empty, model.summary.trainingCost

    estimator = KMeans(k=k, weightCol="count", maxIter=100, tol=5e-3, solver="row")
    models = []
    for seed, init_mode in zip(range(max_attempts), cycle(("k-means||", "random"))):
        models.append(estimator.setSeed(seed).setInitMode(init_mode).fit(points))
        if evaluate_fit(models[-1]) <= (0, target_cost):
            break
    return min(models, key=evaluate_fit)


def with_segment(
    shoppers: DataFrame,
    k: int = NUM_SEGMENTS,
    max_unexplained: float = 0.38,
    max_attempts: int = 8,
) -> DataFrame:
    """Add each shopper's ``segment``, numbered from the least to the most active.

    Counts are log-transformed, and shoppers with identical counts form one weighted point.
    K-means can converge to a poor local optimum, so it runs up to ``max_attempts`` times to find
    segments whose fraction of unexplained variance is at most ``max_unexplained``.
    """
    shoppers = materialize(shoppers)
    log_counts = [F.log1p(name) for name in COUNT_COLUMNS]
    features = array_to_vector(F.array(*log_counts)).alias("features")
    points = materialize(shoppers.groupBy(*COUNT_COLUMNS).count()).select(
        features, "count"
    )
    k = min(k, points.count())
    if k < 2:
        return shoppers.withColumn("segment", F.lit(0))

    total_sum_of_squares = shoppers.agg(
        sum(map(F.var_pop, log_counts)) * F.count("*")
    ).first()[0]
    model = _fit_kmeans(points, k, max_unexplained * total_sum_of_squares, max_attempts)
    activity_levels = [float(centre.sum()) for centre in model.clusterCenters()]
    by_activity = sorted(range(len(activity_levels)), key=activity_levels.__getitem__)
    segment = F.array_position(F.lit(by_activity), F.col("prediction")) - 1
    return model.transform(shoppers.select("*", features)).select(
        *shoppers.columns, segment.cast("int").alias("segment")
    )


def compute_centroids(segmented: DataFrame) -> DataFrame:
    """Return the number of ``shoppers`` and the mean log counts for each segment."""
    means = (F.avg(F.log1p(name)).alias(f"log_{name}") for name in COUNT_COLUMNS)
    return segmented.groupBy("segment").agg(F.count("*").alias("shoppers"), *means)
