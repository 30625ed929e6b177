"""K-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tallyloom.learning.training import MIN_ROWS_PER_LIGHT_TASK, training_set


def fit_centres(
    examples: DataFrame, k: int, seed: int = 101, tolerance: float = 2e-3
) -> list[list[float]]:
    """Fit k-means and return up to ``k`` centres. Iteration stops once no centre moves more than ``tolerance``."""
    with training_set(examples.select("id", "features"), MIN_ROWS_PER_LIGHT_TASK) as (
        train_df,
        count,
    ):
        min_point, max_point = train_df.agg(
            F.min("features"), F.max("features")
        ).first()
        # MLlib requires at least two distinct points.
        if min_point == max_point:
            return [min_point] if count else []
        estimator = KMeans(k=k, seed=seed, tol=tolerance, maxIter=300)
        model = estimator.fit(
            train_df.select(array_to_vector("features").alias("features"))
        )
    return [centre.tolist() for centre in model.clusterCenters()]


def assign_clusters(examples: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centre and the Euclidean ``distance`` to it."""

    def build_candidate(centre: Column, cluster_no: Column) -> Column:
        differences = zip_with(
            "features", centre, lambda value, centre_value: value - centre_value
        )
        squared_distance = aggregate(differences, lit(0.0), lambda acc, x: acc + x * x)
        return struct(
            sqrt(squared_distance).alias("distance"), cluster_no.alias("cluster_no")
        )

    nearest = array_min(
        transform(lit(centres).cast("array<array<double>>"), build_candidate)
    )
    return examples.select("*", inline(array(nearest))).select(
        *examples.columns, "cluster_no", "distance"
    )
