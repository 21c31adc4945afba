"""Fund clustering by risk profile. Unlike the source groups, clusters do not mix asset classes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, lit

from navmill.learning.training import SEED, repartition_deterministically
from navmill.operators.z_scores import PROFILE_COLUMNS
from navmill.runtime import map_concurrently


def cluster_risk_profiles(
    profiles: DataFrame, k: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a k-means ``cluster_id`` to each risk profile. The clustering is deterministic.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    """
    row_count, max_z_score = profiles.agg(
        count("*"), F.max(greatest(*PROFILE_COLUMNS))
    ).first()
    if not max_z_score:
        return profiles.withColumn("cluster_id", lit(0))
    features = array_to_vector(array(*PROFILE_COLUMNS)).alias("features")
    examples = repartition_deterministically(
        # Round the z-scores to remove floating-point noise that depends on summation order.
        profiles.withColumns({name: F.round(name, 9) for name in PROFILE_COLUMNS}),
        row_count,
    ).select(features)
    k_means = KMeans(
        k=k, initSteps=4, maxIter=100, tol=1e-6, predictionCol="cluster_id"
    )
    models = map_concurrently(
        profiles.sparkSession,
        lambda seed: k_means.fit(examples, {k_means.seed: seed}),
        range(SEED, SEED + num_runs),
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / row_count, 9)
    )
    return best_model.transform(profiles.select("*", features)).drop("features")
