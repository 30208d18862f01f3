"""Customer segmentation with k-means on recency, frequency and monetary (RFM) features."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.runtime import checkpoint, run_concurrently, create_small_df
from lakemart.sources.tables import Table

FEATURES = ("recency_days", "purchase_days", "total_spent")
_MODEL_SCHEMA = "feature string, mean double, deviation double, centres array<double>"

# Grid cell width in standard deviations. Customers are binned into weighted cells whose count
# doesn't scale with the input, which keeps k-means iterations cheap without sampling.
_CELL_WIDTH = 0.05
_NUM_RESTARTS = 4


def segment_customers(
    customers: DataFrame, model_table: Table, num_segments: int = 5
) -> DataFrame:
    """Add a `segment` column and save the scaling statistics and cluster centres to `model_table`.

    Features are log-transformed and standardised to zero mean and unit variance.
    Segments are numbered in ascending order of spend.
    """
    customers = checkpoint(customers)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in FEATURES
    ]
    stats = customers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    points = customers.withColumn("point", F.array(*scaled_features))
    centres = sorted(
        _fit_centres(points, num_segments), key=lambda centre: centre[::-1]
    )
    model_rows = [
        (name, *stats[i], [centre[i] for centre in centres])
        for i, name in enumerate(FEATURES)
    ]
    model_table.replace(create_small_df(model_table.spark, model_rows, _MODEL_SCHEMA))
    return points.withColumn(
        "segment", _find_nearest_centre(F.col("point"), centres)
    ).drop("point")


def _fit_centres(points: DataFrame, num_segments: int) -> list[list[float]]:
    coords = [F.col("point")[i] for i in range(len(FEATURES))]
    cells = checkpoint(
        points.groupBy(
            F.array(*(F.floor(coord / _CELL_WIDTH) for coord in coords)).alias("cell")
        )
        .agg(
            F.array(*map(F.avg, coords)).alias("mean"), F.count("*").alias("customers")
        )
        .sortWithinPartitions("cell")
    )
    if cells.count() < 2:
        # Standardised points share one cell only if all are zero, so there is nothing to cluster.
        return [[0.0] * len(FEATURES)]
    vectors = cells.select(
        array_to_vector(F.col("mean")).alias("features"), "customers"
    )

    def fit(seed: int) -> tuple[float, list[list[float]]]:
        kmeans = KMeans(
            k=num_segments, seed=seed, weightCol="customers", maxIter=100, tol=0.002
        )
        model = kmeans.fit(vectors)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    results = run_concurrently(
        points.sparkSession, [partial(fit, seed) for seed in range(_NUM_RESTARTS)]
    )
    return min(results)[1]


def _find_nearest_centre(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    distances = F.array(
        *(
            sum((point[i] - coord) ** 2 for i, coord in enumerate(centre))
            for centre in centres
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
