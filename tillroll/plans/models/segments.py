"""Customer segmentation by purchase behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillroll.functions.money import to_amount
from tillroll.model import DEFAULT_AS_OF
from tillroll.operators import fitting
from tillroll.plans.customers.profiles import compute_rfm
from tillroll.sources.parquet import write_table
from tillroll.sources.scratch import materialize_and_measure, scratch_path
from tillroll.sources.shop import Source, open_shop

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_behaviour_clusters(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Assign each buyer to one of ``k`` segments using k-means on recency, frequency and monetary value.

    Features are log-transformed and standardised first, so that none dominates. Segment 1 has the
    lowest spend. Each segment's size and centroid, in the original units, are written to
    ``<out_dir>/segments``.
    """
    buyers = compute_rfm(open_shop(spark, source), as_of)
    buyers = buyers.withColumn("monetary", to_amount(greatest("monetary", lit(0))))
    buyers, buyer_count = materialize_and_measure(buyers, count("*"))
    segmented = (
        _with_segment(buyers, k, seed)
        if buyer_count
        else buyers.withColumn("segment", lit(1))
    )
    centroids = segmented.groupBy("segment").agg(
        count("*").alias("customers"),
        *(expm1(avg(log1p(name))).alias(name) for name in RFM_COLUMNS),
    )
    write_table(centroids, f"{out_dir or scratch_path(spark, 'models')}/segments")
    return segmented


def _with_segment(buyers: DataFrame, k: int, seed: int) -> DataFrame:
    log_cols = [log1p(name) for name in RFM_COLUMNS]
    moments = buyers.select(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    standardised = (
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(log_cols, moments)
    )
    features_df = buyers.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(k=k, seed=seed, maxIter=fitting.MAX_ITERATIONS, tol=0.005).fit(
        features_df
    )
    fitting.warn_if_not_converged("segments", model.summary.numIter)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][RFM_COLUMNS.index("monetary")],
    )
    segment = array_position(lit(clusters_by_spend), F.col("prediction")).cast("int")
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )
