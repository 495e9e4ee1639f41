"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import REPORTING_DAY, compute_rfm_measures
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.delivery import FeedBatch

NUM_SEGMENTS = 5
MODEL_NAME = "customer_segments_model"

# All three measures are long-tailed; the log transform stops outliers from dominating the clusters.
_LOG_TRANSFORM_SQL = """
    SELECT *,
           log1p(recency_days) AS log_r,
           log1p(frequency) AS log_f,
           log1p(greatest(monetary, 0)) AS log_m
    FROM __THIS__
"""


def train_segment_model(
    rfm: DataFrame, num_segments: int = NUM_SEGMENTS
) -> PipelineModel:
    """Fit a pipeline that log-transforms, standardises and clusters the RFM measures."""
    stages = [
        SQLTransformer(statement=_LOG_TRANSFORM_SQL),
        VectorAssembler(inputCols=["log_r", "log_f", "log_m"], outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", maxIter=50, tol=0.005, seed=0),
    ]
    return Pipeline(stages=stages).fit(rfm)


def assign_segments(rfm: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each customer the nearest ``segment``, including customers not seen in training."""
    return model.transform(rfm).select(*rfm.columns, "segment")


def customer_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = REPORTING_DAY,
) -> DataFrame:
    """Segment customers with purchases before the cutoff and save the model to `target`.

    If all customers have identical features, they are assigned segment 0 and no model is saved.
    """
    rfm = compute_rfm_measures(FeedBatch(spark, source).fact_sales(), cutoff)
    rfm = checkpoint(rfm.withColumn("monetary", F.expr("double(monetary)")))
    feature_struct = "struct(recency_days, frequency, greatest(monetary, 0))"
    if not rfm.selectExpr(f"min({feature_struct}) < max({feature_struct})").first()[0]:
        return rfm.selectExpr("*", "0 AS segment")
    model = train_segment_model(rfm)
    model.write().overwrite().save(TableStore(spark, target).path(MODEL_NAME))
    return assign_segments(rfm, model)
