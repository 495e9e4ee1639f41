"""Predict the probability that a customer orders again within six months.

The model is trained on two snapshots whose six-month label windows are complete at the cutoff: six
months before it, for the most recent data, and twelve months before it, to match seasonality.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import purchase_days
from tallyhouse.functions.dates import date_literal
from tallyhouse.models.holdout import HOLDOUT_MONTHS, HOLDOUT_START
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.delivery import FeedBatch

log = logging.getLogger(__name__)

MODEL_NAME = "repeat_purchase_model"

# Aggregates over a customer's purchase days; ``age`` is null on or after the snapshot date.
_FEATURES = {
    "recency": "log1p(min(age))",
    "tenure": "log1p(max(age))",
    "all_days": "log1p(count(age))",
    "days_last_year": "log1p(count_if(age <= 365))",
    "days_last_quarter": "log1p(count_if(age <= 91))",
    "other_season": "double(months_back % 12 != 0)",
}


def build_customer_snapshots(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time customer snapshots at 0, 6 and 12 ``months_back`` from the cutoff.

    Features use only purchases before the snapshot date, and customers with none are excluded.
    ``label`` indicates whether the customer purchased within the next six months.
    """
    snapshot_date = f"add_months({date_literal(cutoff)}, -months_back)"
    in_label_window = f"order_date >= viewpoint AND order_date < add_months(viewpoint, {HOLDOUT_MONTHS})"
    return (
        purchase_days(sales)
        .repartition("customer_id")
        .selectExpr("*", f"explode(array(0, {HOLDOUT_MONTHS}, 12)) AS months_back")
        .selectExpr("*", f"{snapshot_date} AS viewpoint")
        .selectExpr(
            "*",
            "IF(order_date < viewpoint, datediff(viewpoint, order_date), NULL) AS age",
        )
        .groupBy("customer_id", "months_back")
        .agg(
            F.expr(f"double(bool_or({in_label_window})) AS label"),
            *(
                F.expr(f"{feature_expr} AS {name}")
                for name, feature_expr in _FEATURES.items()
            ),
        )
        .filter("recency IS NOT NULL")
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        df
    )


def train_repeat_purchase_model(
    train_df: DataFrame, store: TableStore
) -> LogisticRegressionModel:
    """Fit a logistic regression on labelled snapshots, save it, and return the reloaded model.

    Reloading drops the training summary, which references the Spark session and cannot be sent to
    executors.
    """
    path = store.path(MODEL_NAME)
    regression = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4)
    regression.fit(_assemble_features(train_df)).write().overwrite().save(path)
    return LogisticRegressionModel.load(path)


def with_probability(snapshots: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted repeat purchase ``probability`` to customer snapshots."""
    scored = model.transform(_assemble_features(snapshots))
    return scored.select(
        *snapshots.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate_holdout(scored: DataFrame) -> dict[str, float]:
    """Return the ROC AUC and the predicted and actual repeat purchase rates."""
    predicted, actual = scored.selectExpr("avg(probability)", "avg(label)").first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored)
    return {"area_under_roc": auc, "predicted_share": predicted, "actual_share": actual}


def repeat_purchase_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Return each existing customer's repeat purchase probability and actual outcome.

    Both cover the six months from the cutoff. The model is saved to `target`. With less than six
    months of history there is no training data, and every probability defaults to 0.5.
    """
    snapshots = checkpoint(
        build_customer_snapshots(FeedBatch(spark, source).fact_sales(), cutoff)
    )
    train_df = snapshots.filter("months_back > 0")
    holdout_df = snapshots.filter("months_back = 0")
    if train_df.isEmpty():
        log.warning("no sales half a year before %s: no model is learned", cutoff)
        scored = holdout_df.selectExpr("*", "0.5D AS probability")
    else:
        model = train_repeat_purchase_model(train_df, TableStore(spark, target))
        scored = with_probability(holdout_df, model)
        log.info("repeat purchases from %s on: %s", cutoff, evaluate_holdout(scored))
    return scored.selectExpr("customer_id", "probability", "label = 1 AS bought_again")
