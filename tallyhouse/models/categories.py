"""Predict a category from the product name, for products with no match in the ERP lookup."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.quoting import literal
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.delivery import FeedBatch

log = logging.getLogger(__name__)

MODEL_NAME = "product_category_model"
HOLDOUT_FRACTION = 0.1
# Feature hashing avoids building a vocabulary, so no word is out of vocabulary.
NUM_HASH_FEATURES = 1 << 18
# Total smoothing pseudo-count per category, spread across all hash buckets.
UNSEEN_WORDS = 500

# Upper-casing first also case-folds letters whose upper-case form has multiple characters.
_CASEFOLDED_NAME = "lower(upper(product_name))"
_SEPARATOR_PATTERN = literal(r"[^\p{L}\p{N}]+")
_TOKENIZE_SQL = (
    f"SELECT *, split({_CASEFOLDED_NAME}, {_SEPARATOR_PATTERN}) AS words FROM __THIS__"
)
# Split on a hash of the name, so that holdout names never leak into the training set.
_IS_HOLDOUT = f"xxhash64({_CASEFOLDED_NAME}) / pow(2, 64) + 0.5D < {HOLDOUT_FRACTION}"


def train_category_model(products: DataFrame) -> PipelineModel:
    """Fit a naive Bayes pipeline that maps ``product_name`` tokens to a ``predicted_category``."""
    label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        products
    )
    stages = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        HashingTF(
            inputCol="words",
            outputCol="features",
            binary=True,
            numFeatures=NUM_HASH_FEATURES,
        ),
        NaiveBayes(smoothing=UNSEEN_WORDS / NUM_HASH_FEATURES),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(products))


def accuracy(products: DataFrame, model: PipelineModel) -> float | None:
    """Return the fraction of predictions that match ``known_category``, or None for empty input."""
    predictions = model.transform(products)
    return predictions.selectExpr(
        "avg(int(predicted_category = known_category))"
    ).first()[0]


def product_category_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each product's category from its name and return it alongside the known category.

    Saves the model to `target` and logs its accuracy on the holdout set.
    """
    products = checkpoint(
        FeedBatch(spark, source)
        .dim_products()
        .groupBy("product_key")
        .agg(
            F.expr("min(product_name) AS product_name"),
            F.expr("min(category) AS known_category"),
        )
        .dropna(subset=["product_key", "product_name"])
    )
    labelled_df = products.dropna(subset="known_category")
    if labelled_df.isEmpty():
        return products.selectExpr("*", "CAST(NULL AS STRING) AS predicted_category")

    train_df = labelled_df.filter(f"NOT ({_IS_HOLDOUT})")
    holdout_df = labelled_df.filter(_IS_HOLDOUT)
    model = train_category_model(labelled_df if train_df.isEmpty() else train_df)
    model.write().overwrite().save(TableStore(spark, target).path(MODEL_NAME))
    log.info("accuracy on held-out products: %s", accuracy(holdout_df, model))
    return model.transform(products).select(*products.columns, "predicted_category")
