"""Tests for model quality on holdout data, data leakage and edge-case feeds."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyhouse.models import (
    categories,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tallyhouse.models.holdout import HOLDOUT_START
from tallyhouse.warehouse.delivery import FeedBatch
from tests.support import (
    assert_same_rows,
    read_feed_rows,
    run_sql,
    table,
    to_tuples,
    write_feeds,
)


def test_segments_are_compact_and_model_is_saved(spark, sample_feeds, tmp_path):
    segments_df = segments.customer_segments(spark, sample_feeds, str(tmp_path))
    rfm_query = (
        "SELECT customer_id, recency_days, frequency, monetary FROM ${customer_rfm}"
    )
    assert_same_rows(segments_df.drop("segment"), run_sql(sample_feeds, rfm_query))

    rows = np.array(to_tuples(segments_df))
    log_rfm = np.log1p(rows[:, 1:4].clip(0))
    labels = rows[:, 4].astype(int)
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroids = (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroids == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()

    saved_model = PipelineModel.load(str(tmp_path / segments.MODEL_NAME))
    assert_same_rows(
        segments.assign_segments(segments_df.drop("segment"), saved_model), segments_df
    )


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(
    spark, sample_feeds
):
    rows = np.array(
        to_tuples(repeat_purchase.repeat_purchase_model(spark, sample_feeds))
    )
    probabilities = rows[:, 1]
    repurchased = rows[:, 2].astype(bool)
    assert (
        probabilities[repurchased, None] > probabilities[~repurchased]
    ).mean() >= 0.72
    assert probabilities.mean() == pytest.approx(repurchased.mean(), abs=0.15)


def split_purchases_by_holdout(source):
    """Return each customer's purchased products for the training and holdout periods."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    query = "SELECT customer_id, product_key, order_date FROM ${fact_sales}"
    for customer, product, order_date in to_tuples(run_sql(source, query).drop_null()):
        (train_purchases if order_date < HOLDOUT_START else holdout_purchases)[
            customer
        ].add(product)
    return train_purchases, holdout_purchases


def test_recommendations_match_or_beat_popularity_baseline(spark, sample_feeds):
    train_purchases, holdout_purchases = split_purchases_by_holdout(sample_feeds)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not holdout_purchases[customer].isdisjoint(
            [key for key in popular_products if key not in purchased][:5]
        )
        for customer, purchased in train_purchases.items()
    )
    rows = recommendations.product_recommendations(spark, sample_feeds).collect()
    hits = {
        row.customer_id
        for row in rows
        if row.product_key in holdout_purchases[row.customer_id]
    }
    assert len(hits) >= baseline_hits


@pytest.mark.usefixtures("tiled")
def test_recommendations_match_brute_force_scoring_on_training_data(spark, odd_feeds):
    train_purchases, _ = split_purchases_by_holdout(odd_feeds)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    sales_df = FeedBatch(spark, odd_feeds).fact_sales().dropna(subset="customer_id")
    rules_df = recommendations.mine_association_rules(
        sales_df.filter(sales_df.order_date < HOLDOUT_START)
    )
    rules = {
        (antecedent, consequent): confidence
        for antecedent, consequent, confidence in to_tuples(rules_df)
    }
    assert rules

    expected = []
    rule_weight = recommendations.RULE_WEIGHT * buyer_counts.total()
    for customer, purchased in train_purchases.items():
        scores = {}
        for product in buyer_counts.keys() - purchased:
            confidence_sum = float(
                sum(rules.get((antecedent, product), 0) for antecedent in purchased)
            )
            scores[product] = buyer_counts[product] + rule_weight * confidence_sum
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        normalizer = sum(buyer_counts[product] for product in scores)
        expected += [
            (customer, rank, key, scores[key] / normalizer)
            for rank, key in enumerate(top_products, 1)
        ]
    assert_same_rows(
        recommendations.product_recommendations(spark, odd_feeds), expected
    )


def test_prunes_candidates_that_cannot_reach_top_k(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "RULE_WEIGHT", 0.5)
    monkeypatch.setattr(recommendations, "LEADS_PER_ROW", 2)
    purchases = [(0, "own"), (0, "other"), (1, "tied"), (1, "weak")]
    purchases += [(customer, "best") for customer in range(2, 6)]
    history = recommendations._build_purchase_history(
        table(spark, purchases, customer_id="bigint", product_key="string")
    )
    rule_rows = [("own", "tied", 0.5), ("other", "tied", 0.25), ("own", "weak", 0.5)]
    rule_rows += [("own", "other", 1.0)]
    rules_df = table(
        spark, rule_rows, product_key="string", companion="string", confidence="double"
    )
    rules_df = rules_df.withColumn(
        "confidence", rules_df.confidence.cast("decimal(7, 6)")
    )
    candidates_df = recommendations._generate_candidates(history, rules_df, 1).filter(
        "customer_id = 0"
    )
    assert_same_rows(
        candidates_df.join(history.products, "place").selectExpr(
            "product_key", "double(bonus)"
        ),
        [("best", 0.0), ("tied", 0.75)],
    )


def test_forecast_extrapolates_trend_and_seasonality(spark):
    rows = [
        ("steady", date(2020 + year, month, 1), float(year * month))
        for year in (1, 2, 3)
        for month in range(1, 13)
    ]
    rows += [("steady", date(1700, 1, 1), 5.0), ("steady", date(2024, 2, 9), 7.0)]
    rows += [("young", date(2023, 12, 1), 24.0), ("refunds", date(2023, 5, 1), -3.0)]
    rows += [("unborn", date(2024, 1, 1), 1.0)]
    sales_df = table(
        spark, rows, category="string", order_date="date", sales_amount="double"
    )
    forecast_df = forecast.forecast_months(sales_df, date(2024, 1, 1), months=2)
    # The outlier sale dated 1700 still has a tiny weight, so round to cents before comparing.
    rounded_forecast_expr = "round(forecast_sales, 2)"
    assert_same_rows(
        forecast_df.selectExpr(
            "category", "month(month_start)", rounded_forecast_expr, "actual_sales"
        ),
        [
            *[("steady", 1, 4.0, 0.0), ("steady", 2, 8.0, 7.0)],
            *[("young", 1, 2.0, 0.0), ("young", 2, 2.0, 0.0)],
            *[("refunds", 1, 0.0, 0.0), ("refunds", 2, 0.0, 0.0)],
        ],
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (repeat_purchase.repeat_purchase_model, "bought_again"),
        (forecast.category_sales_forecast, "actual_sales"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, odd_feeds, tmp_path, job, outcome
):
    tables = {
        name: read_feed_rows(odd_feeds, name) for name in ("prd_info", "px_cat_g1v2")
    }
    sales = read_feed_rows(odd_feeds, "sales_details")
    train_sales = [sale for sale in sales if (sale["sls_order_dt"] or 0) < 20240701]
    train_only_df = job(
        spark, write_feeds(tmp_path, sales_details=train_sales, **tables)
    ).drop(outcome)
    assert_same_rows(job(spark, odd_feeds).drop(outcome), train_only_df.dropna())


@pytest.mark.parametrize("first_month", [1, 4, 10])
def test_forecast_preserves_peak_of_short_season(spark, first_month):
    monthly_sales = {
        month: 900.0 if month == 12 else 10.0 for month in range(first_month, 13)
    }
    order_dates = [
        date(year, month, 1) for year in range(2020, 2025) for month in monthly_sales
    ]
    rows = [
        ("gifts", day, monthly_sales[day.month])
        for day in order_dates
        if day >= date(2020, 7, 1)
    ]
    sales_df = table(
        spark, rows, category="string", order_date="date", sales_amount="double"
    )
    forecast_df = forecast.forecast_months(sales_df, date(2024, 7, 1))
    expected = [(month, monthly_sales.get(month, 0.0)) for month in range(7, 13)]
    assert_same_rows(
        forecast_df.selectExpr("month(month_start)", "forecast_sales"), expected
    )


def test_large_vocabulary_retains_rare_tokens(spark):
    tokens_expr = "array_join(transform(sequence(id * 1000, id * 1000 + 999), n -> string(n)), ' ')"
    common_df = spark.range(270).selectExpr(
        f"{tokens_expr} AS product_name", "'Common' AS known_category"
    )
    rare_df = table(
        spark, [("zither", "Music")], product_name="string", known_category="string"
    )
    model = categories.train_category_model(common_df.union(common_df).union(rare_df))
    assert model.transform(rare_df).first().features.numNonzeros() == 1


def test_predicts_categories_from_product_names_only(spark, sample_feeds):
    products_df = categories.product_category_model(spark, sample_feeds)
    assert products_df.filter("predicted_category IS NULL").isEmpty()
    labeled_df = products_df.drop("predicted_category").dropna()
    train_df, holdout_df = labeled_df.randomSplit([0.7, 0.3], seed=7)
    uppercase_df = holdout_df.selectExpr(
        "upper(product_name) AS product_name", "known_category"
    )
    assert (
        categories.accuracy(uppercase_df, categories.train_category_model(train_df))
        >= 0.85
    )


def test_edge_case_names_each_map_to_one_known_category(spark, odd_feeds):
    rows = categories.product_category_model(spark, odd_feeds).collect()
    assert {row.predicted_category for row in rows} <= {
        row.known_category for row in rows
    } - {None}
    assert len({(row.product_name, row.predicted_category) for row in rows}) == len(
        {row.product_name for row in rows}
    )


@pytest.mark.parametrize(
    ("job", "rows_from_one_sale"),
    [
        (segments.customer_segments, 1),
        (repeat_purchase.repeat_purchase_model, 1),
        (recommendations.product_recommendations, 0),
        (forecast.category_sales_forecast, 6),
        (categories.product_category_model, 1),
    ],
)
def test_handles_empty_and_single_sale_feeds(
    spark, empty_feeds, tmp_path, job, rows_from_one_sale
):
    assert job(spark, empty_feeds).collect() == []
    single_sale_feeds = write_feeds(
        tmp_path,
        sales_details=[("O1", "AA-BB-1", 1, 20230101)],
        prd_info=[(1, "AA-BB-1", "?")],
        px_cat_g1v2=[("AA_BB", "Kitchen")],
    )
    assert job(spark, single_sale_feeds).dropna().count() == rows_from_one_sale
