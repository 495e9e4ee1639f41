"""Recommend new products to each customer using popularity and association rules.

A product's weight for a customer is its share of all purchases, plus a bonus for each association
rule from a product they bought to that product. A product with no matching rule cannot outrank the
customer's most popular unpurchased products. Scoring only rule-based and popular candidates
therefore gives the exact top N over the catalogue without a customer-product cross join.
"""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.baskets import find_product_pairs
from tallyhouse.functions.dates import date_literal
from tallyhouse.models.holdout import HOLDOUT_START
from tallyhouse.operators.groups import union_by_name, top_per_group
from tallyhouse.operators.joins import skew_join, lookup
from tallyhouse.operators.running import RunningAggregate, accumulate
from tallyhouse.operators.skew import HEAVY_ROWS, SkewSplit, split_by_skew
from tallyhouse.session import run_concurrently, get_shuffle_partitions
from tallyhouse.sources.scratch import scratch_table
from tallyhouse.sources.store import store_table
from tallyhouse.warehouse.delivery import FeedBatch

log = logging.getLogger(__name__)

RECOMMENDATIONS_PER_CUSTOMER = 5
# Association rule thresholds. Confidence is the share of orders with the antecedent that also
# contain the consequent; lift is the ratio of that share to the share expected by chance.
MIN_CONFIDENCE = 0.05
MIN_LIFT = 2
# Weight of a rule with confidence 1, expressed as a share of all purchases.
RULE_WEIGHT = 0.01
# Maximum array length when a product's rule consequents are batched and joined to its buyers.
LEADS_PER_ROW = 64

_CONFIDENCE_TYPE = "DECIMAL(7, 6)"


def mine_association_rules(sales: DataFrame) -> DataFrame:
    """Return ``product_key`` -> ``companion`` rules that meet the confidence and lift thresholds.

    ``confidence`` is a decimal so that its sums, and the resulting ranks, are deterministic.
    """
    both_directions = (
        "stack(2, product_a, product_b, orders_a, product_b, product_a, orders_b)"
    )
    confidence = f"CAST(pair_orders / orders AS {_CONFIDENCE_TYPE}) AS confidence"
    return (
        find_product_pairs(sales)
        .filter(f"lift >= {MIN_LIFT}")
        .selectExpr(
            f"{both_directions} AS (product_key, companion, orders)", "pair_orders"
        )
        .selectExpr("product_key", "companion", confidence)
        .filter(f"confidence >= {MIN_CONFIDENCE}")
    )


class _PurchaseHistory(NamedTuple):
    """Distinct customer-product purchases and their aggregates.

    Attributes:
        products: Each product's ``buyers``, 1-based popularity rank (``place``) and ``all_buyers``.
        owned: The same three columns for each purchased customer-product pair.
        customers: Each customer's ``owned_count`` and ``other_buyers``, the total buyer count of
            the products they have not purchased.
    """

    products: DataFrame
    owned: DataFrame
    customers: DataFrame


def _build_purchase_history(purchases: DataFrame) -> _PurchaseHistory:
    customer_products = scratch_table(
        purchases.select("customer_id", "product_key").distinct()
    )
    buyer_counts = customer_products.groupBy("product_key").agg(
        F.expr("count(*) AS buyers"), F.expr("-count(*) AS most_first")
    )
    ranked = accumulate(
        buyer_counts,
        [],
        ["most_first", "product_key"],
        place=RunningAggregate("sum", "1"),
    )
    all_buyers = ranked.selectExpr("sum(buyers)").scalar().alias("all_buyers")
    products = scratch_table(
        ranked.select("product_key", "place", "buyers", all_buyers)
    )
    sizes = partial(products.selectExpr, "product_key", "buyers AS row_count")
    enriched = lookup(
        customer_products, products, ["product_key"], "inner", sizes=sizes
    )
    owned = scratch_table(enriched.drop("product_key"))
    customers = owned.groupBy("customer_id").agg(
        F.expr("count(*) AS owned_count"),
        F.expr("max(all_buyers) - sum(buyers) AS other_buyers"),
    )
    return _PurchaseHistory(products, owned, scratch_table(customers))


def recommend(
    purchases: DataFrame, count: int = RECOMMENDATIONS_PER_CUSTOMER
) -> DataFrame:
    """Return each customer's top `count` products among those purchased only by other customers.

    ``score`` is the product's weight divided by the total buyer count of those products.
    """
    history, rules = run_concurrently(
        purchases.sparkSession,
        lambda: _build_purchase_history(purchases),
        lambda: scratch_table(mine_association_rules(purchases)),
    )
    candidates = scratch_table(_generate_candidates(history, rules, count))
    weighted = lookup(candidates, history.products, ["place"], "inner").selectExpr(
        "customer_id",
        "product_key",
        f"buyers + {RULE_WEIGHT}D * all_buyers * bonus AS weight",
    )
    order_by = [F.desc("weight"), F.asc("product_key")]
    return (
        top_per_group(weighted, ["customer_id"], count, order_by, "rec_rank")
        .join(history.customers, "customer_id")
        .selectExpr(
            "customer_id", "rec_rank", "product_key", "weight / other_buyers AS score"
        )
    )


def _generate_candidates(
    history: _PurchaseHistory, rules: DataFrame, count: int
) -> DataFrame:
    """Return each customer's candidate product ranks with their summed rule confidence.

    Candidates are aggregated from votes. Each vote has a ``confidence``, where null excludes an
    already purchased product, and a ``shortfall``: the minimum weight that rules must add for the
    product to reach the top `count`.
    """
    products, owned, customers = history
    consequents = _collect_rule_consequents(rules, products)
    rank_sizes = partial(products.selectExpr, "place", "buyers AS row_count")
    customer_sizes = customers.selectExpr("customer_id", "owned_count AS row_count")
    rule_weight = products.selectExpr(f"{RULE_WEIGHT}D * max(all_buyers)").scalar()

    def select_candidates(split: SkewSplit) -> DataFrame:
        rule_matches = skew_join(
            split.rows, consequents, ["place"], "left", sizes=rank_sizes
        )
        if split.is_heavy:
            votes = _heavy_customer_votes(
                rule_matches, split.rows, customer_sizes, count
            )
        else:
            votes = _light_customer_votes(rule_matches, products, count)
        return (
            votes.groupBy("customer_id", "place")
            .agg(
                F.expr("any(confidence IS NULL) AS is_owned"),
                F.expr("sum(confidence) AS bonus"),
                F.expr("min(shortfall) AS shortfall"),
            )
            .filter("NOT is_owned")
            .filter(F.ceil(rule_weight * F.col("bonus")) >= F.col("shortfall"))
            .select("customer_id", "place", "bonus")
        )

    splits = split_by_skew(
        owned.select("customer_id", "place"), ["customer_id"], customer_sizes
    )
    return union_by_name(map(select_candidates, splits))


def _collect_rule_consequents(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Batch consequents (place, buyers, confidence) into ``leads`` arrays per antecedent rank."""
    companions = products.selectExpr("product_key AS companion", "place", "buyers")
    consequents = lookup(rules, companions, ["companion"], "inner").selectExpr(
        "product_key", "struct(place, buyers, confidence) AS lead"
    )
    row_number = "row_number() OVER (PARTITION BY product_key ORDER BY lead.place)"
    batches = scratch_table(
        consequents.selectExpr("*", f"({row_number} - 1) div {LEADS_PER_ROW} AS list")
        .groupBy("product_key", "list")
        .agg(F.expr("collect_list(lead) AS leads"))
    )
    return scratch_table(
        lookup(batches, products, ["product_key"], "inner").select("place", "leads")
    )


def _light_customer_votes(
    rule_matches: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Generate votes for non-skewed customers, partitioned so aggregating them needs no shuffle.

    The threshold ``bar`` is the lowest buyer count among the customer's `count` most popular
    unpurchased products.
    """
    thresholds = products.filter(f"place <= {HEAVY_ROWS + count:d}")
    thresholds = F.broadcast(
        thresholds.selectExpr("place AS last_popular", "buyers AS bar")
    )
    unpurchased_ranks = f"array_except(sequence(1L, size(owned) + {count:d}), owned)"

    def build_votes_expr(ranks_col: str, confidence: str) -> str:
        typed_confidence = f"CAST({confidence} AS {_CONFIDENCE_TYPE})"
        vote = f"named_struct('place', each, 'buyers', bar, 'confidence', {typed_confidence})"
        return f"transform({ranks_col}, each -> {vote})"

    all_votes = f"concat(leads, {build_votes_expr('popular', '0BD')}, {build_votes_expr('owned', 'NULL')})"
    return (
        rule_matches.repartition(
            get_shuffle_partitions(rule_matches.sparkSession), "customer_id"
        )
        .groupBy("customer_id")
        .agg(
            F.expr("collect_set(place) AS owned"),
            F.expr("flatten(collect_list(leads)) AS leads"),
        )
        .withColumn("popular", F.expr(f"slice({unpurchased_ranks}, 1, {count:d})"))
        .join(thresholds, F.expr("array_max(popular) = last_popular"), "left")
        .selectExpr("customer_id", "bar", f"{all_votes} AS votes")
        .selectExpr("customer_id", "bar", "inline_outer(votes)")
        .selectExpr(
            "customer_id",
            "place",
            "confidence",
            "coalesce(bar - buyers, 0) AS shortfall",
        )
    )


def _heavy_customer_votes(
    rule_matches: DataFrame, owned: DataFrame, sizes: DataFrame, count: int
) -> DataFrame:
    """Generate votes for customers with too many purchased products for a single task."""
    rule_votes = rule_matches.selectExpr("customer_id", "inline(leads)")
    popularity_votes = _popular_candidate_ranks(owned, sizes, count).selectExpr(
        "*", "0BD AS confidence"
    )
    return union_by_name([rule_votes, popularity_votes, owned]).selectExpr(
        "*", "0 AS shortfall"
    )


def _popular_candidate_ranks(
    owned: DataFrame, sizes: DataFrame, count: int
) -> DataFrame:
    """Return a superset of each customer's top `count` unpurchased popularity ranks.

    Each such rank is at most `count` positions after the start of the ranking or a purchased rank.
    """
    top_owned_ranks = (
        lookup(owned, sizes, ["customer_id"], "inner", sizes=lambda: sizes)
        .filter(f"place < row_count + {count:d}")
        .select("customer_id", "place")
    )
    start_ranks = top_owned_ranks.union(owned.selectExpr("customer_id", "0").distinct())
    next_ranks = f"explode(sequence(place + 1, place + {count:d})) AS place"
    return start_ranks.selectExpr("customer_id", next_ranks)


def count_hits(recommendations: DataFrame, holdout_purchases: DataFrame) -> int:
    """Count the customers who later bought at least one of their recommended products."""
    keys = ["customer_id", "product_key"]
    customer_products = holdout_purchases.select(*keys).distinct()
    return (
        recommendations.join(customer_products, keys)
        .select("customer_id")
        .distinct()
        .count()
    )


def product_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Recommend five new products per customer based on purchases before the cutoff.

    Writes the ``recommendations`` table to `target` and logs the holdout hit count.
    """
    sales = FeedBatch(spark, source).fact_sales()
    purchases = sales.filter("customer_id IS NOT NULL AND product_key IS NOT NULL")
    before_cutoff = f"order_date < {date_literal(cutoff)}"
    recommendations = store_table(
        recommend(purchases.filter(before_cutoff)), "recommendations", target
    )
    hits = count_hits(recommendations, purchases.filter(f"NOT {before_cutoff}"))
    log.info("%d customers bought a recommended product from %s on", hits, cutoff)
    return recommendations
