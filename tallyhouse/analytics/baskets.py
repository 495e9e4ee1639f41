"""Market basket analysis. A basket is the set of products in one order."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.graphs import page_rank
from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.warehouse.delivery import FeedBatch

MIN_ORDERS = 5
BUNDLE_SIZES = range(3, 5)
CENTRALITY_ITERATIONS = 20
CENTRALITY_DAMPING = 0.85


def _select_basket_items(sales: DataFrame) -> DataFrame:
    return sales.selectExpr("order_number AS basket", "product_key AS item").dropna()


def find_product_pairs(sales: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` baskets.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    pairs = find_frequent_itemsets(
        _select_basket_items(sales), min_orders, range(2, 3), count_baskets=True
    )[2]
    return pairs.selectExpr(
        "least(item_1, item_2) AS product_a",
        "greatest(item_1, item_2) AS product_b",
        "support AS pair_orders",
        "IF(item_1 < item_2, support_1, support_2) AS orders_a",
        "IF(item_1 < item_2, support_2, support_1) AS orders_b",
        "double(support) * baskets / support_1 / support_2 AS lift",
    )


def bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders in the batch, with their lift."""
    return find_product_pairs(FeedBatch(spark, source).fact_sales())


def find_product_bundles(sales: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Find itemsets of three or four products in at least `min_orders` baskets, keys ascending."""

    def to_sorted_arrays(size: int, itemsets: DataFrame) -> DataFrame:
        item_cols = ", ".join(f"item_{i + 1}" for i in range(size))
        return itemsets.selectExpr(
            f"sort_array(array({item_cols})) AS products", "support"
        )

    itemsets_by_size = find_frequent_itemsets(
        _select_basket_items(sales), min_orders, BUNDLE_SIZES
    )
    return union_by_name(
        to_sorted_arrays(size, df) for size, df in itemsets_by_size.items()
    ).selectExpr(
        *(f"get(products, {i}) AS product_{i + 1}" for i in range(BUNDLE_SIZES[-1])),
        "support AS order_count",
    )


def frequent_bundles(spark: SparkSession, source: str) -> DataFrame:
    """Return sets of three or four products that co-occur in at least five orders in the batch."""
    return find_product_bundles(FeedBatch(spark, source).fact_sales())


def compute_product_pagerank(
    sales: DataFrame, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Compute product PageRank, weighting edges by the number of shared baskets."""
    edges = find_product_pairs(sales, min_orders).select(
        "product_a", "product_b", "pair_orders"
    )
    scores = page_rank(edges, CENTRALITY_ITERATIONS, CENTRALITY_DAMPING)
    return scores.withColumnRenamed("node", "product_key")


def product_centrality(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph, to identify anchor products."""
    return compute_product_pagerank(FeedBatch(spark, source).fact_sales())
