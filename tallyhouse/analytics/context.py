"""Enrich sales with the customer and product attributes used for grouping."""

from pyspark.sql import DataFrame

from tallyhouse.masterdata.customers import get_master_attributes
from tallyhouse.masterdata.products import get_product_categories
from tallyhouse.operators.joins import lookup
from tallyhouse.warehouse.delivery import FeedBatch


def with_customer_attributes(
    sales: DataFrame, batch: FeedBatch, *attributes: str
) -> DataFrame:
    """Add customer master attributes to sales. Unmatched customers get nulls."""
    return lookup(sales, get_master_attributes(batch, *attributes), ["customer_id"])


def with_category(sales: DataFrame, batch: FeedBatch, how: str = "left") -> DataFrame:
    """Add the product's ``category`` to sales. An ``inner`` join drops sales without one."""
    return lookup(
        sales, get_product_categories(batch.dim_products()), ["product_key"], how
    )
