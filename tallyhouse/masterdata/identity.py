"""Identity resolution: find customer ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import full_name
from tallyhouse.masterdata.customers import get_master_attributes
from tallyhouse.operators.graphs import find_connected_components
from tallyhouse.operators.joins import skew_join, lookup
from tallyhouse.operators.near_matches import find_one_edit_pairs
from tallyhouse.schemas import CUSTOMERS
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import scratch_table
from tallyhouse.warehouse.delivery import FeedBatch


def group_customers_by_shared_keys(customers: DataFrame) -> DataFrame:
    """Return each staged customer id with the minimum id and size of its connected component.

    Ids that share a customer key are grouped transitively. Each id is linked only to the minimum id
    for its key, so the edge count grows linearly with the ids per key. Only linked ids are included
    in the connected components search.
    """
    records = customers.filter("cst_id IS NOT NULL").select("cst_id", "cst_key")
    keyed_records = records.filter("cst_key IS NOT NULL")
    shared_keys = (
        keyed_records.groupBy("cst_key")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    edges = lookup(keyed_records, shared_keys, ["cst_key"], "inner").select(
        "cst_id", "first_id"
    )
    non_root_members = find_connected_components(edges).toDF("customer_id", "group_id")

    groups = non_root_members.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    members = lookup(non_root_members, groups, ["group_id"], "inner").unionByName(
        groups.selectExpr("*", "group_id AS customer_id")
    )
    return (
        records.selectExpr("cst_id AS customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customer ids by shared customer keys, following chains of reopened accounts."""
    return group_customers_by_shared_keys(FeedBatch(spark, source).staged(CUSTOMERS))


def find_similar_customers(master: DataFrame) -> DataFrame:
    """Find customer pairs with the same birth date and names within edit distance 1, ignoring case.

    Customers are deduplicated by birth date and name before the search. Matches are expanded back
    to customers at the end, so any work beyond the search is spent only on returned pairs.
    """
    customers = scratch_table(
        master.filter(
            "birth_date IS NOT NULL AND first_name != '' AND last_name != ''"
        ).selectExpr(
            "customer_id",
            "birth_date AS block",
            f"lower({full_name('first_name', 'last_name')}) AS text",
        )
    )
    distinct_names = scratch_table(
        customers.groupBy("block", "text").agg(
            F.min("customer_id").alias("id"), F.count("*").alias("row_count")
        )
    )
    exact_matches = distinct_names.filter("row_count > 1").selectExpr(
        "id AS id_a", "id AS id_b"
    )
    matches = scratch_table(
        find_one_edit_pairs(distinct_names.drop("row_count")).union(exact_matches)
    )

    with_name_ids = lookup(
        customers,
        distinct_names,
        ["block", "text"],
        "inner",
        sizes=lambda: distinct_names,
    )
    left_customers = with_name_ids.selectExpr(
        "id AS id_a", "customer_id AS one", "block AS birth_date"
    )
    right_customers = with_name_ids.selectExpr("id AS id_b", "customer_id AS other")
    # A match can fan out to many pairs, so repartition by the left customer before the second join.
    num_partitions = get_shuffle_partitions(master.sparkSession)
    left_matches = skew_join(matches, left_customers, ["id_a"]).repartition(
        num_partitions, "one"
    )
    return (
        skew_join(left_matches, right_customers, ["id_b"])
        .filter("id_a != id_b OR one < other")
        .selectExpr(
            "least(one, other) AS customer_id_a",
            "greatest(one, other) AS customer_id_b",
            "birth_date",
            "CAST(id_a != id_b AS INT) AS edits",
        )
    )


def likely_duplicate_customers(spark: SparkSession, source: str) -> DataFrame:
    """Find likely duplicate customer pairs with the same birth date and nearly identical names."""
    batch = FeedBatch(spark, source)
    return find_similar_customers(
        get_master_attributes(batch, "first_name", "last_name", "birth_date")
    )
