"""Connected components and PageRank of undirected graphs given as edge tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import ROWS_PER_TILE, lookup
from tallyhouse.sources.scratch import checkpoint, scratch_table

ITERATIONS_PER_CHECKPOINT = 5


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row.

    `edges` has two columns, one per endpoint. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) rewire the edges until every component is
    a star. The edge count never grows, and each iteration roughly halves the length of a path.
    """
    current_edges = scratch_table(_canonicalize_edges(edges.toDF("node", "other")))
    while not _is_star_forest(current_edges):
        current_edges = scratch_table(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that ``node`` > ``other``, and deduplicate."""
    endpoints = ("greatest(node, other) AS node", "least(node, other) AS other")
    return edges.filter("node != other").selectExpr(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame, *attribute_cols: str) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", *attribute_cols
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    violates_star = F.expr("min(other) < node AND count(*) > 1 AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(violates_star)
        .filter("unsettled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return lookup(edges, min_neighbours, ["other"]).selectExpr(
        "node", "coalesce(least, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), ["node"], "inner")
    return _canonicalize_edges(
        joined.selectExpr("IF(other = least, node, other) AS node", "least AS other")
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and weighted PageRank ``score``.

    `edges` lists each edge once, as three columns: two endpoints and a weight. Scores start
    uniform and sum to 1. To avoid straggler tasks, the edges of a high-degree node are salted
    once, and its score is replicated for each salt value (``tile``).
    """
    directed_edges = _symmetrize_edges(
        scratch_table(edges.toDF("node", "other", "weight")), "weight"
    )
    nodes = directed_edges.groupBy("node").agg(*_degree_aggregates())
    node_count = max(nodes.count(), 1)

    max_salt = f"(neighbours - 1) div {ROWS_PER_TILE}"
    salt = f"pmod(xxhash64(other), {max_salt} + 1) AS tile"
    with_degree = lookup(directed_edges, nodes.drop("strength"), ["node"], "inner")
    salted_edges = scratch_table(
        with_degree.selectExpr("node AS sender", salt, "other AS node", "weight")
    )

    next_score = (
        f"{(1 - damping) / node_count}D + {damping}D * sum(weight * rate) AS score"
    )
    scores = nodes.selectExpr("*", f"{1 / node_count}D AS score")
    for iteration in range(1, iterations + 1):
        messages = scores.selectExpr(
            "node AS sender",
            f"explode(sequence(0, {max_salt})) AS tile",
            "score / strength AS rate",
        )
        contributions = salted_edges.join(messages, ["sender", "tile"])
        scores = contributions.groupBy("node").agg(
            *_degree_aggregates(), F.expr(next_score)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores.drop("strength")


def _degree_aggregates() -> list[Column]:
    return [F.expr("count(*) AS neighbours"), F.expr("sum(weight) AS strength")]
