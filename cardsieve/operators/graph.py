"""Graph algorithms over edge tables. High-degree nodes are distributed across tasks to handle skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cardsieve.operators.running import min_of, running
from cardsieve.operators.skew import find_hot_keys, salted_join
from cardsieve.sources.storage import Folder, materialize, scratch_path, write_table

_ITERATIONS_PER_PLAN = 10


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to `root`, the smallest node in its component, given undirected edges `a`-`b`.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and a chain of n nodes takes about
    log n iterations. It runs until every component is a star, with no iteration limit.
    """
    checkpoint_dir = None

    def checkpoint(df: DataFrame) -> DataFrame:
        """Write the edges for the next step and delete the previous checkpoint."""
        nonlocal checkpoint_dir
        previous_dir, checkpoint_dir = checkpoint_dir, Folder(
            edges.sparkSession, scratch_path(edges.sparkSession, "links")
        )
        checkpointed = write_table(df, checkpoint_dir.path)
        if previous_dir is not None:
            previous_dir.remove()
        return checkpointed

    current_edges = checkpoint(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(checkpoint(_large_star(current_edges))))
    return current_edges.select("node", col("other").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger `node` to the smaller `other`, and deduplicate."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_min_node(edges: DataFrame) -> DataFrame:
    """Add `least`, the minimum of a node and its neighbours. Neighbours are sorted, so a running minimum suffices."""
    return running(edges, ["node"], ["other"], least=min_of(least("node", "other")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _with_min_node(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return edges_to_larger.select(
        col("other").alias("node"), col("least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        _with_min_node(edges)
        .select(child_node.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def personalized_pagerank(
    edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute personalised PageRank on a bipartite graph with a fixed number of synchronous updates.

    Args:
        edges: distinct pairs of `left` and `right`, with the left node's `start` weight. Right nodes
            start at 0. It is scanned many times, so pass a materialized table.
        iterations: the number of updates, at least 1.
        damping: the fraction of a node's weight that comes from its neighbours at each update.

    Returns:
        `side` ("left" or "right"), `node`, `degree` and `weight`.

    Each side's weights depend only on the other side's previous weights, so the updates form two
    sequences that alternate between sides, one iteration apart. Storing both as columns lets each
    iteration scan the edges in only one direction, half the work of updating all nodes each time.
    """
    if iterations < 1:
        raise ValueError("there must be at least one step")
    hot_keys = {side: find_hot_keys(edges, [side]) for side in ("left", "right")}
    initial_weight = first("start")
    ranks = {
        "left": edges.groupBy("left").agg(
            count("*").alias("degree"),
            initial_weight.alias("behind"),
            ((1 - damping) * initial_weight).alias("ahead"),
        )
    }
    source, target = "left", "right"
    for iteration in range(1, iterations + 1):
        # Materialize the last iteration's source, which is read twice, and periodically truncate the lineage.
        if iteration == iterations or iteration % _ITERATIONS_PER_PLAN == 0:
            ranks[source] = materialize(ranks[source])
        contribs = ranks[source].select(
            source, *((col(c) / col("degree")).alias(c) for c in ("behind", "ahead"))
        )
        restart = (1 - damping) * initial_weight if target == "left" else lit(0.0)
        ranks[target] = (
            salted_join(edges, contribs, [source], hot_keys[source], spread=target)
            .groupBy(target)
            .agg(
                count("*").alias("degree"),
                *((restart + damping * F.sum(c)).alias(c) for c in ("behind", "ahead"))
            )
        )
        source, target = target, source

    def select_ranks(side: str, weight_col: str) -> DataFrame:
        return ranks[side].select(
            lit(side).alias("side"),
            col(side).alias("node"),
            "degree",
            col(weight_col).alias("weight"),
        )

    return select_ranks(source, "behind").unionByName(select_ranks(target, "ahead"))
