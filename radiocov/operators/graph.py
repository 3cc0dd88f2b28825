"""Graph algorithms on DataFrames of edges.

Each iteration uses partial aggregation and salts high-degree nodes in joins, so a node may have
any number of edges. Results are checkpointed to the scratch folder, so losing an executor
recomputes at most one iteration.
"""

from pyspark.sql import DataFrame

from radiocov.functions.sql import literal, named_exprs
from radiocov.partitioning import salted_join
from radiocov.sources.scratch import materialize, temporary_scratch

_EDGES_PER_SALT, _MAX_SALTS = 256, 1 << 16


def symmetrise_edges(edges: DataFrame, *keep: str) -> DataFrame:
    """Return each ``src`` to ``dst`` edge together with its reverse."""
    both_directions = "array(struct(src, dst), struct(dst AS src, src AS dst))"
    return edges.selectExpr(f"inline({both_directions})", *keep)


def _salts(degree: str) -> str:
    return f"int(least(ceil({degree} / {_EDGES_PER_SALT}), {_MAX_SALTS}))"


def join_edge_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Inner join edges to ``nodes`` on both endpoints, adding the structs ``of_src`` and ``of_dst``.

    Also adds ``src_salt`` and ``dst_salt``, with the number of salts scaled to the node's
    ``degree``. An iterative algorithm can therefore salt its high-degree nodes once and then join
    to :func:`replicate_nodes_by_salt` in each iteration.
    """
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        node_structs = nodes.selectExpr(
            f"node AS {endpoint}", f"struct(*) AS of_{endpoint}"
        )
        degrees = nodes.selectExpr(f"node AS {endpoint}", "degree AS count")
        salt = f"pmod(hash({opposite}), {_salts(f'of_{endpoint}.degree')}) AS {endpoint}_salt"
        edges = salted_join(
            edges, node_structs, [endpoint], spread_by=[opposite], counts=degrees
        ).selectExpr("*", salt)
    return edges


def replicate_nodes_by_salt(
    nodes: DataFrame, endpoint: str, *columns: str
) -> DataFrame:
    """Replicate each node's ``columns`` once per salt, for a salted join on the given endpoint."""
    salts = f"explode(sequence(0, {_salts('degree')} - 1)) AS {endpoint}_salt"
    return nodes.selectExpr(f"node AS {endpoint}", salts, *columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the component's smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never increase the edge count, and they shorten a path by a
    constant factor per iteration instead of by one edge.
    """
    with temporary_scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(_canonicalise_edges(edges))
        while True:
            symmetric_edges = symmetrise_edges(edges)
            # Converged to star graphs once every node with a smaller neighbour has degree 1.
            nodes, metrics = scratch.keep_and_measure(
                symmetric_edges.groupBy("src").agg(
                    *named_exprs(low="least(min(dst), src)", degree="count(*)")
                ),
                unfinished="count_if(low < src AND degree > 1)",
            )
            if not metrics["unfinished"]:
                return materialize(nodes.selectExpr("src AS node", "low AS component"))
            edges = scratch.keep(
                _small_star(scratch.keep(_large_star(symmetric_edges, nodes)))
            )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
    return ordered.filter("src != dst").distinct()


def _large_star(symmetric_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    degrees = nodes.withColumnRenamed("degree", "count")
    joined = salted_join(
        symmetric_edges.filter("dst > src"),
        nodes,
        ["src"],
        spread_by=["dst"],
        counts=degrees,
    )
    return joined.selectExpr("dst AS src", "low AS dst")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("src").agg(*named_exprs(low="min(dst)"))
    joined = salted_join(edges, min_neighbours, ["src"], spread_by=["dst"])
    return joined.selectExpr("IF(dst = low, src, dst) AS src", "low AS dst").distinct()


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the ``in_weight`` and PageRank ``score`` of each ``node``, using the edge ``weight``.

    Dangling nodes (no outgoing edges) distribute their score uniformly over all nodes.
    """
    with temporary_scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        nodes, metrics = scratch.keep_and_measure(
            edges.selectExpr(
                "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, sent, got)"
            )
            .groupBy("node")
            .agg(
                *named_exprs(
                    out_weight="sum(sent)", in_weight="sum(got)", degree="count(*)"
                )
            ),
            nodes="count(*)",
        )
        damped_weight = f"{literal(damping)} * weight / of_src.out_weight AS share"
        transitions = scratch.keep(
            join_edge_endpoints(edges, nodes).selectExpr(
                "src", "src_salt", "dst", "of_dst.degree", damped_weight
            )
        )
        # A score is the sum of incoming contributions plus a uniform base score. Scores sum to 1,
        # so the base score is the mass not propagated along edges, and no other total is needed.
        num_nodes = max(metrics["nodes"], 1)
        base_score = 1 / num_nodes
        contributions = nodes.selectExpr("node", "degree", "0D AS arrived")
        for _ in range(iterations):
            contributions, metrics = scratch.keep_and_measure(
                transitions.join(
                    replicate_nodes_by_salt(contributions, "src", "arrived"),
                    ["src", "src_salt"],
                    "left",
                )
                .groupBy(*named_exprs(node="dst"), "degree")
                .agg(
                    *named_exprs(
                        arrived=f"sum(share * (coalesce(arrived, 0) + {literal(base_score)}))"
                    )
                ),
                carried="coalesce(sum(arrived), 0)",
            )
            base_score = (1 - metrics["carried"]) / num_nodes
        return materialize(
            nodes.join(contributions, "node", "left").selectExpr(
                "node",
                "in_weight",
                f"coalesce(arrived, 0) + {literal(base_score)} AS score",
            )
        )
