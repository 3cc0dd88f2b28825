"""Reassign PCI groups to reduce collisions between cells on the same carrier.

The algorithm is a parallel local search. In each iteration, every cell that can reduce its cost
proposes its best move. Moves of two adjacent cells conflict if they leave the same group or enter
the same group, in which case only the higher-priority move is applied. The total cost therefore
decreases in every iteration, and the search stops at a local optimum where no single move helps.
"""

from itertools import count

from pyspark.sql import DataFrame

from radiocov.analysis.neighbours import PCI_GROUPS, build_overlap_edges
from radiocov.functions.sql import named_exprs, record
from radiocov.operators.graph import (
    replicate_nodes_by_salt,
    symmetrise_edges,
    join_edge_endpoints,
)
from radiocov.operators.inventory import get_cell_channels
from radiocov.sources.scratch import materialize, temporary_scratch

_COST_REDUCTION = "(costs[pci_group] - array_min(costs))"
_BEST_GROUP = "int(array_position(costs, array_min(costs)) - 1)"


def _co_channel_pairs(edges: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return edges between cells on the same carrier, with the ``pci_group`` of both endpoints."""
    channels = get_cell_channels(inventory).select(
        *named_exprs(node="eci", earfcn="earfcn", pci_group=f"pmod(pci, {PCI_GROUPS})")
    )
    cells = (
        edges.groupBy(*named_exprs(node="src"))
        .agg(*named_exprs(degree="count(*)"))
        .join(channels, "node")
    )
    return join_edge_endpoints(edges, cells).filter("of_src.earfcn = of_dst.earfcn")


def _cost_per_group(cost_template: str) -> str:
    """Build an array expression with one sum of ``cost_template`` per PCI group.

    The ``{group}`` placeholder in the template is replaced with the group index.
    """
    return f"array({', '.join(f'sum({cost_template.format(group=g)})' for g in range(PCI_GROUPS))})"


def _reassign_groups(cells: DataFrame, pairs: DataFrame, seed: int) -> DataFrame:
    """Run one local search iteration and return the updated group and costs of each cell."""
    # Prioritise by the order of magnitude of the cost reduction, then break ties by hash. With exact
    # values, a long chain of increasing reductions would make each cell wait for the next, taking
    # one iteration per cell.
    priority = record(
        size=f"floor(log2({_COST_REDUCTION}))",
        lot=f"xxhash64(node, {seed})",
        node="node",
    )
    proposals = cells.filter(f"{_COST_REDUCTION} > 0").select(
        "node", "degree", *named_exprs(old="pci_group", new=_BEST_GROUP, claim=priority)
    )
    neighbour_proposals = replicate_nodes_by_salt(
        proposals, "dst", "struct(old, new, claim) AS partner"
    )
    is_blocked = "partner.claim > claim AND (partner.old = old OR partner.new = new)"
    accepted_moves = (
        replicate_nodes_by_salt(proposals, "src", "degree", "old", "new", "claim")
        .join(pairs, ["src", "src_salt"])
        .join(neighbour_proposals, ["dst", "dst_salt"], "left")
        .groupBy(*named_exprs(node="src"), "degree", "old", "new")
        .agg(*named_exprs(outbid=f"count_if({is_blocked})"))
        .filter("outbid = 0")
    )
    # A move updates the cell's group and, for each neighbour, shifts the edge weight from the old
    # group's cost to the new group's.
    affected_pairs = replicate_nodes_by_salt(accepted_moves, "src", "old", "new").join(
        pairs, ["src", "src_salt"]
    )
    updates = affected_pairs.selectExpr(
        "old",
        "new",
        "stack(2, dst, weight, int(NULL), src, 0L, new) AS (node, weight, moved_to)",
    )
    cost_template = (
        "coalesce(costs[{group}], weight * (int(new = {group}) - int(old = {group})))"
    )
    updated_group = "coalesce(max(moved_to), max(pci_group))"
    return (
        cells.unionByName(updates, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *named_exprs(
                degree="max(degree)",
                pci_group=updated_group,
                costs=_cost_per_group(cost_template),
            )
        )
    )


def pci_replan(relations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the old and new PCI group and collision cost of each cell in a co-channel pair."""
    improvable_count = f"count_if({_COST_REDUCTION} > 0)"
    with temporary_scratch(relations.sparkSession) as scratch:
        edges = symmetrise_edges(build_overlap_edges(relations), "weight").groupBy(
            "src", "dst"
        )
        edges = scratch.keep(edges.agg(*named_exprs(weight="sum(weight)")))
        pairs = scratch.keep(_co_channel_pairs(edges, inventory))
        initial_cells, metrics = scratch.keep_and_measure(
            pairs.groupBy("of_src.node", "of_src.degree", "of_src.pci_group").agg(
                *named_exprs(
                    costs=_cost_per_group("IF(of_dst.pci_group = {group}, weight, 0)")
                )
            ),
            improvable=improvable_count,
        )
        cells, seeds = initial_cells, count()
        while metrics["improvable"]:
            updated_cells = _reassign_groups(cells, pairs, next(seeds))
            cells, metrics = scratch.keep_and_measure(
                updated_cells, improvable=improvable_count
            )
        before, after = (
            state.selectExpr(
                "node AS eci",
                f"pci_group AS {prefix}_group",
                f"costs[pci_group] AS {prefix}_cost",
            )
            for state, prefix in ((initial_cells, "old"), (cells, "new"))
        )
        return materialize(before.join(after, "eci"))
