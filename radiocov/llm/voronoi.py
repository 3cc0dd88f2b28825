"""Exact set similarity self-join using Jaccard distance, which is a metric.

Each set is assigned to a home region, the Voronoi region of its nearest pivot. It is also
replicated to every region where the triangle inequality cannot rule out a match, so all of a set's
matches are found in its home region. A region too large for one task is recursively partitioned
with new pivots (Jacox and Samet, "Metric Space Similarity Joins", 2008). A region that no pivots
can split effectively is a dense cluster of near-duplicates. Its core sets, those within half the
radius of the centre, match each other by the triangle inequality, so only the remaining pairs are
compared, in tiles (pairs of blocks).

Within a region, each set is encoded as a ``delta``: its symmetric difference from the top-level
pivot. The symmetric difference of two sets equals that of their deltas.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from radiocov.functions.sql import literal, named_exprs
from radiocov.llm.arrays import (
    to_struct_array,
    from_binary_array,
    offsets_to_row_ids,
    run_offsets,
)
from radiocov.llm.frames import with_arrow_columns
from radiocov.llm.shingle_index import build_prefix_postings
from radiocov.llm.tiles import pack, sides, build_block_pairs
from radiocov.partitioning import salted_join
from radiocov.sources.scratch import Scratch

# Tolerance added to distance bounds so that floating-point rounding cannot drop a match.
_SLACK = 1e-9
_MAX_PIVOTS = 16
_MAX_DEPTH = 16
# A split must reduce the number of comparisons below this fraction to justify its shuffle.
_USEFUL_SPLIT = 0.6
_DELTA_BYTES_PER_MEMBER = 2048
_COLUMNS_AT_ONCE = 4096

_SET = "struct<size: bigint, delta: binary>"
_MEMBERS = (
    "region string, node bigint, copies bigint, size bigint, delta binary, "
    "is_home boolean, is_core boolean, is_settled boolean"
)
_LINKS = "node bigint, peer bigint, links bigint"
_CROWD = "/*"


class _DeltaSets(NamedTuple):
    sizes: np.ndarray
    deltas: np.ndarray
    bounds: np.ndarray

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Return the incidence matrix of the deltas against the sorted shingles in ``columns``."""
        positions = np.minimum(columns.searchsorted(self.deltas), len(columns) - 1)
        found = columns[positions] == self.deltas
        matrix = np.zeros((len(self.sizes), len(columns)), np.float32)
        matrix[offsets_to_row_ids(self.bounds)[found], positions[found]] = 1
        return matrix


def _decode_sets(members: pa.StructArray) -> _DeltaSets:
    return _DeltaSets(
        members.field("size").to_numpy(),
        *from_binary_array(members.field("delta"), np.int64),
    )


def _concat_field(name: str, *blocks: pa.StructArray) -> np.ndarray:
    return np.concatenate(
        [block.field(name).to_numpy(zero_copy_only=False) for block in blocks]
    )


def _pairwise_jaccard_distances(
    left: _DeltaSets, right: _DeltaSets
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise distances between two blocks as (symmetric difference sizes, union sizes)."""
    values = np.sort(
        left.deltas if left is right else np.concatenate((left.deltas, right.deltas))
    )
    runs = run_offsets(values)
    repeated = values[runs[:-1][np.diff(runs) > 1]]
    differences = np.diff(left.bounds)[:, None] + np.diff(right.bounds)
    for start in range(0, len(repeated), _COLUMNS_AT_ONCE):
        columns = repeated[start : start + _COLUMNS_AT_ONCE]
        differences -= 2 * (
            left.incidence(columns) @ right.incidence(columns).T
        ).astype(np.int64)
    if left is right:
        np.fill_diagonal(differences, 0)
    return differences, (left.sizes[:, None] + right.sizes + differences) // 2


def _is_within_radius(
    left: _DeltaSets, right: _DeltaSets, radius: Fraction
) -> np.ndarray:
    differences, unions = _pairwise_jaccard_distances(left, right)
    return differences * radius.denominator <= unions * radius.numerator


def _compute_pivot_deltas(
    shingles: pa.ListArray, pivots: pa.ListArray
) -> tuple[list, list]:
    """Return each set's delta and distance to its pivot. Pivot-only shingles get the low bit set."""
    deltas, distances = [], []
    for shingle_set, pivot in zip(shingles, pivots, strict=True):
        merged = np.sort(
            np.concatenate((shingle_set.values.to_numpy(), pivot.values.to_numpy() | 1))
        )
        common = np.flatnonzero(merged[1:] ^ merged[:-1] == 1)
        delta = np.delete(merged, np.concatenate((common, common + 1)))
        deltas.append(delta.tobytes())
        distances.append(len(delta) / (len(delta) + len(common)))
    return deltas, distances


def _first_regions(sets: DataFrame, radius: Fraction, scratch: Scratch) -> DataFrame:
    """Assign and replicate sets to top-level regions, using roughly one pivot per cluster.

    Each set proposes the smallest set in its longest posting list as a pivot, so a cluster yields
    few distinct pivots. Its home region is that of the nearest pivot proposed by the sets in that
    list. It is replicated to the home region of every set it shares a posting list with, provided
    it is within ``radius`` of that region's covering ball.
    """
    postings = scratch.keep(build_prefix_postings(sets, radius, scratch))
    token_stats = postings.groupBy("token").agg(
        *named_exprs(count="count(*)", head="min(struct(size, node))")
    )
    token_stats = scratch.keep(token_stats.filter("count > 1"))

    def join_on_token(left: DataFrame, right: DataFrame) -> DataFrame:
        return salted_join(
            left, right, ["token"], spread_by=["node"], counts=token_stats
        )

    proposals = scratch.keep(
        join_on_token(postings, token_stats)
        .groupBy("node")
        .agg(*named_exprs(best="min(struct(-count, head, token))"))
        .selectExpr("node", "best.token", "best.head.node AS pivot")
    )
    pivots = sets.selectExpr("node AS pivot", "shingles AS centre")
    pivots = scratch.keep(pivots.join(proposals.select("pivot").distinct(), "pivot"))

    def find_candidate_pivots(
        node_tokens: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        """Pair each node with the pivots assigned to the sets in the same posting lists."""
        token_pivots = postings.join(
            assignments.select("node", "pivot"), "node"
        ).select("token", "pivot")
        return (
            join_on_token(node_tokens, token_pivots.distinct())
            .select("node", "pivot")
            .distinct()
        )

    def with_pivot_distances(pairs: DataFrame) -> DataFrame:
        pairs = scratch.keep(pairs)
        joined = salted_join(
            pairs.join(sets, "node"),
            pivots,
            ["pivot"],
            spread_by=["node"],
            counts=pairs.groupBy("pivot").count(),
        )
        joined = with_arrow_columns(
            joined,
            _compute_pivot_deltas,
            "delta binary, distance double",
            "shingles",
            "centre",
        )
        return joined.select("distance", "pivot", "node", "copies", "size", "delta")

    candidates = with_pivot_distances(
        find_candidate_pivots(proposals.drop("pivot"), proposals)
    )
    candidates = candidates.selectExpr("node", "struct(*) AS choice")
    home_members = scratch.keep(
        candidates.groupBy("node")
        .agg(*named_exprs(home="min(choice)"))
        .select("home.*")
    )
    covering_balls = home_members.groupBy("pivot").agg(
        *named_exprs(count="count(*)", cover="max(distance)")
    )
    replica_pairs = find_candidate_pivots(postings, home_members).join(
        home_members, ["node", "pivot"], "left_anti"
    )
    replicas = scratch.keep(with_pivot_distances(replica_pairs))
    replicas = salted_join(replicas, covering_balls, ["pivot"], spread_by=["node"])
    replicas = replicas.filter(f"distance <= cover + {literal(float(radius) + _SLACK)}")

    member_columns = ("string(pivot) AS region", "node", "copies", "size", "delta")
    members = home_members.selectExpr(*member_columns, "true AS is_home")
    members = members.union(replicas.selectExpr(*member_columns, "false AS is_home"))
    return members.selectExpr("*", "false AS is_core", "false AS is_settled")


def _compute_region_membership(distances: np.ndarray, radius: Fraction) -> np.ndarray:
    """Return a boolean matrix indicating which sets belong to each pivot's region.

    If a set has a match whose nearest pivot is ``p``, then by the triangle inequality its distance
    to ``p`` exceeds the distance to its own nearest pivot by at most twice the radius.
    """
    return (
        distances <= distances.min(axis=1, keepdims=True) + float(2 * radius) + _SLACK
    )


def _choose_pivots(sample: pa.StructArray, radius: Fraction) -> list[int]:
    """Choose the pivots that best split a sample, by farthest-first traversal of its home members.

    Return their indices, or an empty list if no split saves enough comparisons.
    """
    sets = _decode_sets(sample)
    home_indices = np.flatnonzero(_concat_field("is_home", sample))
    distances = np.divide(*_pairwise_jaccard_distances(sets, sets))
    pivots = list(home_indices[:1])
    best_pivots = []
    min_comparisons = _USEFUL_SPLIT * len(home_indices) * len(sample)
    while 0 < len(pivots) < min(_MAX_PIVOTS, len(home_indices)):
        pivots.append(
            home_indices[distances[home_indices][:, pivots].min(axis=1).argmax()]
        )
        region_sizes = _compute_region_membership(distances[:, pivots], radius).sum(
            axis=0
        )
        comparisons = region_sizes[
            distances[home_indices][:, pivots].argmin(axis=1)
        ].sum()
        if comparisons < min_comparisons:
            best_pivots = list(pivots)
            min_comparisons = comparisons
    return best_pivots


def _choose_centre(sample: pa.StructArray, radius: Fraction) -> list[dict]:
    """Build a centre from the shingles present in the majority of a sample.

    Return an empty list unless the resulting core sets outnumber the sample's replicas.
    """
    sets = _decode_sets(sample)
    values, counts = np.unique(sets.deltas, return_counts=True)
    delta = values[2 * counts > len(sample)]

    def net_size_change(shingles: np.ndarray) -> int:
        return len(shingles) - 2 * np.count_nonzero(shingles & 1)

    size = (
        sets.sizes[0]
        - net_size_change(sets.deltas[: sets.bounds[1]])
        + net_size_change(delta)
    )
    is_core = _is_within_radius(
        sets, _DeltaSets(np.array([size]), delta, np.array([0, len(delta)])), radius / 2
    )
    is_useful = is_core.sum() > (~_concat_field("is_home", sample)).sum()
    return [{"size": size, "delta": delta.tobytes()}] if is_useful else []


def _plan_regions(
    radius: Fraction, may_split: bool, samples: pa.ListArray
) -> tuple[list, list]:
    """Choose each region's pivots from one sample block, falling back to a centre or to neither."""
    all_pivots, centres = [], []
    for sample in (sample.values for sample in samples):
        pivot_indices = _choose_pivots(sample, radius) if may_split else []
        all_pivots.append([sample[position].as_py() for position in pivot_indices])
        centres.append([] if pivot_indices else _choose_centre(sample, radius))
    return all_pivots, centres


def _split_regions(
    radius: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each block's members to subregions, or mark them as an unsplittable dense cluster."""
    for batch in batches:
        for region, *list_scalars in zip(*batch.columns, strict=True):
            members, pivots, centre = (scalar.values for scalar in list_scalars)
            is_home = _concat_field("is_home", members)
            if len(pivots):
                distances = np.divide(
                    *_pairwise_jaccard_distances(
                        _decode_sets(members), _decode_sets(pivots)
                    )
                )
                rows, pivot_indices = np.nonzero(
                    _compute_region_membership(distances, radius)
                )
                members, regions = members.take(rows), [
                    f"{region}/{index}" for index in pivot_indices
                ]
                is_home = is_home[rows] & (
                    distances.argmin(axis=1)[rows] == pivot_indices
                )
                is_core = is_settled = np.zeros(len(rows), bool)
            else:
                regions = [f"{region}{_CROWD}"] * len(members)
                is_core = np.zeros(len(members), bool)
                is_settled = ~is_home
                if len(centre):
                    is_core = is_settled = _is_within_radius(
                        _decode_sets(members), _decode_sets(centre), radius / 2
                    )[:, 0]
            passthrough = {
                name: members.field(name)
                for name in ("node", "copies", "size", "delta")
            }
            flags = {"is_home": is_home, "is_core": is_core, "is_settled": is_settled}
            yield pa.record_batch({"region": regions, **passthrough, **flags})


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _join_tiles(
    radius: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the sets in each tile, emitting one row per matched set instead of one per pair."""
    for batch in batches:
        results = []
        for left, right in sides(batch):
            sets = _decode_sets(left)
            if right is None:
                blocks = [left]
                adjacency = _is_within_radius(sets, sets, radius)
                np.fill_diagonal(adjacency, False)
            else:
                blocks = [left, right]
                size = len(left) + len(right)
                adjacency = np.zeros((size, size), bool)
                adjacency[: len(left), len(left) :] = _is_within_radius(
                    sets, _decode_sets(right), radius
                )
                adjacency |= adjacency.T
            nodes = _concat_field("node", *blocks)
            has_match = adjacency.any(axis=1)
            link_counts = (
                adjacency
                @ _concat_field("copies", *blocks)
                * _concat_field("is_home", *blocks)
            )
            peers = nodes[_label_components(adjacency)]
            results.append(
                to_struct_array(
                    node=nodes[has_match],
                    peer=peers[has_match],
                    links=link_counts[has_match],
                )
            )
        if results:
            yield pa.RecordBatch.from_struct_array(pa.concat_arrays(results))


def _build_core_links(blocks: DataFrame) -> DataFrame:
    """Count the links among each dense cluster's core sets, which all match without comparison."""
    settled_members = blocks.filter("block >= partners").selectExpr(
        "region", "inline(members)"
    )
    core_members = settled_members.filter("is_core")
    totals = core_members.groupBy("region").agg(
        *named_exprs(count="count(*)", peer="min(node)", total="sum(copies)")
    )
    return salted_join(
        core_members, totals, ["region"], spread_by=["node"], counts=totals
    ).select("node", "peer", *named_exprs(links="IF(is_home, total - copies, 0)"))


def metric_join(
    sets: DataFrame, radius: Fraction, block_size: int, scratch: Scratch
) -> DataFrame:
    """Self-join ``sets``, matching nodes whose shingles are within Jaccard distance ``radius``.

    The input has ``node``, ``size``, ``copies`` and ``shingles`` columns, and the result has
    ``node``, ``peer`` and ``links``. The node-to-peer edges have the same connected components as
    the full match graph. Summing ``links`` for a node gives the total ``copies`` of its matches.
    Each task compares two blocks of about ``block_size`` sets at a time.
    """
    members = _first_regions(sets, radius, scratch)
    block_fraction = (
        f"greatest(length(delta) / {_DELTA_BYTES_PER_MEMBER}, 1) / {block_size}"
    )
    is_final = f"(blocks = 1 OR endswith(region, '{_CROWD}'))"
    final_blocks = []
    for depth in count():
        blocks, metrics = scratch.keep_and_measure(
            pack(
                scratch.keep(members),
                scratch,
                ["region"],
                "node",
                block_fraction,
                "is_settled",
            ),
            oversized=f"count_if(NOT {is_final})",
        )
        final_blocks.append(blocks.filter(is_final))
        if not metrics["oversized"]:
            break
        oversized = blocks.filter(f"NOT {is_final}")
        plans = with_arrow_columns(
            oversized.filter("block = 0"),
            partial(_plan_regions, radius, depth < _MAX_DEPTH),
            f"pivots array<{_SET}>, centre array<{_SET}>",
            "members",
        )
        plans = scratch.keep(
            plans.selectExpr("region", "blocks AS count", "pivots", "centre")
        )
        members = (
            salted_join(
                oversized,
                plans,
                ["region"],
                spread_by=["block"],
                counts=plans,
                rows_per_salt=1,
            )
            .select("region", "members", "pivots", "centre")
            .mapInArrow(partial(_split_regions, radius), _MEMBERS)
        )
    blocks = reduce(DataFrame.unionByName, final_blocks)
    tile_links = build_block_pairs(blocks, ["region"]).mapInArrow(
        partial(_join_tiles, radius), _LINKS
    )
    return tile_links.union(_build_core_links(blocks))
