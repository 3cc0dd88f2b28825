"""Pairwise comparison within groups of any size, split into tiles that each fit in one task."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from radiocov.functions.sql import named_exprs
from radiocov.partitioning import salted_join, get_shuffle_partitions
from radiocov.sources.scratch import Scratch


def pack(
    members: DataFrame,
    scratch: Scratch,
    group: Sequence[str],
    key: str,
    share: str,
    settled: str = "false",
) -> DataFrame:
    """Hash-partition each group's members into ``blocks`` lists, dropping single-member groups.

    ``share`` is a SQL expression for the fraction of a block that a member occupies. Members that
    match the ``settled`` predicate need not be compared with each other, so they go in separate
    blocks numbered after the rest. Each block must be compared with the first ``partners`` blocks
    of its group. Members are assigned by a hash of ``key``, which makes every block a random
    sample. If no member is settled, block 0 is never empty.
    """
    member_cols = [name for name in members.columns if name not in group]
    share = f"least(double({share}), 1D)"
    group_sizes_df = members.groupBy(*group).agg(
        *named_exprs(
            count="count(*)",
            lowest=f"min({key})",
            open_blocks=f"ceil(sum(IF({settled}, 0, {share})))",
            settled_blocks=f"ceil(sum(IF({settled}, {share}, 0)))",
        )
    )
    group_sizes_df = scratch.keep(group_sizes_df.filter("count > 1"))
    hash_expr = f"IF({key} = lowest, 0, xxhash64({key}, open_blocks))"
    block_expr = f"IF({settled}, open_blocks + pmod({hash_expr}, settled_blocks), pmod({hash_expr}, open_blocks))"
    block_cols = named_exprs(
        block=block_expr,
        blocks="open_blocks + settled_blocks",
        partners=f"open_blocks + IF({settled}, 0, settled_blocks)",
    )
    return (
        salted_join(
            members, group_sizes_df, group, spread_by=[key], counts=group_sizes_df
        )
        .groupBy(*group, *block_cols)
        .agg(*named_exprs(members=f"collect_list(struct({', '.join(member_cols)}))"))
    )


def build_block_pairs(blocks_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return a ``members`` and ``others`` row per block pair; ``others`` is null for self-pairs."""
    self_pairs_df = blocks_df.filter("block < partners").selectExpr(
        "members", "NULL AS others"
    )
    cross_pairs_df = (
        blocks_df.filter("blocks > 1 AND partners > 0")
        .select("*", *named_exprs(partner="explode(sequence(0, partners - 1))"))
        .filter("partner != block")
        .select(
            "*",
            *named_exprs(low="least(block, partner)", high="greatest(block, partner)"),
        )
        .repartition(get_shuffle_partitions(blocks_df), *group, "low", "high")
        .groupBy(*group, "low", "high")
        .agg(*named_exprs(sides="collect_list(members)"))
        .filter("size(sides) = 2")
    )
    return cross_pairs_df.selectExpr(
        "sides[0] AS members", "sides[1] AS others"
    ).unionByName(self_pairs_df)


def sides(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.StructArray, pa.StructArray | None]]:
    """Yield the two blocks of each tile in a batch. The second is ``None`` for a self-pair."""
    for members, others in zip(batch["members"], batch["others"], strict=True):
        yield members.values, others.values if others.is_valid else None
