"""Join and partitioning helpers for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from radiocov.functions.sql import named_exprs

_MIN_SALTS, _MAX_SALTS = 16, 1024
_MAX_HOT_KEYS = 4096
_MAX_TASKS = 200_000
# A size estimate this large means the optimizer has no statistics.
_UNKNOWN_BYTES = 1 << 55
# Largest compressed size that a single task can safely process.
_SINGLE_TASK_MAX_BYTES = 8 << 20


def _size(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. Joins multiply sizes, so trust only small values."""
    return _size(df._jdf.queryExecution().optimizedPlan())


def get_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the DataFrame's input sources."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_size(leaves.apply(index)) for index in range(leaves.size()))


def get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a fact table to a dimension that grows with the network, such as cells or sites.

    The dimension is broadcast if it is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise
    every join key is salted to distribute hot keys across tasks, using as many salts as are useful
    while keeping the replicated dimension small relative to the facts. The salt is a hash of the
    facts' ``spread_by`` columns, so task retries are deterministic. ``how`` must be an inner join
    or any kind of left join. The fact columns come first, in their original order.
    """
    # Fail fast on a missing column, rather than only once the dimension is too large to broadcast.
    facts.selectExpr(*spread_by)
    dimension_bytes = estimate_size_bytes(dimension)
    if dimension_bytes <= facts.sparkSession._jconf.autoBroadcastJoinThreshold():
        joined_df = facts.join(broadcast(dimension), list(on), how)
    else:
        max_replicas = get_input_bytes(facts) // (4 * max(dimension_bytes, 1))
        num_salts = max(
            _MIN_SALTS, min(max_replicas, get_shuffle_partitions(facts), _MAX_SALTS)
        )
        salted_df = facts.select(
            "*", *named_exprs(_salt=f"pmod(hash({', '.join(spread_by)}), {num_salts})")
        )
        replicated_df = dimension.select(
            "*", *named_exprs(_salt=f"explode(sequence(0, {num_salts - 1}))")
        )
        joined_df = salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
    return joined_df.selectExpr(*dict.fromkeys(facts.columns + joined_df.columns))


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    counts: DataFrame | None = None,
    rows_per_salt: int = 64,
) -> DataFrame:
    """Join a skewed DataFrame to a table that is too large to broadcast or fully replicate.

    Only the most frequent keys are salted, each in proportion to its row count. The number of hot
    keys is capped so that they can be broadcast; any other key has a negligible share of the rows.
    Pass ``counts``, with a ``count`` per key, to avoid an extra scan. ``spread_by`` and ``how``
    are as in :func:`join_dimension`.
    """
    join_keys = list(on)
    counts = skewed_df.groupBy(join_keys).count() if counts is None else counts
    ranked_keys = counts.filter(f"count > {rows_per_salt}").orderBy(
        desc("count"), *join_keys
    )
    num_salts_expr = f"int(least(ceil(count / {rows_per_salt}), {get_shuffle_partitions(skewed_df)}))"
    hot_keys = broadcast(
        ranked_keys.limit(_MAX_HOT_KEYS).select(
            *join_keys, *named_exprs(_salts=num_salts_expr)
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, join_keys, "left")
            .select("*", *named_exprs(_salt=salt_expr))
            .drop("_salts")
        )

    salted_df = add_salt(
        skewed_df, f"pmod(hash({', '.join(spread_by)}), coalesce(_salts, 1))"
    )
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def prepare_for_skew_join(aggregates: DataFrame) -> DataFrame:
    """Repartition per-key aggregates so that Spark's skew join optimization can apply.

    Spark splits a skewed join only if both sides come directly from a shuffle, and aggregates
    already partitioned by the join key would skip that shuffle. Use this when they are too large
    to replicate for salting.
    """
    return aggregates.repartition(*aggregates.columns)


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return a task count targeting ``bytes_per_task`` of input each, with no core left idle."""
    input_bytes = get_input_bytes(df)
    is_size_known = input_bytes < _UNKNOWN_BYTES
    target_tasks = (
        math.ceil(input_bytes / bytes_per_task)
        if is_size_known
        else get_shuffle_partitions(df)
    )
    return max(get_default_parallelism(df), min(target_tasks, _MAX_TASKS))


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition so that ``partitionBy(column)`` writes a few reasonably sized files.

    The rebalance hint coalesces small partitions and splits large ones. On small inputs that would
    leave one task writing every file sequentially, so those are hash-partitioned across the cores.
    """
    if estimate_size_bytes(df) <= _SINGLE_TASK_MAX_BYTES:
        return df.repartition(get_default_parallelism(df), column)
    return df.hint("rebalance", column)
