"""Sessionise handset samples by connection and station, with a 30-second inactivity gap.

Samples are first pre-aggregated into time slots the length of that gap. A slot never contains two
sessions, and a day has 2,880 slots, which bounds every later sort however many samples a connection
has. Stored sessions are split at hour boundaries, so a batch only rewrites the hourly partitions
of its own samples. The few partial sessions near a boundary are merged on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from radiocov.catalog import LIVE_SESSIONS
from radiocov.functions.radio import IS_WEAK, SERVING_DBM
from radiocov.functions.sql import named_exprs
from radiocov.functions.times import hour_start
from radiocov.sources.warehouse import Update, Warehouse
from radiocov.streaming.sinks import foreach_batch_idempotent, merge_partitions

SESSION_GAP_SECONDS = 30

_SESSION_GAP = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
_CONNECTION_KEYS = ("enbid", "ue_id")


def slots(samples: DataFrame) -> DataFrame:
    """Aggregate samples into partial sessions, one per connection and time slot."""
    slot = f"(ts - CAST(to_date(ts) AS timestamp_ntz)) DIV {_SESSION_GAP}"
    return (
        samples.filter("ue_id IS NOT NULL")
        .groupBy(*_CONNECTION_KEYS, *named_exprs(day="to_date(ts)", slot=slot))
        .agg(
            *named_exprs(
                first_ts="min(ts)",
                last_ts="max(ts)",
                samples="count(*)",
                weak_samples=f"count_if({IS_WEAK})",
                lowest_dbm=f"min({SERVING_DBM})",
            )
        )
        .drop("day", "slot")
    )


def _merge_sessions(partial_sessions: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge each connection's partial sessions that overlap or fall within the session gap."""
    keys = [*_CONNECTION_KEYS, *extra_keys]
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY first_ts ROWS BETWEEN UNBOUNDED PRECEDING"
    previous_end = f"max(last_ts) OVER ({window_prefix} AND 1 PRECEDING)"
    session_start = f"IF(first_ts <= reached + {_SESSION_GAP}, NULL, first_ts)"
    return (
        partial_sessions.select("*", *named_exprs(reached=previous_end))
        .select(
            "*",
            *named_exprs(
                began=f"max({session_start}) OVER ({window_prefix} AND CURRENT ROW)"
            ),
        )
        .groupBy(*keys, "began")
        .agg(
            *named_exprs(
                first_ts="min(first_ts)",
                last_ts="max(last_ts)",
                samples="sum(samples)",
                weak_samples="sum(weak_samples)",
                lowest_dbm="min(lowest_dbm)",
            )
        )
        .drop(*extra_keys, "began")
    )


def maintain_sessions(samples: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update ``live_sessions``. A late sample may merge two stored sessions."""

    def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        partial_sessions = existing_df.unionByName(new_df).select(
            "*", *named_exprs(hour=hour_start("first_ts"))
        )
        return _merge_sessions(partial_sessions, "hour")

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        merge_partitions(update, LIVE_SESSIONS, slots(batch_df), merge)

    rsrp_df = samples.select(*_CONNECTION_KEYS, "ts", "ltescrsrp")
    return foreach_batch_idempotent(rsrp_df, warehouse, "sessions", write_batch)


def read_handset_sessions(warehouse: Warehouse) -> DataFrame:
    """Read all sessions, including open ones, and merge those split at an hour boundary."""
    stored_df = warehouse.read(LIVE_SESSIONS)
    near_boundary = f"{hour_start(f'(first_ts - {_SESSION_GAP})')} != {hour_start(f'(last_ts + {_SESSION_GAP})')}"
    return stored_df.filter(f"NOT ({near_boundary})").unionByName(
        _merge_sessions(stored_df.filter(near_boundary))
    )
