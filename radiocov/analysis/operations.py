"""File ingestion health metrics from the ledger: latency, backlog and delivery gaps."""

from pyspark.sql import DataFrame

from radiocov.functions.names import base_name
from radiocov.functions.sql import literal, named_exprs
from radiocov.functions.times import hour_start, hours_between, seconds_between
from radiocov.operators.ledger import TASK_KEY

_PERCENTS = (50, 95)
_ONE_HOUR = "INTERVAL 1 HOUR"


def _exact_percentiles(durations: DataFrame, keys: list[str]) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``seconds``, one row per group and ``percent``.

    The ledger can be heavily skewed towards one server, so this avoids sorting entire groups. A
    histogram with one-second buckets locates each rank, and only the distinct values in that bucket
    are sorted.
    """
    partition_cols = ", ".join(keys)
    value_counts = durations.groupBy(
        *keys, "seconds", *named_exprs(second="floor(seconds)")
    ).count()
    target_buckets = (
        value_counts.groupBy(*keys, "second")
        .agg(*named_exprs(size="sum(count)"))
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {partition_cols} ORDER BY second) - size AS before",
            f"sum(size) OVER (PARTITION BY {partition_cols}) AS total",
        )
        .selectExpr("*", f"explode(array{_PERCENTS}) AS percent")
        .selectExpr("*", "(total * percent + 99) DIV 100 - before AS rank")
        .filter("rank BETWEEN 1 AND size")
        .select(*keys, "second", "percent", "rank")
    )
    running_count = (
        f"sum(count) OVER (PARTITION BY {partition_cols}, percent ORDER BY seconds)"
    )
    return (
        value_counts.join(target_buckets, [*keys, "second"])
        .select("*", *named_exprs(up_to=running_count))
        .filter("rank > up_to - count AND rank <= up_to")
        .select(*keys, "percent", "seconds")
    )


def ledger_latency(ledger: DataFrame) -> DataFrame:
    """Compute file counts and percentiles of wait time and run time per server and day."""
    keys = ["nid", "file_day"]
    dispatches = ledger.select("*", *named_exprs(file_day="to_date(filetime)"))
    wait_seconds = seconds_between("tasksend", "taskbegin")
    run_seconds = seconds_between("taskbegin", "taskend")
    unpivot_expr = (
        f"stack(2, 'wait', {wait_seconds}, 'run', {run_seconds}) AS (phase, seconds)"
    )
    durations = dispatches.selectExpr(*keys, unpivot_expr)
    pivot_exprs = {
        f"{phase}_p{percent}": (
            f"double(max(IF(phase = '{phase}' AND percent = {percent}, seconds, NULL)))"
        )
        for phase in ("wait", "run")
        for percent in _PERCENTS
    }
    percentiles = _exact_percentiles(durations.filter("seconds >= 0"), [*keys, "phase"])
    counts = dispatches.groupBy(*keys).agg(
        *named_exprs(
            dispatches="count(*)",
            files="count(DISTINCT filename)",
            finished="count(taskend)",
        )
    )
    return counts.join(
        percentiles.groupBy(*keys).agg(*named_exprs(**pivot_exprs)), keys, "left"
    )


def ledger_backlog(ledger: DataFrame) -> DataFrame:
    """Count opened, closed and still unfinished files per server and hour."""
    closed_at = "IF(ended IS NULL, NULL, greatest(sent, ended))"
    hourly_counts = (
        ledger.groupBy(*TASK_KEY)
        .agg(*named_exprs(sent="min(tasksend)", ended="min(taskend)"))
        .selectExpr("nid", f"stack(2, sent, true, {closed_at}, false) AS (at, opens)")
        .groupBy("nid", *named_exprs(hour_start=hour_start("at")))
        .agg(*named_exprs(opened="count_if(opens)", closed="count_if(NOT opens)"))
    )
    first_hour = hour_start("min(tasksend)")
    last_hour = hour_start("max(tasksend)")
    time_range = ledger.selectExpr(
        f"struct({first_hour} AS first, {hours_between(first_hour, last_hour)} AS hours)"
    )
    hour_spine = (
        ledger.select("nid")
        .distinct()
        .withColumn("span", time_range.scalar())
        .selectExpr("*", "explode(sequence(0, int(span.hours))) AS hour")
        .selectExpr("nid", "span.first + make_dt_interval(0, hour) AS hour_start")
    )
    backlog = "sum(opened - closed) OVER (PARTITION BY nid ORDER BY hour_start)"
    return (
        hour_spine.join(hourly_counts, ["nid", "hour_start"], "left")
        .fillna(0, ["opened", "closed"])
        .select("*", *named_exprs(backlog=backlog))
    )


def delivery_gaps(ledger: DataFrame) -> DataFrame:
    """Find ranges of hours with no dispatched files between consecutive deliveries of a feed.

    A feed is the set of files from one server whose names differ only in their timestamps.
    """
    timestamp_pattern = literal(r"(?<!\d)\d{14}(?!\d)")
    feed = f"regexp_replace({base_name('filename')}, {timestamp_pattern}, '*')"
    return (
        ledger.select("nid", *named_exprs(feed=feed, hour=hour_start("filetime")))
        .distinct()
        .selectExpr(
            "*", "lag(hour) OVER (PARTITION BY nid, feed ORDER BY hour) AS previous"
        )
        .select(
            "nid",
            "feed",
            *named_exprs(
                first_hour=f"previous + {_ONE_HOUR}",
                last_hour=f"hour - {_ONE_HOUR}",
                missing_hours=f"{hours_between('previous', 'hour')} - 1",
            ),
        )
        .filter("missing_hours > 0")
    )
