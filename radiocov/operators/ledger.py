"""Operations on the ledger, which tracks when each file was dispatched, started and finished."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from radiocov.functions.names import base_name, extract_timestamp, parse_timestamp_hour
from radiocov.functions.sql import named_exprs
from radiocov.functions.times import hour_start
from radiocov.partitioning import prepare_for_skew_join
from radiocov.schemas import LEDGER, conform_to_schema

TASK_KEY = ("filename", "nid")

# Use null-safe equality: nid is null for files whose folder is not named after a server.
_TASK_JOIN_CONDITION = "filename = known_name AND nid <=> known_nid"


def _alias_task_key(tasks: DataFrame) -> DataFrame:
    return tasks.withColumnsRenamed({"filename": "known_name", "nid": "known_nid"})


def unseen(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the work items whose path has never been dispatched, regardless of task state."""
    return files.join(ledger.select("filename").distinct(), "filename", "left_anti")


def build_dispatch_records(work_items: DataFrame) -> DataFrame:
    """Build the ledger rows for newly dispatched work items."""
    initial_state = named_exprs(taskbegin="NULL", taskend="NULL", status="NULL")
    return conform_to_schema(work_items.select("*", *initial_state), LEDGER)


def filter_new_events(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest event per task and stage, if it advances a timestamp in the ledger."""
    grouped = events.filter("stage IN ('taskbegin', 'taskend')").groupBy(
        *TASK_KEY, "stage"
    )
    is_newer = (
        "coalesce(stamped_at > IF(stage = 'taskbegin', taskbegin, taskend), true)"
    )
    return grouped.agg(*named_exprs(stamped_at="max(stamped_at)")).join(
        _alias_task_key(ledger),
        expr(f"{_TASK_JOIN_CONDITION} AND {is_newer}"),
        "left_semi",
    )


def get_latest_stage_times(events: DataFrame) -> DataFrame:
    """Return each task's latest ``began`` and ``ended`` timestamps from the worker events."""
    return events.groupBy(*TASK_KEY).agg(
        *named_exprs(
            began="max(IF(stage = 'taskbegin', stamped_at, NULL))",
            ended="max(IF(stage = 'taskend', stamped_at, NULL))",
        )
    )


def merge_stage_times(ledger: DataFrame, stage_times: DataFrame) -> DataFrame:
    """Advance ledger timestamps to the latest known. The merge is idempotent and order-independent."""
    updates = {
        "taskbegin": "greatest(taskbegin, began)",
        "taskend": "greatest(taskend, ended)",
    }
    return ledger.join(
        _alias_task_key(prepare_for_skew_join(stage_times)),
        expr(_TASK_JOIN_CONDITION),
        "left",
    ).select(*named_exprs(**{name: updates.get(name, name) for name in LEDGER}))


def get_archive_tasks(archives: DataFrame) -> DataFrame:
    """Return each archive's ledger key and file name hour, falling back to its landing hour."""
    filename_hour = parse_timestamp_hour(extract_timestamp(base_name("file_path")))
    return archives.select(
        *named_exprs(
            filename="file_path",
            nid="nid",
            filetime=f"coalesce({filename_hour}, {hour_start('landed_at')})",
        )
    )


def with_prior_state(tasks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each task's ``prior_state``: ``new``, ``sent``, ``begun`` or ``finished``.

    ``all_begun`` is true if the task is in the ledger and all of its rows have a start time.
    """
    state_expr = """CASE WHEN count(taskend) > 0 THEN 'finished'
                    WHEN count(taskbegin) > 0 THEN 'begun' ELSE 'sent' END"""
    states = ledger.groupBy(*TASK_KEY).agg(
        *named_exprs(state=state_expr, unbegun="count_if(taskbegin IS NULL)")
    )
    return tasks.join(
        _alias_task_key(states), expr(_TASK_JOIN_CONDITION), "left"
    ).select(
        *tasks.columns,
        *named_exprs(prior_state="coalesce(state, 'new')", all_begun="unbegun <=> 0"),
    )


def unfinished(tasks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the unfinished tasks, with the columns added by :func:`with_prior_state`."""
    return with_prior_state(tasks, ledger).filter("prior_state != 'finished'")
