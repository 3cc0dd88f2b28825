"""Detect stalled tasks and schedule their retries with exponential backoff.

Discovery skips paths that were already dispatched, so without retries a file whose transfer failed
would never arrive. Every dispatch adds a ledger row, so attempt counts come from the ledger alone.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from radiocov.functions.sql import literal, named_exprs
from radiocov.operators.ledger import TASK_KEY

_MAX_ATTEMPTS = 16


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff: wait ``hours`` after the first attempt, doubling after each retry."""

    hours: int = 2
    max_sends: int = 4

    def __post_init__(self):
        if self.hours < 1 or not 1 <= self.max_sends <= _MAX_ATTEMPTS:
            raise ValueError(
                f"a task needs an hour or more, and 1 to {_MAX_ATTEMPTS} sendings"
            )


def get_unfinished_tasks(
    ledger: DataFrame, as_of: datetime, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return unfinished tasks with their ``sends``, ``last_activity``, ``due_at`` and ``verdict``.

    The verdict is ``waiting`` before ``due_at``. From then on it is ``due``, or ``given_up`` once
    the task has reached ``max_sends`` attempts. Ledger rows with the same dispatch time count as
    one attempt, and a ``taskbegin`` resets the backoff timer.
    """
    tasks = ledger.groupBy(*TASK_KEY).agg(
        *named_exprs(
            sends="size(collect_set(tasksend))",
            last_activity="max(greatest(tasksend, taskbegin))",
            ends="count(taskend)",
        )
    )
    backoff_hours = f"shiftleft({policy.hours}, least(sends, {policy.max_sends}) - 1)"
    verdict = f"""CASE WHEN due_at > {literal(as_of)} THEN 'waiting'
                       WHEN sends < {policy.max_sends} THEN 'due' ELSE 'given_up' END"""
    return (
        tasks.filter("ends = 0")
        .drop("ends")
        .select(
            "*",
            *named_exprs(
                due_at=f"last_activity + make_dt_interval(0, {backoff_hours})"
            ),
        )
        .select("*", *named_exprs(verdict=verdict))
    )
