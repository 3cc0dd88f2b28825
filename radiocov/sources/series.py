"""Commits with gapless sequence numbers, which consumers can track as offsets."""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from radiocov.sources.warehouse import Update, Warehouse


def find_first_free_index(is_taken: Callable[[int], bool], start: int = 0) -> int:
    """Find the first free index after a contiguous run of taken ones, using exponential search."""
    step = 1
    while is_taken(start + step - 1):
        start, step = start + step, 2 * step
    return start + bisect_left(
        range(start, start + step - 1), True, key=lambda n: not is_taken(n)
    )


@dataclass(frozen=True)
class CommitSequence:
    """A sequence of commits named ``<name>-0``, ``<name>-1`` and so on."""

    warehouse: Warehouse
    name: str

    def commit(self, sequence_number: int) -> str:
        return f"{self.name}-{sequence_number}"

    def end(self, start: int = 0) -> int:
        """Return the next sequence number, assuming all numbers before ``start`` are committed."""
        return find_first_free_index(
            lambda n: self.warehouse.has_commit(self.commit(n)), start
        )

    def extend[T](self, job: Callable[[Update], T]) -> T:
        """Run a job and commit its writes under the next sequence number.

        The job sees all earlier commits. If a concurrent job commits that number first, this job
        is retried with a new one.
        """
        while True:
            commit_name = self.commit(self.end())
            try:
                with self.warehouse.update(commit_name) as update:
                    return job(update)
            except FileExistsError:
                if not self.warehouse.has_commit(commit_name):
                    raise
