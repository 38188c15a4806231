"""Atomic commits to a folder, with optimistic concurrency control.

A commit is staged in a hidden folder and then renamed to ``commit=<number>``. Readers never see a partial commit, a
failed write changes nothing, and only one of two writers starting from the same state succeeds. Compacted commits
are named ``commit=<first>-<last>``. Superseded commits are retired only after their replacement is in place, so a
crash in between loses no data; the next commit of the same kind completes the cleanup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from missionlake.runtime.files import Location

_COMMIT_PREFIX = "commit="

# Callback that writes to the given path. It may return False if there is nothing to commit.
WriteFn = Callable[[str], bool | None]


class Commit(NamedTuple):
    first: int
    last: int
    is_merged: bool = False

    @property
    def name(self) -> str:
        return (
            f"{_COMMIT_PREFIX}{self.first}-{self.last}"
            if self.is_merged
            else f"{_COMMIT_PREFIX}{self.last}"
        )


class CommitLog:
    """Manages the commits in one folder."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def current(self) -> list[Commit]:
        """Return the commits not superseded by a compacted commit, in ascending order."""
        active_commits: list[Commit] = []
        for commit in sorted(
            self._listed(),
            key=lambda commit: (commit.first, -commit.last, not commit.is_merged),
        ):
            if not active_commits or commit.first > active_commits[-1].last:
                active_commits.append(commit)
        return active_commits

    def next_number(self) -> int:
        return max((commit.last for commit in self._listed()), default=-1) + 1

    def add(self, write_fn: WriteFn, number: int | None = None) -> None:
        """Write a commit, or raise ``FileExistsError`` if another writer has already reached its number."""
        number = self.next_number() if number is None else number
        with self.folder.temporary_child("_pending") as staging:
            if write_fn(staging.path) is False:
                return
            if number < self.next_number():
                raise FileExistsError(
                    f"Commit {number} of {self.folder.path} was written by another job"
                )
            staging.move_to(self.folder / Commit(number, number).name)

    def replace(
        self, write_fn: WriteFn, number: int | None = None, keep: int = 0
    ) -> None:
        """Write a commit and retire all but the latest ``keep`` earlier commits."""
        self.add(write_fn, number)
        self.retire(self.current()[: -1 - keep])

    def merge(self, write_fn: WriteFn, first: int, last: int) -> None:
        """Write a compacted commit that replaces commits ``first`` through ``last``."""
        with self.folder.temporary_child("_pending") as staging:
            write_fn(staging.path)
            staging.move_to(self.folder / Commit(first, last, is_merged=True).name)
        self.retire_merged()

    def retire_merged(self) -> None:
        self.retire(set(self._listed()) - set(self.current()))

    def retire(self, commits: Iterable[Commit]) -> None:
        for commit in commits:
            (self.folder / commit.name).retire()

    def _listed(self) -> list[Commit]:
        commit_ranges = (
            name.removeprefix(_COMMIT_PREFIX).split("-")
            for name in self.folder.names()
            if name.startswith(_COMMIT_PREFIX)
        )
        return [
            Commit(int(bounds[0]), int(bounds[-1]), len(bounds) > 1)
            for bounds in commit_ranges
        ]
