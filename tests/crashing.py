"""Fault injection helpers that crash a job after a write completes but before it is recorded."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from glucostride.sources.folders import Folder


class Crash(Exception):
    """A failure injected by a test."""


@contextmanager
def crash_after(n_writes: int, below: str = ""):
    """Raise `Crash` right after the n-th completed Parquet write whose path contains `below`."""
    original_staged = Folder.staged
    write_counter = count(1)

    @contextmanager
    def stage_then_crash(folder):
        with original_staged(folder) as staging:
            yield staging
        if (
            below in folder.path
            and (folder / "_SUCCESS").exists()
            and next(write_counter) == n_writes
        ):
            raise Crash(f"Crash after writing {folder.path}")

    with patch.object(Folder, "staged", stage_then_crash):
        yield


@contextmanager
def crash_after_renames(n_renames: int):
    """Raise `Crash` right after the n-th rename of a file or directory."""
    original_rename = Folder.rename
    rename_counter = count(1)

    def rename_then_crash(folder, target):
        original_rename(folder, target)
        if next(rename_counter) == n_renames:
            raise Crash(f"Crash after renaming {folder.path}")

    with patch.object(Folder, "rename", rename_then_crash):
        yield
