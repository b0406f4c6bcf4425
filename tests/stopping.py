"""Fault injection helpers that crash a job partway through a table commit."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from filmstrata.sources.files import FileSystemClient


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


# Each crash point is a predicate on the target path of the rename that should fail.
CRASH_POINTS = {
    "before the mark": lambda target: target.endswith("/_PENDING"),
    "while applying": lambda target: not target.endswith("/_PENDING"),
}

parametrize_crash_points = pytest.mark.parametrize(
    "stop_point", CRASH_POINTS.values(), ids=CRASH_POINTS
)


@contextmanager
def stopping_at(stop_point: Callable[[str], bool]) -> Iterator[None]:
    """Raise `SimulatedCrash` instead of renaming when the target path matches `stop_point`."""
    original_rename = FileSystemClient.rename

    def rename_or_crash(fs: FileSystemClient, source: str, target: str) -> None:
        if stop_point(target):
            raise SimulatedCrash(target)
        original_rename(fs, source, target)

    with patch.object(FileSystemClient, "rename", rename_or_crash):
        yield


def run_until_crash(
    stop_point: Callable[[str], bool], job: Callable[[], object]
) -> None:
    """Run `job` and assert that it crashes at `stop_point`."""
    with stopping_at(stop_point), pytest.raises(SimulatedCrash):
        job()
