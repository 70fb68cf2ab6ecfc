"""Fault injection helpers for interrupting a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from feedsift.sinks.tables import Database


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def interrupted_after(owner: object, method: str, calls: int = 1) -> Iterator[None]:
    """Patch a method to raise after `calls` completed calls, and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_then_raise(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise SimulatedCrash("interrupted by the test")
        return result

    with (
        patch.object(owner, method, call_then_raise),
        pytest.raises(Exception, match="interrupted by the test"),
    ):
        yield


def reopen_in_new_catalog(database: Database) -> Database:
    """Reopen the database location, simulating a new session without a persistent metastore."""
    return Database.open(database.spark, f"{database.name}_later", database.location)
