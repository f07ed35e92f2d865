"""Fault injection for testing job recovery on real data."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from ackline.sinks.writers import BatchWriter

Result = TypeVar("Result")


class PlannedFailure(RuntimeError):
    """A failure injected deliberately to test recovery."""


class Crash:
    """Injects a single failure the first time a job reaches a chosen point."""

    def __init__(self, armed: bool = True) -> None:
        self.armed = armed

    def strike(self) -> None:
        """If the injector is armed, disarm it and raise ``PlannedFailure``."""
        if self.armed:
            self.armed = False
            raise PlannedFailure("this failure is part of a recovery drill")

    def in_batch(self, failing_batch_no: int, after: BatchWriter) -> BatchWriter:
        """Wrap the writer ``after`` to inject the failure once ``failing_batch_no`` is written."""

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            after(batch_df, batch_no)
            if batch_no == failing_batch_no:
                self.strike()

        return write_batch


def with_restart(job: Callable[[], Result]) -> Result:
    """Run ``job``, retrying once after an injected failure. Other failures propagate."""
    try:
        return job()
    except PlannedFailure:
        pass
    except StreamingQueryException as error:
        if PlannedFailure.__name__ not in str(error):
            raise
    return job()
