"""Fault injection for simulating a crash partway through a job."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from tripmill.sinks.partitioned import PartitionedTable


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stop_at_write(after: int) -> Iterator[None]:
    """Let the first ``after`` writes to partitioned tables succeed, then raise ``SimulatedCrash``."""
    original_write = PartitionedTable.write
    call_counter = itertools.count()

    def write_or_crash(*args):
        if next(call_counter) >= after:
            raise SimulatedCrash("stopped on purpose")
        original_write(*args)

    with mock.patch.object(PartitionedTable, "write", write_or_crash):
        yield
