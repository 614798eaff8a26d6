"""Fault injection that fails a job after a table's files are written but before they are committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from obslake.sources.warehouse import Table, TableSpec


@contextmanager
def stopped_while_writing(spec: TableSpec) -> Iterator[None]:
    """Fail the enclosed job on its first write to the table `spec`, and assert that the failure occurs."""
    original_write = Table._write

    def write_then_fail(table: Table, *args) -> list[str]:
        written_dirs = original_write(table, *args)
        if table.spec == spec:
            raise RuntimeError("stopped by the test")
        return written_dirs

    with mock.patch.object(Table, "_write", write_then_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
