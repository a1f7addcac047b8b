"""Fault injection for simulating a job crash at a specific write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from gridtally.sources.stored import VersionedTable


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crash_at_version(
    name: str, version: int, after_write: bool = False
) -> Iterator[None]:
    """Crash before or after writing to table ``name`` when it has ``version`` prior versions."""
    original_publish = VersionedTable.publish

    def crashing_publish(
        table: VersionedTable, *args: object, **kwargs: object
    ) -> None:
        if not table.folder.endswith(f"/{name}") or len(table.versions()) != version:
            return original_publish(table, *args, **kwargs)
        if after_write:
            original_publish(table, *args, **kwargs)
        raise SimulatedCrash(f"interrupted at version {version} of {name}")

    with mock.patch.object(VersionedTable, "publish", crashing_publish):
        yield
