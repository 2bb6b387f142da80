"""Durable checkpoints of a run's completed steps, used to resume after a restart."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict

from visitmart.storage.location import Location
from visitmart.storage.tables import StoredTable


class Journal:
    """Stores one small checkpoint file per step, listing the tables that the step wrote."""

    def __init__(self, folder: Location, on_step: Callable[[str], None]):
        self._folder = folder
        self._on_step = on_step
        self._finished = {name.removesuffix(".json") for name in folder.names()}

    def __contains__(self, step: str) -> bool:
        return step in self._finished

    def record(self, step: str, tables: Iterable[StoredTable] = ()) -> None:
        """Checkpoint a completed step, calling ``on_step`` only after the commit."""
        (self._folder / f"{step}.json").commit_text(
            json.dumps([asdict(table) for table in tables])
        )
        self._finished.add(step)
        self._on_step(step)

    def tables(self, step: str) -> list[StoredTable]:
        """Return the tables written by a completed step."""
        return [
            StoredTable(**table)
            for table in (self._folder / f"{step}.json").read_json()
        ]

    def once(
        self, step: str, run_step: Callable[[], list[StoredTable]]
    ) -> list[StoredTable]:
        """Run a step unless it has already completed, and return its tables either way."""
        if step in self:
            return self.tables(step)
        tables = run_step()
        self.record(step, tables)
        return tables
