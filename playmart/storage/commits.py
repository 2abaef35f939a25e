"""The commit log: JSON files that record each table's data folders and loaded batches.

<root>/_commits/<table>/000000000007.json
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from playmart.schemas import Table
from playmart.storage.filesystem import Folder


class DataFolder(NamedTuple):
    """The output folder of a single write, or one partition within it."""

    folder: str
    part: str | None

    @property
    def path(self) -> str:
        return self.folder if self.part is None else f"{self.folder}/part={self.part}"


@dataclass
class Commit:
    """A snapshot of a table's state.

    ``table_id`` changes after every drop, and is None while the table does not exist. The current data
    starts at ``first_load``; later loads appended to it or overwrote partitions. ``batches`` maps each
    source to its latest batch number, and ``loads`` to that batch's load number. ``notes`` holds metadata
    recorded by the last load.
    """

    version: int = 0
    table_id: str | None = None
    first_load: int = 0
    last_load: int = 0
    types: dict[str, str] = field(default_factory=dict)
    layout: dict = field(default_factory=dict)
    pieces: list[DataFolder] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def declaration(self, name: str) -> Table:
        return Table.of(name, self.types, **self.layout)

    def within(self, parts: Iterable | None) -> list[DataFolder]:
        """Return the data folders of the given partitions, or all of them if ``parts`` is None."""
        partition_names = None if parts is None else set(map(str, parts))
        return [
            folder
            for folder in self.pieces
            if partition_names is None or folder.part in partition_names
        ]

    def without(self, data_folders: list[DataFolder]) -> list[DataFolder]:
        excluded = set(data_folders)
        return [folder for folder in self.pieces if folder not in excluded]


class CommitLog:
    """Reads and writes the commits under a warehouse's root."""

    def __init__(self, root: Folder):
        self._root = root
        self._seen_versions: dict[str, int] = {}

    def table_names(self) -> list[str]:
        """List every table that has ever had a commit."""
        return self._root.names("_commits/[^_]*")

    def latest(self, name: str) -> Commit:
        """Find the latest commit by exponential search from the last seen version. Relies on contiguous versions."""
        version = self._seen_versions.get(name, 0)
        step = 1
        while step:
            found = self._root.has(_commit_path(name, version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        self._seen_versions[name] = version
        return self.read(name, version)

    def read(self, name: str, version: int) -> Commit:
        payload = (
            json.loads(self._root.read(_commit_path(name, version))) if version else {}
        )
        return Commit(
            **{
                **payload,
                "pieces": [DataFolder(*entry) for entry in payload.get("pieces", [])],
            }
        )

    def write(self, name: str, commit: Commit) -> None:
        """Write a commit. Raises if another writer has already committed the same version."""
        self._root.create(
            _commit_path(name, commit.version), json.dumps(asdict(commit))
        )


def _commit_path(name: str, version: int) -> str:
    return f"_commits/{name}/{version:012d}.json"
