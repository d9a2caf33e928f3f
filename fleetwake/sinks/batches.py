"""Exactly-once, crash-safe batch writes to a folder.

A batch is written to a hidden staging folder, committed with a single commit log entry, and then moved into place.
An uncommitted batch has no effect. If a committed batch is interrupted, the next run to open the folder finishes
the moves.

Readers see plain files and never a partially written one, but publishing a batch is not atomic. During the moves,
or after a crash partway through them, a reader that bypasses this module may see only part of a batch, or new
files alongside the ones they replace.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import compress
from typing import Any

from pyspark.sql import SparkSession

from fleetwake.files import Folder, WorkFolder, parallel_map

CommitEntry = dict[str, Any]

_COMMITS_DIR = "_commits"
REPLACED_DIR = "_replaced"


class CommitLog:
    """A log of JSON commit entries, versioned from 1.

    Uses optimistic concurrency control: if two writers read the same latest version, only the first can append.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        upper_bound = 1
        while folder.exists(self._name(upper_bound)):
            upper_bound *= 2
        self.length = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not folder.exists(self._name(version)),
        )

    def last(self) -> CommitEntry | None:
        return self._read(self.length) if self.length else None

    def notes(self) -> list[CommitEntry]:
        return parallel_map(self._read, range(1, self.length + 1))

    def append(self, commit: CommitEntry) -> None:
        temp_path = f"{_COMMITS_DIR}/_{uuid.uuid4().hex}"
        self._folder.write_bytes(temp_path, json.dumps(commit).encode())
        try:
            self._folder.move(temp_path, self._name(self.length + 1))
        except FileExistsError as error:
            raise RuntimeError(
                f"another run wrote to {self._folder.uri} meanwhile; run this one again"
            ) from error
        self.length += 1

    def _read(self, version: int) -> CommitEntry:
        return json.loads(self._folder.read_bytes(self._name(version)))

    @staticmethod
    def _name(version: int) -> str:
        return f"{_COMMITS_DIR}/{version:010d}.json"


class BatchFolder:
    """An existing folder that is appended to in batches, with each batch's sources tracked in a commit log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path).require()
        self._log = CommitLog(self.folder)
        self._notes: list[CommitEntry] | None = None
        self.last_note = self._log.last() or {}
        if self.last_note:
            self._publish(self.last_note)

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return self._log.length

    def notes(self) -> list[CommitEntry]:
        if self._notes is None:
            self._notes = self._log.notes()
        return self._notes

    def held(self) -> dict[str, str]:
        """Map each ingested source to the settings of the batch that ingested it."""
        return {
            name: commit["settings"]
            for commit in self.notes()
            for name in commit["sources"]
        }

    def unseen(self, sources: Iterable[str], settings: str = "") -> list[str]:
        """Return the ``sources`` that have not been ingested yet.

        Raises ``ValueError`` if a source was ingested with different ``settings``: skipping it could lose
        rows, and reprocessing it could duplicate them.
        """
        sources, ingested = list(sources), self.held()
        for source in sources:
            if ingested.get(source, settings) != settings:
                raise ValueError(
                    f"{self.folder.uri} holds {source} under other settings: {ingested[source]}"
                )
        return [source for source in sources if source not in ingested]

    @contextmanager
    def batch(
        self,
        sources: Iterable[str] = (),
        settings: str = "",
        replaces: Iterable[str] = (),
        **metadata: Any,
    ) -> Iterator[str]:
        """Yield a staging path whose contents are committed and merged into the folder on successful exit.

        ``metadata`` is stored in the commit entry. Files listed in ``replaces`` are moved out only after the new
        files are in place, and are retained under ``_replaced`` until the folder's owner cleans them up.
        """
        staging = WorkFolder(self.folder)
        try:
            yield staging.path("files")
        except Exception:
            staging.remove()
            raise
        commit = {
            "staging": staging.name,
            "sources": list(sources),
            "settings": settings,
            "replaces": list(replaces),
        }
        self._commit(commit | metadata)
        self._publish(commit, discard=self._is_disposable(commit["replaces"]))
        staging.remove()

    def _is_disposable(self, files: list[str]) -> bool:
        """Return whether replaced files can be deleted immediately. Only allowed for files written by this run."""
        return False

    def _commit(self, commit: CommitEntry) -> None:
        self._log.append(commit)
        self.last_note = commit
        if self._notes is not None:
            self._notes.append(commit)

    def _publish(self, commit: CommitEntry, discard: bool = False) -> None:
        """Move a committed batch into place. Idempotent, even while the original run is still publishing it."""
        if not self.folder.exists(commit["staging"]):
            return
        self.folder.move_all(
            self._merge_moves(f"{commit['staging']}/files"), done_ok=True
        )
        archive_dir = (
            f"{commit['staging']}/replaced"
            if discard
            else f"{REPLACED_DIR}/{posixpath.basename(commit['staging'])}"
        )
        replaced_files = list(
            compress(
                commit["replaces"], parallel_map(self.folder.exists, commit["replaces"])
            )
        )
        parallel_map(
            self.folder.create,
            {f"{archive_dir}/{posixpath.dirname(name)}" for name in replaced_files},
        )
        self.folder.move_all(
            [(name, f"{archive_dir}/{name}") for name in replaced_files], done_ok=True
        )

    def _merge_moves(self, source_dir: str) -> list[tuple[str, str]]:
        """Plan the moves that merge ``source_dir`` into the folder.

        Paths missing from the target are moved whole. Directories that already exist are traversed breadth-first.
        """
        moves, pending_dirs = [], [source_dir]
        while pending_dirs:
            candidates = [
                (staged, staged.removeprefix(f"{source_dir}/"))
                for staged in self.folder.entries(pending_dirs)
            ]
            target_exists = parallel_map(
                self.folder.exists, [name for _, name in candidates]
            )
            moves += [
                move for move, exists in zip(candidates, target_exists) if not exists
            ]
            pending_dirs = [staged for staged, _ in compress(candidates, target_exists)]
        return moves
