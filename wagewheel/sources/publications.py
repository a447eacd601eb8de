"""Versioned manifests and concurrency control for the warehouse's Parquet folders.

Plain Parquet writes are not atomic, and nothing prevents concurrent writers. Jobs therefore only
write new folders, then publish a small versioned manifest that lists the active ones. The next
version is committed with a rename, which succeeds for only one of the competing writers.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from wagewheel.schema import Table
from wagewheel.sources.files import Folder

PUBLISHED_FOLDER = "published"
MANIFEST_FILE = "contents.json"
HEARTBEAT_SECONDS = 2.0
SILENCE_SECONDS = 30.0


class WarehouseBusy(RuntimeError):
    """Another run is writing to the warehouse."""


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


@dataclass
class Publication:
    """A versioned snapshot of the warehouse state.

    ``generation`` changes when the warehouse is reset. ``last_ids`` holds the highest surrogate
    keys ever assigned. ``bookmarks`` and ``progress`` track job progress and are committed with
    the data. ``loads`` logs the writes that this publication made visible.
    """

    number: int = 0
    generation: str = field(default_factory=unique_name)
    writer: str | None = None
    watermark: str | None = None
    schemas: dict[str, str] = field(default_factory=dict)
    tables: dict[str, list[str]] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)
    reports: dict[str, dict[str, float | None]] = field(default_factory=dict)
    quarantine: list[str] = field(default_factory=list)
    last_ids: dict[str, int] = field(default_factory=dict)
    bookmarks: dict[str, dict[str, dict]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    loads: list[dict[str, Any]] = field(default_factory=list)

    def declare(self, table: Table) -> None:
        """Register a table's layer and schema so that other tools can read it."""
        self.schemas[f"{table.layer}.{table.name}"] = table.schema
        self.tables.setdefault(table.name, [])


def get_latest_publication(folder: Folder) -> Publication | None:
    """Return the latest publication. Contiguous versions let exponential search avoid a listing."""
    version, stride = 0, 1
    while stride:
        if folder.exists(_manifest_path(version + stride)):
            version, stride = version + stride, stride * 2
        else:
            stride //= 2
    return (
        Publication(**json.loads(folder.read(_manifest_path(version))))
        if version
        else None
    )


def publish_next(folder: Folder, state: Publication) -> None:
    """Publish ``state`` as the next version, or raise ``WarehouseBusy`` on a commit conflict."""
    state.number += 1
    temp_dir = f"_draft-{unique_name()}"
    target = _publication_path(state.number)
    folder.write(
        f"{PUBLISHED_FOLDER}/{temp_dir}/{MANIFEST_FILE}", json.dumps(asdict(state))
    )
    # If the target already exists, the rename either fails or moves the temporary folder inside it.
    if not folder.rename(f"{PUBLISHED_FOLDER}/{temp_dir}", target) or folder.exists(
        f"{target}/{temp_dir}"
    ):
        raise WarehouseBusy(f"another run has published to {folder.root}")
    state.loads = []


@contextmanager
def heartbeat(folder: Folder) -> Iterator[str]:
    """Create a heartbeat file, yield its path, and refresh it until the context exits."""
    path = f"writers/{unique_name()}"
    stop_event = threading.Event()

    def write_heartbeats() -> None:
        while not stop_event.wait(HEARTBEAT_SECONDS):
            folder.write(path, "")

    folder.write(path, "")
    thread = threading.Thread(target=write_heartbeats, daemon=True)
    thread.start()
    try:
        yield path
    finally:
        stop_event.set()
        thread.join()
        folder.remove_file(path)


def is_writer_alive(folder: Folder, writer: str | None) -> bool:
    """Poll a writer's heartbeat file until it is updated, is removed, or times out.

    A killed writer is detected by the timeout. Wrongly declaring a writer dead is safe: the next
    version is already taken by the time it tries to publish.
    """
    if writer is None or not folder.exists(writer):
        return False
    initial_mtime = folder.modified(writer)
    while (mtime := folder.modified(writer)) is not None:
        if mtime != initial_mtime:
            return True
        if time.time() - mtime > SILENCE_SECONDS:
            break
        time.sleep(HEARTBEAT_SECONDS / 10)
    return False


def _publication_path(number: int) -> str:
    return f"{PUBLISHED_FOLDER}/{number:010d}"


def _manifest_path(number: int) -> str:
    return f"{_publication_path(number)}/{MANIFEST_FILE}"
