"""Receipts of answered provider calls, kept in a shared folder while a send runs.

A task that is lost in the middle of a lane runs again from the lane's first
batch. It finds a receipt for every batch that was answered before, and takes
the result from there instead of calling the provider again.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyarrow import fs

TIMES = ("started_at", "finished_at")
PER_FILE = 500
LATEST = 25


@dataclass
class Lane:
    """The receipts of a lane that are still to share a file, as JSON text."""

    first: int
    latest: list[str] = field(default_factory=list)
    held: list[str] = field(default_factory=list)
    name: int = 0


class Receipts:
    """Reads and writes the receipts of one send; up to ``PER_FILE`` batches of a lane share a file.

    Object stores can't append, so each new receipt replaces a small file of the
    lane's ``LATEST`` receipts by one that also holds it. When that is full, its
    receipts join the lane's current large file. A receipt thus costs the same
    however many came before it, and a large send leaves few files.
    """

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            folder = "/" + folder.removeprefix("file:").lstrip("/")
        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.current: dict[int, Lane] = {}

    def of_lane(self, lane: int) -> dict[int, dict]:
        """Results of the lane's answered batches by batch number."""
        found = {}
        for info in self.files.get_file_info(fs.FileSelector(f"{self.root}/{lane}", allow_not_found=True)):
            if info.extension == "json":
                with self.files.open_input_stream(info.path) as stream:
                    results = json.loads(stream.read())
                found |= {int(b): r | {t: dt.datetime.fromisoformat(r[t]) for t in TIMES} for b, r in results.items()}
        return found

    def add(self, lane: int, batch_no: int, result: dict) -> None:
        """Store a batch's result."""
        if lane not in self.current:
            self.current[lane] = Lane(batch_no)
            self.files.create_dir(f"{self.root}/{lane}")
        own = self.current[lane]
        own.latest.append(f'"{batch_no}": {json.dumps(result | {t: result[t].isoformat() for t in TIMES})}')
        if len(own.latest) < LATEST:
            self._write(f"{lane}/{own.first}-latest", own.latest)
            return
        if not own.held:
            own.name = batch_no
        own.held += own.latest
        self._write(f"{lane}/{own.name}", own.held)  # the small file keeps its copies until the next receipt replaces it
        own.latest = []
        if len(own.held) >= PER_FILE:
            own.held = []

    def _write(self, name: str, receipts: list[str]) -> None:
        """A file gets its final name only when it is complete."""
        path = f"{self.root}/{name}"
        with self.files.open_output_stream(f"{path}.part") as stream:
            stream.write("{{{}}}".format(", ".join(receipts)).encode())
        self.files.move(f"{path}.part", f"{path}.json")
