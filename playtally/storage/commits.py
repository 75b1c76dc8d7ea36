"""Atomic, versioned writes to a plain folder.

Each write goes to a unique subfolder and is committed by creating an empty marker file of the same
name. Nothing is renamed, overwritten or deleted, so commits are also atomic on object stores,
readers of older versions are unaffected, and a failed write leaves the last commit intact::

    root/_commits/000000000007-3f9a1c2e
    root/000000000007-3f9a1c2e/part-....parquet
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from playtally.storage.folders import Location

_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]+$")


class Commit(NamedTuple):
    """A committed write's version number (starting at 1) and subfolder name."""

    number: int
    name: str


class VersionedFolder:
    """A folder of numbered versions, where the latest commit is the current version."""

    def __init__(self, root: Location):
        self.root = root
        self._markers = root / "_commits"

    @contextmanager
    def commit(self) -> Iterator[Location]:
        """Yield a new output folder and commit it as the next version if the block succeeds."""
        latest_commit = self.newest()
        name = f"{latest_commit.number + 1 if latest_commit else 1:012d}-{uuid.uuid4().hex[:8]}"
        yield self.root / name
        (self._markers / name).write_bytes(b"")

    def newest(self) -> Commit | None:
        """Return the commit with the highest version number, or None if there are no commits."""
        matches = filter(None, map(_COMMIT_NAME_PATTERN.search, self._markers.names()))
        return max(
            (Commit(int(match[1]), match.string) for match in matches), default=None
        )
