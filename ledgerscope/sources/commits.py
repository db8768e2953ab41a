"""A commit log of numbered directories, each visible only once it has a success marker.

Plain files are not transactional. Writing each change to a new directory makes it atomic:
readers never see a partial write, and a failed job leaves existing data intact.
"""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerscope.sources.files import Folder

COMMIT_COLUMN = "commit"
SUCCESS_MARKER = "_SUCCESS"

# Commit kinds, which determine how a commit affects previously committed rows.
APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

# Writer option that controls whether Spark writes the success marker itself.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_COMMIT_DIR_PATTERN = re.compile(rf"/{COMMIT_COLUMN}=(\d+)-([a-z]+)(-\w+)?\Z")


@dataclass(frozen=True)
class Commit:
    """A single commit directory in a ``CommitLog``."""

    path: str
    number: int
    kind: str
    suffix: str


class CommitLog:
    """Tracks the commits under a path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def finished(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        markers = self._folder.glob(f"{COMMIT_COLUMN}=*/{SUCCESS_MARKER}")
        return [_parse_commit_path(marker.rpartition("/")[0]) for marker in markers]

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot, from the latest REPLACE onward."""
        commits = self.finished()
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == REPLACE), default=0
        )
        return commits[start:]

    def find(self, token: str) -> Commit | None:
        """Return the completed commit for an idempotency token, if any."""
        return next(
            (c for c in self.finished() if c.suffix == _token_suffix(token)), None
        )

    def begin(self, kind: str, token: str | None = None) -> Commit:
        """Build the next commit's path, without reusing the numbers of aborted commits."""
        number = 1 + max((commit.number for commit in self._all()), default=0)
        suffix = _token_suffix(token) if token else ""
        return _parse_commit_path(
            f"{self._folder.path}/{COMMIT_COLUMN}={number:010d}-{kind}{suffix}"
        )

    def obsolete_paths(self) -> list[str]:
        """Return the superseded and aborted commit paths that a retention policy can delete."""
        current = self.current()
        latest_number = current[-1].number if current else 0
        return [
            c.path for c in self._all() if c.number < latest_number and c not in current
        ]

    def _all(self) -> list[Commit]:
        return [
            _parse_commit_path(path) for path in self._folder.glob(f"{COMMIT_COLUMN}=*")
        ]


def _parse_commit_path(path: str) -> Commit:
    number, kind, suffix = _COMMIT_DIR_PATTERN.search(path).groups("")
    return Commit(path, int(number), kind, suffix)


def _token_suffix(token: str) -> str:
    return "-" + hashlib.sha256(token.encode()).hexdigest()[:24]
