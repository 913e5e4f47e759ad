"""Versioned folders with atomic commits.

Each write goes to a new subfolder, which becomes visible only once its commit marker is written.
Nothing is renamed or overwritten, so this is as safe on an object store as on HDFS. Concurrent
writers to the same folder are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-(\d+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """A subfolder holding the result of updates ``first`` to ``last`` (zero-based, inclusive)."""

    first: int
    last: int
    path: str

    @property
    def n_updates(self) -> int:
        """The number of updates this version covers."""
        return self.last - self.first + 1


class VersionedFolder:
    """Commits versions under one path on any Hadoop-compatible file system.

    An instance deletes the versions it wrote one commit after they are superseded, which gives
    readers time to finish. Versions from earlier runs are never deleted; see ``unused``. New
    versions are tagged with ``run_id`` if one is given.
    """

    def __init__(
        self, spark: SparkSession, path: str, run_id: str | None = None
    ) -> None:
        self._run_marker = run_id and f"_RUN-{run_id}"
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._written: list[Version] = []
        self.path: str = self._files.makeQualified(root).toString()

    def current(self) -> list[Version]:
        """Return the committed versions that together cover all updates so far, oldest first."""
        active: list[Version] = []
        for version in sorted(self._versions(), key=lambda v: v.last, reverse=True):
            is_superseded = active and version.last >= active[0].first
            if not is_superseded and self._files.exists(self._marker(version)):
                active.insert(0, version)
        return active

    def latest(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        current = self.current()
        if not current:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return current[-1]

    def unused(self) -> list[Version]:
        """Return superseded and uncommitted versions, which a retention policy may delete."""
        current = self.current()
        return [version for version in self._versions() if version not in current]

    def is_from_this_run(self) -> bool:
        """Return whether the latest committed version is tagged with this instance's run ID."""
        latest = self.current()[-1:] if self._run_marker else []
        return any(self.entries(version, self._run_marker) for version in latest)

    def entries(self, version: Version, pattern: str) -> list[str]:
        """List the paths in ``version`` whose names match the glob ``pattern``."""
        matches = (
            self._files.globStatus(self._hadoop_path(f"{version.path}/{pattern}")) or []
        )
        return [f"{version.path}/{entry.getPath().getName()}" for entry in matches]

    def remove_own(self, should_delete: Callable[[str], bool]) -> None:
        """Delete entries matching ``should_delete``, only in versions written by this instance."""
        for version in self._written:
            for path in filter(should_delete, self.entries(version, "*")):
                self._files.delete(self._hadoop_path(path), True)

    def replace(self, write: Callable[[str], None]) -> Version:
        """Call ``write`` on a new path and commit it, superseding all earlier versions."""
        current = self.current()
        return self.commit(write, first=0, last=current[-1].last + 1 if current else 0)

    def commit(self, write: Callable[[str], None], first: int, last: int) -> Version:
        """Call ``write`` on a new path and commit it as updates ``first`` to ``last``."""
        in_use = self.current()
        version = Version(
            first, last, f"{self.path}/v{first:06}-{last:06}-{uuid.uuid4().hex[:8]}"
        )
        write(version.path)
        if self._run_marker:
            self._files.create(
                self._hadoop_path(f"{version.path}/{self._run_marker}")
            ).close()
        self._files.create(self._marker(version)).close()

        for previous in self._written:
            if previous not in in_use:
                self._files.delete(self._hadoop_path(previous.path), True)
        self._written = [
            previous for previous in self._written if previous in in_use
        ] + [version]
        return version

    def _versions(self) -> list[Version]:
        entries = self._files.globStatus(self._hadoop_path(f"{self.path}/v*-*-*")) or []
        matches = (
            _VERSION_NAME_PATTERN.fullmatch(entry.getPath().getName())
            for entry in entries
        )
        return [
            Version(int(m[1]), int(m[2]), f"{self.path}/{m[0]}") for m in matches if m
        ]

    def _marker(self, version: Version):
        return self._hadoop_path(f"{version.path}/{COMMIT_MARKER}")
