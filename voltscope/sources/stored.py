"""Parquet tables with atomic updates.

Readers see a consistent snapshot from either before or after an update, and an interrupted job
is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from voltscope.sources.keyed import KeyedTable
from voltscope.sources.partitioned import PartitionedTable
from voltscope.sources.tables import register_table, scan_table
from voltscope.sources.versions import Version, VersionedFolder


class StoredTable:
    """A table that is fully overwritten on each write and optionally registered in the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog_name: str | None = None,
        run_id: str | None = None,
    ) -> None:
        self.folder = VersionedFolder(spark, path, run_id)
        self._spark = spark
        self._catalog_name = catalog_name

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return bool(self.folder.current())

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self.folder.latest()
        if version.first > 0:
            raise ValueError(
                f"{self.folder.path} has unmerged updates; read it through its job"
            )
        return self._spark.read.parquet(version.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and read it back."""
        version = self.folder.replace(df.write.parquet)
        self.publish()
        return self._spark.read.schema(df.schema).parquet(version.path)

    def publish(self) -> None:
        """Register the latest version in the catalog if a catalog name is set."""
        if self._catalog_name:
            register_table(self._spark, self._catalog_name, self.folder.latest().path)


class MergedTable:
    """A keyed table that applies each numbered update exactly once.

    ``combine`` reduces rows to one per key, for example by summing or by keeping the latest, and
    must be associative. By default each update is merged with the whole table (copy-on-write),
    which suits a summary. With ``defer``, an update is compacted only with recent versions that
    cover a similar number of updates, and the rest are merged on read. After n updates a row has
    then been rewritten at most log2(n) times instead of n times, which suits a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        defer: bool = False,
    ) -> None:
        self.folder = VersionedFolder(spark, path)
        self._spark = spark
        self._combine = combine
        self._defer = defer

    def exists(self) -> bool:
        """Return whether an update has been committed."""
        return bool(self.folder.current())

    def read(self) -> DataFrame:
        """Read the current versions, merged to one row per key."""
        versions = self.folder.current()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored at {self.folder.path}")
        df = self._spark.read.parquet(*_get_version_paths(versions))
        return self._combine(df) if len(versions) > 1 else df

    def merge(self, df: DataFrame, update_id: int) -> bool:
        """Merge ``df`` unless ``update_id`` is already committed; return whether it was applied."""
        versions = self.folder.current()
        if versions and versions[-1].last >= update_id:
            return False
        first_id = versions[-1].last + 1 if versions else 0
        to_compact: list[Version] = []
        while versions and (
            not self._defer or versions[-1].n_updates <= update_id - first_id + 1
        ):
            to_compact.append(versions.pop())
            first_id = to_compact[-1].first
        if to_compact:
            existing_df = df.sparkSession.read.schema(df.schema).parquet(
                *_get_version_paths(to_compact)
            )
            df = df.union(existing_df)
        self.folder.commit(self._combine(df).write.parquet, first_id, update_id)
        return True


def open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table by name, or a stored table or plain Parquet by path.

    ``location`` is treated as a path if it contains a slash.
    """
    if "/" not in location:
        return scan_table(spark, location)
    for table in (KeyedTable(spark, location), StoredTable(spark, location)):
        if table.exists():
            return table.read()
    return spark.read.parquet(location)


def list_unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that a stored table no longer references, for a retention job to delete.

    Call this only when the table has no active writer, as the result includes uncommitted writes.
    """
    table = PartitionedTable(spark, path)
    unused_paths = sorted(_get_version_paths(table.folder.unused()))
    return unused_paths + table.superseded() if table.exists() else unused_paths


def _get_version_paths(versions: Sequence[Version]) -> list[str]:
    return [version.path for version in versions]
