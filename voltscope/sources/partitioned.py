"""Partitioned Parquet tables with atomic partition overwrites."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltscope.sources.versions import VersionedFolder

PARTITION_COLUMN = "_part"
# An empty table in the first version that preserves the schema even if there are no partitions.
_COLUMNS_KEY = "columns"


class PartitionedTable:
    """A versioned table where each partition is read from the latest version that contains it.

    Versions store complete partitions. Input rows specify their partition in
    ``PARTITION_COLUMN``, which is not stored in the data files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = VersionedFolder(spark, path)
        self._spark = spark
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return any(
            self.folder.entries(first, _COLUMNS_KEY)
            for first in self.folder.current()[:1]
        )

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the schema path and the current paths of the given partitions (default: all)."""
        versions = self.folder.current()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored at {self.folder.path}")
        latest_paths = {path.rpartition("=")[2]: path for path in self._part_folders()}
        selected = (
            latest_paths.keys()
            if partitions is None
            else latest_paths.keys() & partitions
        )
        return [
            f"{versions[0].path}/{_COLUMNS_KEY}",
            *(latest_paths[p] for p in sorted(selected)),
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without opening other partitions' files."""
        paths = self.paths(partitions)
        self._schema = self._schema or self._spark.read.parquet(paths[0]).schema
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""

        def write(path: str) -> None:
            df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
                PARTITION_COLUMN
            ).parquet(path)
            df.drop(PARTITION_COLUMN).limit(0).write.parquet(f"{path}/{_COLUMNS_KEY}")

        self.folder.replace(write)
        self._schema = df.drop(PARTITION_COLUMN).schema

    def rewrite(self, dfs: Iterable[DataFrame]) -> None:
        """Overwrite only the partitions present in ``dfs``, in a single commit."""

        def write(path: str) -> None:
            for df in dfs:
                df.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)

        update_id = self.folder.latest().last + 1
        self.folder.commit(write, update_id, update_id)

    def superseded(self) -> list[str]:
        """Return the partition folders that a later version has replaced."""
        return sorted(set(self._part_folders()) - set(self.paths()))

    def tidy(self) -> None:
        """Delete superseded partitions written by this instance. They must not be in use."""
        superseded = set(self.superseded())
        self.folder.remove_own(lambda path: path in superseded)

    def _part_folders(self) -> list[str]:
        versions = self.folder.current()
        return [
            path
            for version in versions
            for path in self.folder.entries(version, f"{PARTITION_COLUMN}=*")
        ]
