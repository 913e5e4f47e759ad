"""Upserts and deletes by key on a large table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from voltscope.functions.sql import (
    Sql,
    alias_expressions,
    quote_identifier,
    quote_identifiers,
    literal,
)
from voltscope.operators.changes import latest_per_key
from voltscope.operators.frames import derive, other_columns
from voltscope.operators.joins import join_lookup
from voltscope.runtime import cached, materialize, compute_task_count
from voltscope.sources.partitioned import PARTITION_COLUMN, PartitionedTable

ROWS_PER_PART = 5_000_000
MIN_PARTS = 8
# Number of changed keys that fit in a broadcast. Larger merges run in batches within one commit.
KEYS_PER_STEP = 1_000_000

_VERSION, _REMOVED = "_version", "_removed"


class KeyedTable:
    """A table hash-partitioned by key, where each row stores the version of its latest change.

    Deletes are kept as tombstones so that an older change cannot restore a deleted row.
    """

    def __init__(
        self, spark: SparkSession, path: str, catalog_name: str | None = None
    ) -> None:
        self.parts = PartitionedTable(spark, path)
        self._spark = spark
        self._catalog_name = catalog_name

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self.parts.exists()

    def read(self) -> DataFrame:
        """Read the current rows, excluding tombstones."""
        return self.parts.read().where(f"NOT {_REMOVED}").drop(_VERSION, _REMOVED)

    def start(self, rows: DataFrame, key: str, version_type: str) -> None:
        """Overwrite the table with an initial snapshot, which may contain duplicate keys.

        Snapshot rows have a null version, so any change supersedes them.
        """
        n_parts = max(MIN_PARTS, compute_task_count(rows.count(), ROWS_PER_PART))
        metadata_exprs = {_VERSION: f"CAST(NULL AS {version_type})", _REMOVED: "false"}
        df = derive(
            rows,
            {**metadata_exprs, PARTITION_COLUMN: _hash_partition_expr(key, n_parts)},
        )
        self.parts.replace(df.withMetadata(_VERSION, {"key": key, "n_parts": n_parts}))
        self._publish()

    def merge(
        self, changes_df: DataFrame, version: Sequence[str], is_delete: Sql
    ) -> DataFrame:
        """Replace each changed key's rows with its latest change and return the current rows.

        The merge is idempotent. Changes may be out of order, duplicated or split across calls.
        """
        empty_df = self.parts.read([])
        key, n_parts = (
            empty_df.schema[_VERSION].metadata[name] for name in ("key", "n_parts")
        )
        exprs = {
            **{name: quote_identifier(name) for name in empty_df.columns},
            _VERSION: f"struct({', '.join(quote_identifiers(version))})",
            _REMOVED: f"({is_delete}) IS TRUE",
        }
        cast_exprs = {
            name: f"CAST({exprs[name]} AS {dtype})" for name, dtype in empty_df.dtypes
        }
        source_df = materialize(
            latest_per_key(
                changes_df.selectExpr(*alias_expressions(cast_exprs)), key, [_VERSION]
            )
        )
        partition_expr = _hash_partition_expr(key, n_parts)
        key_counts = (
            derive(source_df, {PARTITION_COLUMN: partition_expr})
            .groupBy(PARTITION_COLUMN)
            .count()
            .collect()
        )
        self.parts.rewrite(
            self._merged(
                source_df, key, partition_expr, _batch_partitions(sorted(key_counts))
            )
        )
        self._publish()
        return self.read()

    def _merged(
        self,
        source_df: DataFrame,
        key: str,
        partition_expr: Sql,
        batches: Iterable[list[str]],
    ) -> Iterator[DataFrame]:
        """Yield the merged rows for each batch of partitions. Unchanged rows are not shuffled."""
        for partitions in batches:
            target_df = self.parts.read(partitions)
            changes_df = source_df.where(
                f"{partition_expr} IN ({', '.join(partitions)})"
            )
            with cached(changes_df.select(quote_identifier(key))) as keys_df:
                matched_df = join_lookup(
                    target_df.where(f"{_VERSION} IS NOT NULL"), keys_df, key, "semi"
                )
                latest_df = latest_per_key(
                    changes_df.unionByName(matched_df), key, [_VERSION]
                )
                unchanged_df = derive(
                    join_lookup(target_df, keys_df, key, "anti"),
                    {PARTITION_COLUMN: partition_expr},
                )
                yield derive(latest_df, {PARTITION_COLUMN: partition_expr}).hint(
                    "rebalance", PARTITION_COLUMN
                ).unionByName(unchanged_df)

    def _publish(self) -> None:
        """Create or replace a view over the current rows if a catalog name is set."""
        if self._catalog_name:
            root = self.parts.folder.path
            folders = ",".join(
                path.removeprefix(f"{root}/") for path in self.parts.paths()
            )
            columns = quote_identifiers(
                other_columns(self.parts.read([]), [_VERSION, _REMOVED])
            )
            self._spark.sql(
                f"CREATE OR REPLACE VIEW IDENTIFIER({literal(self._catalog_name)}) AS "
                f"SELECT {', '.join(columns)} FROM parquet.{quote_identifier(root + '/{' + folders + '}')} "
                f"WHERE NOT {_REMOVED}"
            )


def _hash_partition_expr(key: str, n_parts: int) -> Sql:
    return f"pmod(xxhash64({quote_identifier(key)}), {n_parts})"


def _batch_partitions(key_counts: Iterable[tuple[int, int]]) -> list[list[str]]:
    batches: list[list[str]] = []
    remaining_capacity = 0
    for partition, n_keys in key_counts:
        if n_keys > remaining_capacity:
            batches.append([])
            remaining_capacity = KEYS_PER_STEP
        batches[-1].append(str(partition))
        remaining_capacity -= n_keys
    return batches
