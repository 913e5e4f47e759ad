"""Helpers for reading Parquet and catalog tables and registering external tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.functions.sql import literal


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be one file or a directory."""
    return spark.read.parquet(get_table_path(folder, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by name."""
    return spark.read.table(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register ``name`` as an external catalog table over the Parquet files at ``path``.

    An existing external table has its location updated atomically, or is recreated if its schema
    has changed. Data files are not modified. A managed table or view with the same name is
    assumed to belong to someone else and causes a ``ValueError``.
    """
    schema = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if scan_table(spark, name).schema == schema:
            spark.sql(
                f"ALTER TABLE IDENTIFIER({literal(name)}) SET LOCATION {literal(path)}"
            )
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE IDENTIFIER({literal(name)})")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
