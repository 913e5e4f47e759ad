"""Readers for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.models.split import Split
from voltscope.registry import pricing
from voltscope.sources.tables import read_table, scan_table
from voltscope.streaming.feed import read_feed

REGISTRY_VIEW = "voltscope_registrations"


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed registry, which has one row per registration and no primary key."""
    return read_table(spark, data_dir, "registrations")


def catalog_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the typed registry as a temp view and read it back from the session catalog."""
    registrations(spark, data_dir).createOrReplaceTempView(REGISTRY_VIEW)
    return scan_table(spark, REGISTRY_VIEW)


def text_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a registry upload with all columns as strings, plus a unique ``row_id``."""
    return read_table(spark, data_dir, "registry_text")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV files, one row per line."""
    return read_table(spark, data_dir, "registry_lines")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed as a batch, one row per message delivery."""
    return read_table(spark, data_dir, "registry_feed")


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed as a stream, using a glob so the path can also be a single file."""
    return read_feed(spark, f"{data_dir.rstrip('/')}/{{registry_feed.parquet}}")


def price_split(spark: SparkSession, data_dir: str, *extra_columns: str) -> Split:
    """Return the price models' train/test split, materialized to avoid recomputation."""
    return pricing.split_price_data(
        registrations(spark, data_dir), extra_columns
    ).materialized()
