"""End-to-end study pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.plans import inputs
from voltscope.registry.study import run_study
from voltscope.runtime import get_work_folder


def full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the registry, then write and list all reports, chart tables and model results."""
    return run_study(
        inputs.registrations(spark, data_dir), get_work_folder(spark, "study", data_dir)
    )
