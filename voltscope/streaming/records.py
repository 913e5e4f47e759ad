"""Streaming jobs that append one row per message."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltscope.functions.sql import null_unless
from voltscope.models.linear import LinearModel
from voltscope.registry import pricing, rules
from voltscope.registry.cleaning import clean_registry
from voltscope.registry.schema import REGISTRY_COLUMNS
from voltscope.sources.versions import VersionedFolder
from voltscope.streaming.base import AppendJob
from voltscope.streaming.feed import deduplicate_messages


class CleanRecords(AppendJob):
    """Cleans, deduplicates and appends incoming records."""

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        cleaned_df = clean_registry(feed_df.where(f"NOT {rules.IS_REMOVAL}"))
        return deduplicate_messages(cleaned_df, *REGISTRY_COLUMNS)


class PriceScores(AppendJob):
    """Predicts a price for each incoming record using a linear model that is fitted only once."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._models = VersionedFolder(spark, f"{job_dir}/model")

    def ensure_model(self, registrations_df: DataFrame) -> None:
        """Fit and save a model only if none exists, so predictions are stable across restarts."""
        if not self._models.current():
            model = pricing.fit_linear_price(
                pricing.split_price_data(registrations_df).train
            )
            self._models.replace(partial(model.save, self.spark))

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        model = LinearModel.load(self.spark, self._models.latest().path)
        prediction = null_unless(rules.HAS_PRICE_FEATURES, model.formula)
        records_df = feed_df.where(f"NOT {rules.IS_REMOVAL}")
        return deduplicate_messages(
            records_df, rules.VEHICLE_ID, f"{prediction} AS prediction"
        )
