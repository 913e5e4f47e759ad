"""Batch jobs that update stored tables and models from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.functions.sql import literal
from voltscope.models.selection import ModelInService, run_champion_challenger
from voltscope.operators.frames import aggregate
from voltscope.plans import inputs
from voltscope.plans.shared_sql import CLEAN, LATEST_MESSAGES, MESSAGES, upper
from voltscope.registry import pricing
from voltscope.registry.rules import PRICE
from voltscope.registry.upkeep import (
    SENT_MONTH,
    RangeSummary,
    merge_feed,
    initialize_registry,
)
from voltscope.runtime import cached, new_work_folder
from voltscope.sources.keyed import KeyedTable

_RECORD = "* EXCLUDE (message_id, change_kind, changed_at, sent_at)"


def merged_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the registry and merge the feed's inserts, updates and deletes into it."""
    registry = KeyedTable(spark, new_work_folder(spark, "registry"))
    initialize_registry(registry, inputs.registrations(spark, data_dir))
    merged_df = merge_feed(registry, inputs.feed(spark, data_dir))
    registry.parts.tidy()
    return merged_df


MERGED_REGISTRY_SQL = f"""
SELECT * FROM registrations WHERE vehicle_id NOT IN (SELECT vehicle_id FROM registry_feed)
UNION ALL
SELECT {_RECORD} FROM {LATEST_MESSAGES} WHERE change_kind <> 'remove'
"""


def retrained_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the linear price model, merge the feed, and promote a challenger if it is better."""
    model_store = ModelInService(spark, new_work_folder(spark, "price-model"))
    base_split = inputs.price_split(spark, data_dir)
    model_store.replace(
        pricing.fit_linear_price(base_split.train), n_train=base_split.sizes[0]
    )
    merged_split = pricing.split_price_data(
        merged_registry(spark, data_dir)
    ).materialized()
    # Training and scoring scan the rows dozens of times; a cache is much faster than a checkpoint.
    with cached(merged_split.rows):
        return run_champion_challenger(
            model_store,
            pricing.RETRAINING_CANDIDATES,
            merged_split,
            PRICE,
            pricing.MODEL_INPUTS,
        )


def refreshed_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the range summary by model year and make, then add new vehicles in monthly batches."""
    summary = RangeSummary(spark, new_work_folder(spark, "range-summary"))
    summary.start(inputs.registrations(spark, data_dir))
    feed = inputs.feed(spark, data_dir)
    month_bounds_df = aggregate(
        feed.selectExpr(f"{SENT_MONTH} AS month", "sent_at"),
        ["month"],
        {"first": "string(min(sent_at))", "last": "string(max(sent_at))"},
    )
    # The timestamp range predicate is pushed down, so the scan skips files from other months.
    for _, start_ts, end_ts in sorted(month_bounds_df.collect()):
        summary.add_messages(
            feed.where(f"sent_at BETWEEN {literal(start_ts)} AND {literal(end_ts)}")
        )
    return summary.summary.read()


REFRESHED_RANGE_SUMMARY_SQL = f"""
SELECT model_year, {upper("make")} AS make, count(*) AS n,
    avg(electric_range) AS avg_range, stddev_samp(electric_range) AS std_range
FROM (
    SELECT * FROM registrations
    UNION ALL
    SELECT {_RECORD} FROM {MESSAGES} WHERE change_kind = 'new'
)
WHERE {CLEAN} GROUP BY ALL
"""
