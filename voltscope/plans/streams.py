"""Streaming jobs, each of which replays all available feed data from the beginning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.plans import inputs
from voltscope.plans.shared_sql import (
    CLEAN,
    LATEST_MESSAGES,
    LINEAR_PREDICTION,
    MESSAGES,
    NUMBERS_AS_DOUBLES,
    missing,
    union_all,
    unknown,
    upper,
)
from voltscope.registry.schema import REGISTRY_COLUMNS
from voltscope.runtime import (
    new_work_folder,
    get_shuffle_partitions,
    compute_task_count,
)
from voltscope.streaming.base import FeedJob
from voltscope.streaming.counts import (
    DailyMissingCounts,
    MonthlyRegistrations,
    TopCities,
)
from voltscope.streaming.records import CleanRecords, PriceScores
from voltscope.streaming.vehicles import CountyRanges, CurrentVehicles

MESSAGES_PER_TASK = 10_000


def streamed_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming records and append each to a table exactly once."""
    job = CleanRecords(spark, new_work_folder(spark, "clean-records"))
    return _replay(job, data_dir)


STREAMED_CLEAN_RECORDS_SQL = f"""
SELECT * EXCLUDE (change_kind, changed_at, sent_at) {NUMBERS_AS_DOUBLES}
FROM (SELECT * REPLACE ({upper("make")} AS make, {upper("model")} AS model) FROM {MESSAGES})
WHERE change_kind <> 'remove' AND {CLEAN}
"""


def streamed_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming records with the linear price model fitted on the registry."""
    job = PriceScores(spark, new_work_folder(spark, "price-scores"))
    job.ensure_model(inputs.registrations(spark, data_dir))
    return _replay(job, data_dir)


STREAMED_PRICE_SCORES_SQL = f"""
SELECT message_id, vehicle_id,
    CASE WHEN electric_range > 0 THEN {LINEAR_PREDICTION} END AS prediction
FROM {MESSAGES} AS scored WHERE change_kind <> 'remove'
"""


def streamed_current_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record per vehicle, handling late and duplicate change events."""
    job = CurrentVehicles(spark, new_work_folder(spark, "current-vehicles"))
    return _replay(job, data_dir)


STREAMED_CURRENT_VEHICLES_SQL = f"""
SELECT vehicle_id, * EXCLUDE (vehicle_id, change_kind, changed_at, sent_at)
FROM {LATEST_MESSAGES} WHERE change_kind <> 'remove'
"""


def streamed_county_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean range per county as vehicles are added, moved, corrected and removed."""
    job = CountyRanges(spark, new_work_folder(spark, "county-ranges"))
    return _replay(job, data_dir)


STREAMED_COUNTY_RANGES_SQL = f"""
SELECT county, count(*) AS n, avg(electric_range) AS avg_range
FROM {LATEST_MESSAGES} WHERE change_kind <> 'remove' AND county IS NOT NULL AND {CLEAN}
GROUP BY county
"""


def streamed_monthly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly counts of new vehicles, updating past months for back-dated records."""
    job = MonthlyRegistrations(spark, new_work_folder(spark, "monthly-registrations"))
    return _replay(job, data_dir)


STREAMED_MONTHLY_REGISTRATIONS_SQL = f"""
SELECT last_day(registered_on) AS month_end, count(*) AS n
FROM {MESSAGES} WHERE change_kind = 'new' AND registered_on IS NOT NULL GROUP BY ALL
"""


def streamed_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten cities by new vehicle count for each month."""
    job = TopCities(spark, new_work_folder(spark, "top-cities"))
    return _replay(job, data_dir)


STREAMED_TOP_CITIES_SQL = f"""
SELECT month_end, (row_number() OVER (PARTITION BY month_end ORDER BY n DESC, city))::INT AS place,
    city, n
FROM (
    SELECT last_day(changed_at) AS month_end, city, count(*) AS n
    FROM {MESSAGES} WHERE change_kind = 'new' AND city IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
"""


def streamed_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and placeholder zeros in incoming records, per day and column."""
    job = DailyMissingCounts(spark, new_work_folder(spark, "missing-counts"))
    return _replay(job, data_dir)


STREAMED_MISSING_COUNTS_SQL = union_all(
    f"""SELECT changed_at::DATE AS change_day, '{name}' AS column_name, count(*) AS n_messages,
        count(*) FILTER ({missing(name)}) AS n_missing,
        count(*) FILTER ({unknown(name)}) - n_missing AS n_placeholder
    FROM {MESSAGES} WHERE change_kind <> 'remove' GROUP BY change_day"""
    for name in REGISTRY_COLUMNS
    if name != "vehicle_id"
)


def _replay(job: FeedJob, data_dir: str) -> DataFrame:
    """Run a job over the full feed, capping the partition count based on the feed size."""
    task_count = compute_task_count(
        inputs.feed(job.spark, data_dir).count(), MESSAGES_PER_TASK
    )
    num_partitions = min(task_count, get_shuffle_partitions(job.spark))
    return job.catch_up(inputs.feed_stream(job.spark, data_dir), num_partitions)
