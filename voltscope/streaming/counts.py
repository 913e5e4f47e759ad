"""Streaming count aggregations. Late-arriving messages update the period they belong to."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltscope.functions.missing import is_missing, is_placeholder
from voltscope.functions.sql import alias_expressions, literal
from voltscope.operators.frames import aggregate_to_rows
from voltscope.operators.ordering import descending, top_per_group
from voltscope.operators.projection import filter_not_null
from voltscope.operators.summaries import sum_by
from voltscope.registry import rules
from voltscope.registry.schema import REGISTRY_SCHEMA
from voltscope.sources.stored import MergedTable, StoredTable
from voltscope.streaming.base import UpdateJob
from voltscope.streaming.feed import deduplicate_messages


class MonthlyRegistrations(UpdateJob):
    """Counts new vehicles per registration month."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._counts = MergedTable(
            spark, f"{job_dir}/table", partial(sum_by, keys=["month_end"])
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        new_vehicles_df = filter_not_null(feed_df.where(rules.IS_NEW), "registered_on")
        return deduplicate_messages(
            new_vehicles_df, "last_day(registered_on) AS month_end"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self._counts.merge(batch_df.selectExpr("month_end", "1L AS n"), batch_id)


class TopCities(UpdateJob):
    """Ranks the top ``k`` cities by new vehicle count for each ``changed_at`` month.

    Counts are kept for all cities, since a late message can move any of them into the top ``k``.
    """

    def __init__(self, spark: SparkSession, job_dir: str, k: int = 10) -> None:
        super().__init__(spark, job_dir)
        sum_counts = partial(sum_by, keys=["month_end", "city"])
        self._counts = MergedTable(spark, f"{job_dir}/counts", sum_counts)
        self._ranking = StoredTable(spark, f"{job_dir}/table")
        self._k = k

    def result(self) -> DataFrame:
        return self._ranking.read()

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        new_vehicles_df = filter_not_null(feed_df.where(rules.IS_NEW), "city")
        return deduplicate_messages(
            new_vehicles_df, "last_day(changed_at) AS month_end", "city"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> bool:
        applied = self._counts.merge(
            batch_df.selectExpr("month_end", "city", "1L AS n"), batch_id
        )
        order_by = [descending("n"), "city"]
        top_cities_df = top_per_group(
            self._counts.read(), ["month_end"], order_by, self._k
        )
        self._ranking.replace(top_cities_df.select("month_end", "place", "city", "n"))
        return applied


class DailyMissingCounts(UpdateJob):
    """Counts missing values and placeholder zeros in incoming records, per day and column."""

    FIELDS = [
        field for field in REGISTRY_SCHEMA.fields if field.name != rules.VEHICLE_ID
    ]

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        sum_counts = partial(sum_by, keys=["change_day", "column_name"])
        self._counts = MergedTable(spark, f"{job_dir}/table", sum_counts)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        flags = {f"missing_{field.name}": is_missing(field) for field in self.FIELDS}
        flags |= {
            f"zero_{name}": is_placeholder(name) for name in rules.PLACEHOLDER_COLUMNS
        }
        records_df = feed_df.where(f"NOT {rules.IS_REMOVAL}")
        return deduplicate_messages(
            records_df, "date(changed_at) AS change_day", *alias_expressions(flags)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> bool:
        placeholder_counts = {
            name: f"count_if(zero_{name})" for name in rules.PLACEHOLDER_COLUMNS
        }
        row_exprs = [
            {
                "column_name": literal(field.name),
                "n_messages": "count(*)",
                "n_missing": f"count_if(missing_{field.name})",
                "n_placeholder": placeholder_counts.get(field.name, "0L"),
            }
            for field in self.FIELDS
        ]
        return self._counts.merge(
            aggregate_to_rows(batch_df, row_exprs, by=["change_day"]), batch_id
        )
