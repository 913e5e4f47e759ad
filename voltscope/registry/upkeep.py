"""Batch jobs that incrementally update stored tables from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.functions.sql import literal
from voltscope.operators.frames import derive
from voltscope.operators.moments import finalize_moments, merge_moments, partial_moments
from voltscope.registry import rules
from voltscope.registry.cleaning import filter_clean_rows
from voltscope.registry.rules import RANGE, VEHICLE_ID, YEAR
from voltscope.runtime import materialize
from voltscope.sources.keyed import KeyedTable
from voltscope.sources.partitioned import PARTITION_COLUMN, PartitionedTable
from voltscope.sources.stored import StoredTable

MESSAGE_VERSION_TYPE = "struct<changed_at: timestamp_ntz, message_id: bigint>"
SENT_MONTH = "CAST(100 * year(sent_at) + month(sent_at) AS STRING)"


def initialize_registry(registry: KeyedTable, registrations: DataFrame) -> None:
    """Write the initial snapshot of the registrations for ``merge_feed`` to update."""
    registry.start(registrations, VEHICLE_ID, MESSAGE_VERSION_TYPE)


def merge_feed(registry: KeyedTable, feed: DataFrame) -> DataFrame:
    """Upsert or delete each vehicle based on its latest message and return the updated table.

    ``feed`` can be any subset of the feed, such as the latest batch. Duplicate messages and
    messages older than the stored version have no effect.
    """
    return registry.merge(feed, rules.MESSAGE_ORDER, rules.IS_REMOVAL)


class RangeSummary:
    """Mean and standard deviation of range by model year and make, updated from the feed.

    The ``summary`` is derived from the ``ledger``, a state table holding the running totals and
    the IDs of processed messages, partitioned by month sent. Totals and IDs are committed
    together, so each message is counted exactly once. An update reads only the IDs for the months
    in its input.
    """

    GROUP = (YEAR, "make")
    TOTALS = "totals"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.summary = StoredTable(spark, f"{folder}/summary")
        self.ledger = PartitionedTable(spark, f"{folder}/ledger")

    def start(self, registrations: DataFrame) -> DataFrame:
        """Rebuild the state from the clean registry rows and return the stored summary."""
        totals_df = partial_moments(filter_clean_rows(registrations), self.GROUP, RANGE)
        nulls = {"message_id": "bigint(NULL)", "month": "string(NULL)"}
        self.ledger.replace(
            derive(totals_df, {**nulls, PARTITION_COLUMN: literal(self.TOTALS)})
        )
        return self._publish()

    def add_messages(self, feed: DataFrame) -> DataFrame:
        """Add new vehicles from any subset of the feed, skipping messages already processed."""
        messages_df = filter_clean_rows(feed.where(rules.IS_NEW)).selectExpr(
            "message_id", f"{SENT_MONTH} AS month", *self.GROUP, RANGE
        )
        deduped_df = materialize(messages_df.distinct())
        months = [month for (month,) in deduped_df.select("month").distinct().collect()]
        seen_df = self.ledger.read(months).select("message_id", "month")
        new_df = deduped_df.join(seen_df, "message_id", "anti")

        previous_totals_df = self.ledger.read([self.TOTALS]).drop(*seen_df.columns)
        batch_totals_df = partial_moments(new_df, self.GROUP, RANGE)
        totals_df = merge_moments(
            previous_totals_df.unionByName(batch_totals_df), self.GROUP
        )
        ids_df = derive(
            seen_df.union(new_df.select(seen_df.columns)), {PARTITION_COLUMN: "month"}
        )
        update_df = derive(totals_df, {PARTITION_COLUMN: literal(self.TOTALS)})
        self.ledger.rewrite([update_df.unionByName(ids_df, allowMissingColumns=True)])
        return self._publish()

    def _publish(self) -> DataFrame:
        summary_df = finalize_moments(self.ledger.read([self.TOTALS]), self.GROUP)
        column_mapping = {"mean": "avg_range", "std": "std_range"}
        return self.summary.replace(summary_df.withColumnsRenamed(column_mapping))
