"""Streaming jobs that track the latest message for each vehicle.

Keeping the latest message is idempotent and order-independent, so no deduplication state is
needed. Removals are stored as tombstones so that older messages cannot restore a deleted vehicle.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voltscope.functions.sql import all_of, array, null_unless
from voltscope.operators.changes import latest_per_key
from voltscope.operators.frames import derive
from voltscope.operators.summaries import sum_by
from voltscope.registry import rules
from voltscope.registry.rules import MESSAGE_ORDER, RANGE, VEHICLE_ID
from voltscope.registry.schema import REGISTRY_COLUMNS
from voltscope.sources.stored import MergedTable
from voltscope.streaming.base import UpdateJob
from voltscope.streaming.feed import deduplicate_within_arrow_batches

# Blocks of up to 256 consecutive vehicle IDs share a state key, avoiding most Python UDF calls.
_BLOCK_BITS = 8
# Encode wall-clock time as microseconds to avoid time zone shifts and pandas timestamp overflow.
_CHANGED_AT_MICROS = (
    "(1440L * unix_date(date(changed_at)) + 60 * hour(changed_at) + minute(changed_at)) * 60000000"
    " + bigint(extract(SECOND FROM changed_at) * 1000000)"
)
_MIN_LONG_LITERAL = f"{-(2**63)}L"

_get_latest_messages = partial(latest_per_key, key=VEHICLE_ID, version=MESSAGE_ORDER)


class CurrentVehicles(UpdateJob):
    """Maintains the current record for each vehicle by applying upserts and deletes."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._vehicles = MergedTable(
            spark, f"{job_dir}/table", _get_latest_messages, defer=True
        )

    def result(self) -> DataFrame:
        active_df = self._vehicles.read().where("NOT is_removed")
        return active_df.select(VEHICLE_ID, "message_id", *REGISTRY_COLUMNS[1:])

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        is_removed = f"{rules.IS_REMOVAL} AS is_removed"
        return feed_df.selectExpr(*MESSAGE_ORDER, is_removed, *REGISTRY_COLUMNS)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self._vehicles.merge(batch_df, batch_id)


class CountyRanges(UpdateJob):
    """Maintains the mean range per county as vehicles are added, moved, corrected and removed.

    Spark's state store holds each vehicle's contribution, so a micro-batch looks up only the
    vehicles it contains. Their previous contributions are subtracted from the county totals and
    the new ones are added. The totals are integers, so no floating-point error accumulates.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._totals = MergedTable(
            spark, f"{job_dir}/table", partial(sum_by, keys=["county"])
        )

    def result(self) -> DataFrame:
        nonempty_counties_df = self._totals.read().where("n > 0")
        return nonempty_counties_df.selectExpr(
            "county", "n", "total_range / n AS avg_range"
        )

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        county_expr = null_unless(
            all_of([f"NOT {rules.IS_REMOVAL}", rules.IS_CLEAN]), "county"
        )
        messages_df = feed_df.selectExpr(
            VEHICLE_ID,
            f"{_CHANGED_AT_MICROS} AS moment",
            "message_id",
            f"{county_expr} AS county",
            f"ifnull({RANGE}, 0L) AS miles",
        )
        return _compute_county_deltas(
            deduplicate_within_arrow_batches(
                messages_df, VEHICLE_ID, ["moment", "message_id"]
            )
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self._totals.merge(batch_df, batch_id)


def _compute_county_deltas(messages_df: DataFrame) -> DataFrame:
    """Compute each micro-batch's signed deltas to the per-county ``n`` and ``total_range``.

    Spark builds a pandas Series for every column of every block, which costs more than processing
    the block's messages, so the four numeric fields are packed into a single array column.
    """
    output_columns = pd.Index(["county", "n", "total_range"])

    def update_block_state(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ):
        stored = (
            {vehicle_id: record for vehicle_id, *record in state.get[0]}
            if state.exists
            else {}
        )
        updates = {}
        for batch in batches:
            for packed_fields, county, _ in batch.to_numpy().tolist():
                vehicle_id, changed_at_micros, message_id, miles = (
                    packed_fields.tolist()
                )
                previous = updates.get(vehicle_id) or stored.get(vehicle_id)
                if previous is None or [changed_at_micros, message_id] > previous[:2]:
                    updates[vehicle_id] = [changed_at_micros, message_id, county, miles]
        if updates:
            state.update(
                (
                    [
                        (vehicle_id, *record)
                        for vehicle_id, record in (stored | updates).items()
                    ],
                )
            )
        changes = [(1, *record[2:]) for record in updates.values()]
        changes += [
            (-1, *stored[vehicle_id][2:])
            for vehicle_id in updates
            if vehicle_id in stored
        ]
        deltas = [
            (county, sign, sign * miles)
            for sign, county, miles in changes
            if county is not None
        ]
        if deltas:
            # Use object dtype so type conversion runs once per Arrow batch instead of per block.
            yield pd.DataFrame(
                np.array(deltas, object), columns=output_columns, dtype=object
            )

    # Fill nulls, since a single null would coerce all packed values in its block to floats.
    version_exprs = [
        f"ifnull({name}, {_MIN_LONG_LITERAL})" for name in ("moment", "message_id")
    ]
    derived_columns = {
        "numbers": array([VEHICLE_ID, *version_exprs, "miles"]),
        "block": f"shiftright({VEHICLE_ID}, {_BLOCK_BITS})",
    }
    packed_df = derive(messages_df, derived_columns).select(
        "numbers", "county", "block"
    )
    return packed_df.groupBy("block").applyInPandasWithState(
        update_block_state,
        outputStructType="county string, n bigint, total_range bigint",
        stateStructType=f"vehicles array<{messages_df.schema.simpleString()}>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
