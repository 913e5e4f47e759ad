"""Fleet-level analyses: vehicle master records, county flows, adoption by utility and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltscope.functions.sql import Sql, literal, null_unless
from voltscope.functions.text import full_match
from voltscope.operators.drift import compute_drift
from voltscope.operators.frames import aggregate, derive
from voltscope.operators.joins import join_lookup
from voltscope.operators.survivorship import consolidate, nulls_last
from voltscope.registry import rules
from voltscope.registry.rules import DISTRICT, PRICE, RANGE, VEHICLE_ID, YEAR

ADDRESS_COLUMNS = (*rules.PLACE_COLUMNS, DISTRICT)
ATTRIBUTE_COLUMNS = (
    "registered_on",
    YEAR,
    *rules.NAME_COLUMNS,
    "ev_type",
    RANGE,
    PRICE,
)
KNOWN_MEASURE_EXPRS = {
    RANGE: null_unless(rules.HAS_RANGE, RANGE),
    PRICE: null_unless(rules.HAS_PRICE, PRICE),
}
FLOW_COLUMNS = ("n_added", "n_removed", "n_moved_in", "n_moved_out")

_LATEST_FIRST_SORT_KEY = "-bigint(unix_date(registered_on))"
_CHANGE_MONTH_INDEX = "12 * (year(changed_at) - 1970) + month(changed_at) - 1"


def build_vehicle_master(registrations: DataFrame) -> DataFrame:
    """Build one normalized master record per vehicle, with its source row count in ``n_rows``.

    Each attribute takes its latest non-null value. All address columns come from the latest row
    with any address data, so a record never mixes the city and county of different addresses.
    """
    column_groups = [*([name] for name in ATTRIBUTE_COLUMNS), ADDRESS_COLUMNS]
    return consolidate(
        _normalize_registrations(registrations),
        VEHICLE_ID,
        _LATEST_FIRST_SORT_KEY,
        column_groups,
    )


def compute_fleet_balance(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute vehicle counts (``n_open``, ``FLOW_COLUMNS``, ``n_close``) per county and feed month.

    Only month-end states are compared. Each vehicle is reduced to its initial state and latest
    message per month before windowing, so window partitions do not grow with message volume.
    """
    messages_df = feed.selectExpr("*", f"{_CHANGE_MONTH_INDEX} AS month")
    first_month, last_month = messages_df.selectExpr(
        "ifnull(min(month), 1)", "ifnull(max(month), 0)"
    ).first()
    latest_county_expr = f"min({nulls_last([_LATEST_FIRST_SORT_KEY, 'county'])}).county"
    initial_state_df = aggregate(
        registrations, [VEHICLE_ID], {"county": latest_county_expr}
    )
    sort_keys = ", ".join(rules.MESSAGE_ORDER)
    state_expr = f"struct({sort_keys}, county, NOT {rules.IS_REMOVAL} AS is_present)"
    month_end_df = aggregate(
        messages_df, [VEHICLE_ID, "month"], {"state": f"max({state_expr})"}
    )
    history_df = month_end_df.select(
        VEHICLE_ID, "state.county", "month", "state.is_present"
    ).union(initial_state_df.selectExpr("*", str(first_month - 1), "true"))

    county_window = "OVER (PARTITION BY county ORDER BY month)"
    net_change_expr = "n_added - n_removed + n_moved_in - n_moved_out"
    running_totals_df = _compute_flows(history_df).selectExpr(
        "*",
        f"sum({net_change_expr}) {county_window} AS n_close",
        f"lead(month, 1, {last_month + 1}) {county_window} AS next_change",
    )
    forward_filled_df = derive(
        running_totals_df, {"shown": "explode(sequence(month, next_change - 1))"}
    )
    zero_filled_df = derive(
        forward_filled_df,
        {flow: f"IF(shown = month, {flow}, 0)" for flow in FLOW_COLUMNS},
    )
    balance_df = zero_filled_df.where(f"shown >= {first_month}").selectExpr(
        "county",
        "last_day(add_months(DATE'1970-01-01', shown)) AS month_end",
        f"n_close - ({net_change_expr}) AS n_open",
        *FLOW_COLUMNS,
        "n_close",
    )
    return balance_df.where("n_open > 0 OR n_close > 0")


def compute_utility_adoption(registrations: DataFrame) -> DataFrame:
    """Count yearly registrations per utility, splitting shared ones to avoid double counting."""
    suppliers_expr = (
        "transform(split(ifnull(electric_utility, ''), '[|]'), piece -> trim(piece))"
    )
    parsed_df = registrations.selectExpr(
        VEHICLE_ID,
        "struct(year(registered_on) AS reg_year) AS year",
        f"ev_type = {literal(rules.SEGMENTS['BEV'])} AS is_battery",
        f"array_distinct(array_remove({suppliers_expr}, '')) AS suppliers",
    )
    weighted_df = parsed_df.selectExpr(
        "*", "1 / greatest(size(suppliers), 1) AS weight"
    ).selectExpr("* EXCEPT (suppliers)", "explode_outer(suppliers) AS supplier")
    agg_exprs = {
        "n_vehicles": f"count(DISTINCT {VEHICLE_ID})",
        "allotted": "sum(weight)",
        "allotted_bev": "sum(IF(is_battery, weight, 0))",
    }
    yearly_totals_df = aggregate(parsed_df, ["year"], {"n_in_year": "count(*)"})
    return join_lookup(
        aggregate(weighted_df, ["supplier", "year"], agg_exprs),
        yearly_totals_df,
        "year",
    ).selectExpr(
        "supplier", "year.reg_year", *agg_exprs, "allotted / n_in_year AS year_share"
    )


def compute_feed_drift(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute monthly distribution drift between the feed and the registry for six columns."""
    numeric_exprs = {**KNOWN_MEASURE_EXPRS, YEAR: YEAR}
    categorical_exprs = {
        "make": "upper(make)",
        "ev_type": "ev_type",
        "county": "county",
    }
    upserts_df = feed.where(f"NOT {rules.IS_REMOVAL}").selectExpr(
        "message_id",
        "last_day(changed_at) AS month_end",
        *numeric_exprs,
        *categorical_exprs,
    )
    drift_df = compute_drift(
        registrations,
        upserts_df.distinct(),
        "month_end",
        numeric_exprs,
        categorical_exprs,
    )
    return drift_df.withColumnRenamed("n_period", "n_month")


def _normalize_registrations(registrations: DataFrame) -> DataFrame:
    string_exprs = {
        name: f"trim({name})"
        for name, dtype in registrations.dtypes
        if dtype == "string"
    }
    for name in ("county", "city", *rules.NAME_COLUMNS):
        string_exprs[name] = f"upper({string_exprs[name]})"
    string_exprs["ev_type"] = _normalize_ev_type(string_exprs["ev_type"])
    empty_to_null_exprs = {
        name: f"nullif({expr}, '')" for name, expr in string_exprs.items()
    }
    return derive(registrations, {**empty_to_null_exprs, **KNOWN_MEASURE_EXPRS})


def _normalize_ev_type(expr: Sql) -> Sql:
    when_clauses = (
        f"WHEN {full_match(expr, rf'(?i:{segment}|\Q{canonical}\E)')} THEN {literal(canonical)}"
        for segment, canonical in rules.SEGMENTS.items()
    )
    return f"CASE {' '.join(when_clauses)} ELSE {expr} END"


def _compute_flows(history_df: DataFrame) -> DataFrame:
    """Compute ``FLOW_COLUMNS`` per county and month from each vehicle's state transitions."""
    vehicle_window = f"OVER (PARTITION BY {VEHICLE_ID} ORDER BY month)"
    transitions_df = history_df.selectExpr(
        "*",
        f"lag(county) {vehicle_window} AS origin",
        f"lag(is_present, 1, false) {vehicle_window} AS was_present",
    )
    events_df = transitions_df.where(
        "is_present != was_present OR NOT county <=> origin"
    ).selectExpr(
        "month",
        """stack(
            2,
            county, is_present, IF(was_present, 'n_moved_in', 'n_added'),
            origin, was_present, IF(is_present, 'n_moved_out', 'n_removed')
        ) AS (county, applies, flow)""",
    )
    agg_exprs = {flow: f"count_if(flow = '{flow}')" for flow in FLOW_COLUMNS}
    return aggregate(events_df.where("applies"), ["county", "month"], agg_exprs)
