"""Fleet jobs: master records, monthly balances, utility adoption, segmentation and data drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.plans import inputs
from voltscope.plans.shared_sql import BEV, MESSAGES, PHEV, PRICED, union_all, upper
from voltscope.registry import fleet, pricing
from voltscope.registry.schema import REGISTRY_COLUMNS
from voltscope.runtime import get_work_folder
from voltscope.sources.stored import StoredTable


def vehicle_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one standardised master record per vehicle, resolving conflicts between its rows."""
    table = StoredTable(spark, get_work_folder(spark, "vehicle-master", data_dir))
    return table.replace(
        fleet.build_vehicle_master(inputs.registrations(spark, data_dir))
    )


_MENDED = ", ".join(
    [
        f"nullif({upper(f"trim({c}, ' ')")}, '') AS {c}"
        for c in ("county", "city", "make", "model")
    ]
    + [
        f"nullif(trim({c}, ' '), '') AS {c}"
        for c in ("postal_code", "vehicle_location", "electric_utility")
    ]
)
_HAS_ADDRESS = " OR ".join(f"{name} IS NOT NULL" for name in fleet.ADDRESS_COLUMNS)
_SURVIVORS = ", ".join(
    f"first({name} ORDER BY registered_on DESC, {', '.join(REGISTRY_COLUMNS[2:])}) "
    f"FILTER ({_HAS_ADDRESS if name in fleet.ADDRESS_COLUMNS else f'{name} IS NOT NULL'}) AS {name}"
    for name in REGISTRY_COLUMNS[1:]
)
VEHICLE_MASTER_SQL = f"""
SELECT vehicle_id, {_SURVIVORS}, count(*) AS n_rows
FROM (
    SELECT * REPLACE (
        {_MENDED},
        CASE WHEN lower(trim(ev_type, ' ')) IN ('bev', lower({BEV})) THEN {BEV}
            WHEN lower(trim(ev_type, ' ')) IN ('phev', lower({PHEV})) THEN {PHEV}
            ELSE nullif(trim(ev_type, ' '), '') END AS ev_type,
        nullif(electric_range, 0) AS electric_range,
        CASE WHEN {PRICED} THEN base_msrp END AS base_msrp
    ) FROM registrations
)
GROUP BY vehicle_id
"""


def fleet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end vehicle counts per county, with additions, removals and moves."""
    return fleet.compute_fleet_balance(
        inputs.registrations(spark, data_dir), inputs.feed(spark, data_dir)
    )


FLEET_BALANCE_SQL = """
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH
    )) AS opening FROM registry_feed
), events AS (
    SELECT vehicle_id, changed_at, message_id, change_kind <> 'remove' AS present, county
    FROM registry_feed
    UNION ALL (
        SELECT DISTINCT ON (vehicle_id) vehicle_id, '-infinity'::TIMESTAMP, 0, true, county
        FROM registrations ORDER BY registered_on DESC, county
    )
), states AS (
    SELECT opening,
        last({present: present, county: county} ORDER BY changed_at, message_id)
            FILTER (changed_at < opening) AS a,
        last({present: present, county: county} ORDER BY changed_at, message_id) AS b
    FROM months JOIN events ON changed_at < opening + INTERVAL 1 MONTH
    GROUP BY opening, vehicle_id
), sides AS (
    SELECT opening, a.county, false AS at_close, b.present IS TRUE AS stays, a, b
    FROM states WHERE a.present
    UNION ALL
    SELECT opening, b.county, true, a.present IS TRUE, a, b FROM states WHERE b.present
)
SELECT county, last_day(opening) AS month_end, count(*) FILTER (NOT at_close) AS n_open,
    count(*) FILTER (at_close AND NOT stays) AS n_added,
    count(*) FILTER (NOT at_close AND NOT stays) AS n_removed,
    count(*) FILTER (at_close AND stays AND a.county IS DISTINCT FROM b.county) AS n_moved_in,
    count(*) FILTER (NOT at_close AND stays AND a.county IS DISTINCT FROM b.county) AS n_moved_out,
    count(*) FILTER (at_close) AS n_close
FROM sides GROUP BY county, opening
"""


def utility_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each year's registrations across the electric utilities that serve them."""
    return fleet.compute_utility_adoption(inputs.registrations(spark, data_dir))


UTILITY_ADOPTION_SQL = f"""
WITH listed AS (
    SELECT *, year(registered_on)::INT AS reg_year, count(*) OVER (PARTITION BY reg_year) AS n,
        list_distinct([nullif(trim(s, ' '), '') FOR s IN split(electric_utility, '|')]) AS names
    FROM registrations
), shares AS (
    SELECT *, unnest(IF(len(names) > 0, names, [NULL])) AS supplier,
        1 / greatest(len(names), 1) AS weight
    FROM listed
)
SELECT supplier, reg_year, count(DISTINCT vehicle_id) AS n_vehicles, sum(weight) AS allotted,
    sum(IF(ev_type = {BEV}, weight, 0)) AS allotted_bev, sum(weight) / max(n) AS year_share
FROM shares GROUP BY supplier, reg_year
"""


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly distribution drift of feed records against the registry baseline."""
    return fleet.compute_feed_drift(
        inputs.registrations(spark, data_dir), inputs.feed(spark, data_dir)
    )


_LARGEST_GAP = "max(abs(running_gap))"
_HALF_OF_GAPS = "sum(abs(gap)) / 2"
FEED_DRIFT_SQL = union_all(
    f"""
    WITH arrived AS (
        SELECT last_day(changed_at) AS month_end, {value_expr} AS x
        FROM {MESSAGES} WHERE change_kind <> 'remove'
    ), counts AS (
        SELECT month_end, x, count(x) FILTER (is_new) AS m, count(x) FILTER (NOT is_new) AS b
        FROM (
            SELECT *, true AS is_new FROM arrived
            UNION ALL
            SELECT unnest((SELECT list(DISTINCT month_end) FROM arrived)), {value_expr}, false
            FROM registrations
        ) GROUP BY month_end, x
    ), gaps AS (
        SELECT *, m / sum(m) OVER whole - b / sum(b) OVER whole AS gap
        FROM counts WINDOW whole AS (PARTITION BY month_end)
    )
    SELECT month_end, '{name}' AS column_name, sum(b)::BIGINT AS n_baseline,
        sum(m)::BIGINT AS n_month, IF(n_baseline > 0 AND n_month > 0, {distance_expr}, NULL) AS distance
    FROM (SELECT *, sum(gap) OVER (PARTITION BY month_end ORDER BY x) AS running_gap FROM gaps)
    GROUP BY month_end
    """
    for name, value_expr, distance_expr in (
        ("electric_range", "nullif(electric_range, 0)", _LARGEST_GAP),
        ("base_msrp", f"CASE WHEN {PRICED} THEN base_msrp END", _LARGEST_GAP),
        ("model_year", "model_year", _LARGEST_GAP),
        ("make", upper("make"), _HALF_OF_GAPS),
        ("ev_type", "ev_type", _HALF_OF_GAPS),
        ("county", "county", _HALF_OF_GAPS),
    )
)


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles on range, price and model year into five segments, cheapest first."""
    return pricing.cluster_market_segments(inputs.registrations(spark, data_dir))
