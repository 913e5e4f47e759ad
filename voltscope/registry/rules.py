"""Column names, domain constants and row validation rules for the registry."""

from __future__ import annotations

from voltscope.functions.missing import is_finite
from voltscope.functions.sql import all_of

VEHICLE_ID = "vehicle_id"
RANGE = "electric_range"
PRICE = "base_msrp"
YEAR = "model_year"
DISTRICT = "legislative_district"

NUMERIC_COLUMNS = (YEAR, RANGE, PRICE, DISTRICT)
# In these columns a zero means "unknown".
PLACEHOLDER_COLUMNS = (RANGE, PRICE)
NAME_COLUMNS = ("make", "model")
PLACE_COLUMNS = (
    "county",
    "city",
    "postal_code",
    "vehicle_location",
    "electric_utility",
    "census_tract",
)

# The expected location format is "city,state,country". A missing state defaults to HOME_STATE.
LOCATION_PART_COLUMNS = ("loc_city", "loc_state", "loc_country")
HOME_STATE = "WA"

# Canonical ev_type values for the two vehicle types.
SEGMENTS = {
    "BEV": "Battery Electric Vehicle (BEV)",
    "PHEV": "Plug-in Hybrid Electric Vehicle (PHEV)",
}

# Each of these predicates filters out nulls.
HAS_RANGE = f"{RANGE} <> 0"
HAS_PRICE = f"{PRICE} <> 0 AND {is_finite(PRICE)}"
HAS_YEAR = f"{YEAR} IS NOT NULL"
HAS_DISTRICT = f"{DISTRICT} IS NOT NULL"

CLEANING_RULES = {
    "range": HAS_RANGE,
    "year": HAS_YEAR,
    "district": HAS_DISTRICT,
    "price": HAS_PRICE,
}
IS_CLEAN = all_of(CLEANING_RULES.values())
HAS_PRICE_FEATURES = all_of([f"{RANGE} > 0", HAS_YEAR])

# The latest change feed message by these sort keys determines a vehicle's current state.
MESSAGE_ORDER = ("changed_at", "message_id")
IS_NEW = "change_kind = 'new'"
IS_REMOVAL = "change_kind = 'remove'"
