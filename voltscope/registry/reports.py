"""Reports on adoption, range and price.

Reports on clean rows accept either the raw registry or the stored clean registry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from voltscope.functions.sql import literal
from voltscope.functions.statistics import mean, pearson
from voltscope.operators import profiling, summaries
from voltscope.operators.correlation import Section, corr_sections
from voltscope.operators.frames import aggregate, aggregate_by_each, derive
from voltscope.operators.ordering import descending, number_rows, top_per_group
from voltscope.operators.projection import filter_not_null
from voltscope.registry import cleaning, rules
from voltscope.registry.rules import DISTRICT, PRICE, RANGE, YEAR
from voltscope.runtime import materialize

_RANKED_DIMENSIONS = ("model", DISTRICT, "city")


def range_and_price_summary(registrations: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min and max of known ranges and known prices."""
    return profiling.describe_numeric(
        cleaning.nullify_placeholders(registrations), [RANGE, PRICE]
    )


def correlation_report(registrations: DataFrame) -> DataFrame:
    """Compute four correlation matrices over rows with a known range in a single pass."""
    sections = {
        "range_price": Section([RANGE, PRICE]),
        "year_district": Section([YEAR, DISTRICT], requires=[YEAR, DISTRICT]),
        "range_price_year": Section(
            [RANGE, PRICE, YEAR], requires=rules.NUMERIC_COLUMNS
        ),
        "year_district_clean": Section(
            [YEAR, DISTRICT], requires=rules.NUMERIC_COLUMNS
        ),
    }
    known_range_df = registrations.where(rules.HAS_RANGE)
    return corr_sections(cleaning.nullify_placeholders(known_range_df), sections)


def adoption_counts(registrations: DataFrame) -> DataFrame:
    """Count clean rows separately by model year, model, district and city in a single pass.

    Pass the result to a report as ``counts`` to avoid rescanning the registry.
    """
    counts = aggregate_by_each(
        _clean_and_cast(registrations), [YEAR, *_RANKED_DIMENSIONS], {"n": "count(*)"}
    )
    return materialize(counts)


def fleet_variety(
    registrations: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Count distinct model years, models and districts in the clean rows."""
    columns = [YEAR, "model", DISTRICT]
    if counts is None:
        return profiling.distinct_counts(_clean_and_cast(registrations), columns)
    count_dfs = (
        profiling.distinct_counts(_filter_by_dimension(counts, name), [name])
        for name in columns
    )
    return reduce(DataFrame.union, count_dfs)


def adoption_report(
    registrations: DataFrame, k: int = 10, counts: DataFrame | None = None
) -> DataFrame:
    """Count clean rows for each model year, in order, and the top ``k`` models, districts and cities.

    All four dimensions are counted in a single pass.
    """
    if counts is None:
        counts = adoption_counts(registrations)
    years_df = number_rows(_filter_by_dimension(counts, YEAR), [YEAR], ties=False)
    top_k_df = top_per_group(
        counts.where(f"dimension <> '{YEAR}'"),
        ["dimension"],
        [descending("n"), *_RANKED_DIMENSIONS],
        k,
    )
    return years_df.unionByName(top_k_df).selectExpr(
        "dimension", "int(place) AS place", "item", "n"
    )


def county_range_ranking(registrations: DataFrame, k: int = 5) -> DataFrame:
    """Rank all counties by the mean range of their clean rows and flag the top and bottom ``k``."""
    ranking_df = summaries.rank_by_mean(
        _clean_and_cast(registrations), "county", RANGE, k, "avg_range"
    )
    return derive(ranking_df, {"place": "int(place)"})


def range_by_state(registrations: DataFrame) -> DataFrame:
    """Compute the mean range of clean rows per location state, defaulting to ``HOME_STATE``."""
    locations_df = cleaning.split_location(_clean_and_cast(registrations))
    means_df = summaries.mean_by_filled(
        locations_df, "loc_state", RANGE, rules.HOME_STATE, "avg_range"
    )
    return means_df.withColumnRenamed("loc_state", "state")


def range_by_year_and_make(registrations: DataFrame) -> DataFrame:
    """Compute the mean range of clean rows per model year and make."""
    return summaries.mean_by(
        _clean_and_cast(registrations), [YEAR, "make"], RANGE, "avg_range"
    )


def city_ranking(
    registrations: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Count clean rows per city and rank all cities by that count."""
    if counts is None:
        return summaries.value_counts(_clean_and_cast(registrations), "city")
    return summaries.value_counts(
        _filter_by_dimension(counts, "city"), "city", weight="n"
    )


def types_by_country(registrations: DataFrame) -> DataFrame:
    """Count clean rows per location country and vehicle type."""
    locations_df = cleaning.split_location(_clean_and_cast(registrations))
    counts = summaries.cross_counts(locations_df, "loc_country", "ev_type")
    return counts.withColumnRenamed("loc_country", "country")


def top_models_by_city(registrations: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most registered models per city, among all rows with a non-null model."""
    known_model_df = cleaning.standardize_names(filter_not_null(registrations, "model"))
    top_k_df = summaries.top_k_by_group(known_model_df, "city", "model", k)
    return top_k_df.selectExpr("city", "place", "model", "n", "share AS city_share")


def type_share_by_county_year(registrations: DataFrame) -> DataFrame:
    """Count vehicle types per county and model year; ``bev_share`` ignores non-canonical types."""
    n_bev, n_phev = (
        f"count_if(ev_type = {literal(rules.SEGMENTS[segment])})"
        for segment in ("BEV", "PHEV")
    )
    agg_exprs = {
        "n_bev": n_bev,
        "n_phev": n_phev,
        "n_other": f"count(*) - {n_bev} - {n_phev}",
        "bev_share": f"try_divide({n_bev}, {n_bev} + {n_phev})",
    }
    return aggregate(
        filter_not_null(registrations, "county", YEAR), ["county", YEAR], agg_exprs
    )


def range_price_by_segment(registrations: DataFrame) -> DataFrame:
    """Compute mean range, mean price and range-price correlation per make and vehicle type."""
    agg_exprs = {
        "n": "count(*)",
        "avg_range": f"avg({RANGE})",
        "avg_price": mean(PRICE),
        "pearson_r": pearson(RANGE, PRICE),
    }
    return aggregate(
        cleaning.filter_known_range_and_price(registrations),
        ["make", "ev_type"],
        agg_exprs,
    )


def _filter_by_dimension(counts: DataFrame, dimension: str) -> DataFrame:
    return counts.where(f"dimension = {literal(dimension)}")


def _clean_and_cast(registrations: DataFrame) -> DataFrame:
    """Return clean rows with year and district cast to int; the clean registry stores doubles."""
    cast_exprs = {name: f"int({name})" for name in (YEAR, DISTRICT)}
    return derive(cleaning.filter_clean_rows(registrations), cast_exprs)
