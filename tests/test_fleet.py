"""Tests for fleet reports (hand-computed results), clustering cost and model retraining."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    connect_duckdb,
)
from tests.made_up import frame, make_feed_message, registration
from voltscope.models.linear import LinearModel, fit_linear
from voltscope.models.selection import (
    ModelInService,
    run_champion_challenger,
    cross_validate,
)
from voltscope.models.split import train_test_split
from voltscope.models.trees import TreeModel, fit_gbt
from voltscope.operators import survivorship
from voltscope.plans.fleet import market_segments
from voltscope.plans.shared_sql import MODEL_ROWS
from voltscope.plans.upkeep import retrained_price_model
from voltscope.registry import fleet, pricing
from voltscope.registry.rules import SEGMENTS

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 31)


def test_master_record_uses_latest_attributes_and_keeps_address_fields_together(spark):
    rows = [
        registration(registered_on=None, electric_range=999),
        registration(
            registered_on=date(2020, 1, 1), ev_type=" phev ", electric_range=40
        ),
        registration(
            registered_on=date(2021, 1, 1), ev_type="", electric_range=0, city=" oak "
        ),
        registration(
            registered_on=date(2022, 1, 1),
            ev_type=None,
            electric_range=None,
            make="new",
        ),
    ]
    rows[2]["county"] = None
    rows[3] |= dict.fromkeys(fleet.ADDRESS_COLUMNS)

    master_df = fleet.build_vehicle_master(frame(spark, "registrations", rows))

    assert_rows_equal(
        master_df.select(
            "make", "ev_type", "electric_range", "county", "city", "n_rows"
        ),
        [("NEW", SEGMENTS["PHEV"], 40, None, "OAK", 4)],
    )


def test_consolidate_bounds_partition_size_with_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(survivorship, "ROWS_PER_TASK", 100, raising=False)
    df = spark.range(0, 4000, 1, 2).selectExpr(
        "IF(id < 3000, id DIV 2, NULL) AS key", "id AS age", "nullif(id % 2, 0) AS odd"
    )

    result = survivorship.consolidate(df, "key", "age DIV 2", [["age"], ["odd"]])

    assert_rows_equal(
        result, [(key, 2 * key, 1, 2) for key in range(1500)] + [(None, 3000, 1, 1000)]
    )
    assert (
        max(collect_column(result.groupBy(F.spark_partition_id()).count(), "count"))
        <= 100
    )


def test_fleet_balance_compares_month_ends_and_fills_inactive_months(spark):
    messages = [
        make_feed_message(1, "update", 1, county=None),
        make_feed_message(2, "new", 3),
        make_feed_message(3, "remove", 3, day=1),
        make_feed_message(4, "remove", 2, day=60),
        make_feed_message(5, "new", 4, day=61, county=None),
    ]
    registrations_df = frame(spark, "registrations", map(registration, [1, 2, 2]))

    assert_rows_equal(
        fleet.compute_fleet_balance(
            registrations_df, frame(spark, "registry_feed", messages * 2)
        ),
        [
            ("Birch", JANUARY, 2, 0, 0, 0, 1, 1),
            ("Birch", FEBRUARY, 1, 0, 0, 0, 0, 1),
            ("Birch", MARCH, 1, 0, 1, 0, 0, 0),
            (None, JANUARY, 0, 0, 0, 1, 0, 1),
            (None, FEBRUARY, 1, 0, 0, 0, 0, 1),
            (None, MARCH, 1, 1, 0, 0, 0, 2),
        ],
    )


def test_registration_with_multiple_utilities_counts_once(spark):
    utilities = {1: "A| B |A||", 2: "A", 3: " | ", 4: None}
    rows = [
        registration(vehicle, electric_utility=names)
        for vehicle, names in utilities.items()
    ]
    rows[1]["ev_type"] = None

    assert_rows_equal(
        fleet.compute_utility_adoption(frame(spark, "registrations", rows)).drop(
            "reg_year"
        ),
        [
            ("A", 2, 1.5, 0.5, 0.375),
            ("B", 1, 0.5, 0.5, 0.125),
            (None, 2, 2.0, 2.0, 0.5),
        ],
    )


def test_feed_drift_for_numeric_and_categorical_columns(spark):
    rows = [registration(electric_range=miles) for miles in (10, 20, 30, 40, 0)]
    messages = [
        make_feed_message(1, "new", 1, electric_range=35, make="acme", base_msrp=0.0),
        make_feed_message(2, "new", 2, electric_range=50, county="Elm", base_msrp=None),
    ]

    drift_df = fleet.compute_feed_drift(
        frame(spark, "registrations", rows), frame(spark, "registry_feed", messages * 2)
    )

    unchanged = [(name, 5, 2, 0.0) for name in ("model_year", "make", "ev_type")]
    changed = [
        ("electric_range", 4, 2, 0.75),
        ("county", 5, 2, 0.5),
        ("base_msrp", 5, 0, None),
    ]
    assert_rows_equal(drift_df.drop("month_end"), unchanged + changed)


def test_segments_are_compact_converged_and_ordered_by_price(spark, medium_data):
    result = market_segments(spark, medium_data)

    expected_sql = (
        f"SELECT vehicle_id, electric_range, base_msrp, model_year FROM {MODEL_ROWS}"
    )
    assert_matches_sql(
        result.drop("segment"), connect_duckdb(medium_data), expected_sql
    )
    pdf = result.toPandas()
    features = pdf[["electric_range", "base_msrp", "model_year"]]
    scaled = (features - features.min()) / (features.max() - features.min())
    centroids = scaled.groupby(pdf.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    cost = squared_distances[pdf.index, pdf.segment - 1].sum()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.base_msrp.is_monotonic_increasing
    )
    assert squared_distances.min(axis=1).sum() >= 0.99 * cost
    assert cost < 0.3 * len(pdf) * scaled.var(ddof=0).sum()


@pytest.mark.parametrize(
    "prices", [[], [0.1] * 3, [3.0, 1e308, -1e308, 3.0], [1.0, 2, 3, 4, 5, 9]]
)
def test_segment_count_is_min_of_k_and_distinct_points(spark, prices):
    rows = [registration(i, base_msrp=price) for i, price in enumerate(prices)]

    result = pricing.cluster_market_segments(
        frame(spark, "registrations", rows)
    ).orderBy("base_msrp")

    segments = collect_column(result, "segment")
    assert segments == sorted(segments) and len(set(segments)) == min(
        5, len(set(prices))
    )


def test_challenger_is_promoted_only_if_it_outperforms_champion(spark, tmp_path):
    df = spark.range(600).selectExpr(
        "id", "id % 7 AS x", "double(abs(id % 7 - 3)) AS y"
    )
    split = train_test_split(df, "id").materialized()
    linear = partial(fit_linear, features=["x"], label="y")
    tree = partial(fit_gbt, features=["x"], label="y", n_rounds=1)
    no_fit = partial(fit_linear, features={"constant": "1"}, label="y")
    store = ModelInService(spark, str(tmp_path))
    store.replace(LinearModel({"x": "x"}), n_train=2)

    reports = [
        run_champion_challenger(store, candidates, split, "y")
        .where("is_live")
        .select("model_name", "n_train")
        for candidates in (
            {"no_fit": no_fit, "line": linear, "tree": tree},
            {"line": linear},
        )
    ]

    n_train, _ = split.sizes
    assert [report.first() for report in reports] == [
        ("tree", n_train),
        ("serving", n_train),
    ]
    assert isinstance(store.load()[0], TreeModel)
    corrupted_label = f"IF({split.is_test}, 1e9, y) AS y"
    corrupted_split = split.transform(
        lambda df: df.selectExpr("* EXCEPT (y)", corrupted_label)
    )
    clean_scores = cross_validate({"line": linear}, split, "y")
    assert cross_validate({"line": linear}, corrupted_split, "y") == pytest.approx(
        clean_scores
    )


def test_champion_challenger_scores_each_distinct_input_once(
    spark, tmp_path, monkeypatch
):
    df = spark.range(600).selectExpr(
        "id", "nullif(id % 7, 0) AS x", "id % 7 + id % 3 AS y"
    )
    split = train_test_split(df, "id")
    original_transform = LinearModel.transform
    scored_counts = []
    candidates = {"line": partial(fit_linear, features=["x"], label="y")}

    def build_report(folder, input_cols):
        store = ModelInService(spark, str(tmp_path / folder))
        store.replace(LinearModel({"x": "x"}, 0.0, [2.0]), n_train=2)
        return run_champion_challenger(store, candidates, split, "y", input_cols)

    def spy_transform(model, df):
        scored_counts.append(df.count())
        return original_transform(model, df)

    row_by_row = build_report("rows", ()).collect()
    monkeypatch.setattr(LinearModel, "transform", spy_transform)

    assert_rows_equal(build_report("combinations", ["x"]), row_by_row)
    assert scored_counts == [7] * 5


def test_retraining_replaces_linear_model_with_tree_model(spark, medium_data):
    rows = {
        row.model_name: row
        for row in retrained_price_model(spark, medium_data).collect()
    }

    train_stats_sql = (
        f"SELECT count(*), stddev_pop(base_msrp) FROM {MODEL_ROWS} WHERE NOT is_test"
    )
    n_train, stddev = connect_duckdb(medium_data).sql(train_stats_sql).fetchall()[0]
    trees = [rows["forest"], rows["boosted_20"]]
    assert (rows["serving"].n_train, rows["serving"].cv_rmse) == (n_train, None)
    assert all(max(row.cv_rmse, row.test_rmse) < 0.65 * stddev for row in trees)
    assert [row for row in rows.values() if row.is_live] == [
        min(trees, key=lambda r: r.cv_rmse)
    ]
