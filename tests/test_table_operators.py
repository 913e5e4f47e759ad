"""Tests for profiling, cleaning and summaries on a synthetic table small enough to check by hand.

The column names contain spaces and a dot, which every operator must treat literally.
"""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler

from tests.comparison import assert_rows_equal, collect_column
from voltscope.operators import (
    audits,
    cleaning,
    duplicates,
    features,
    imputation,
    profiling,
    projection,
    summaries,
    trends,
)

MAKE = "The.Make"
RANGE = "Electric Range"
PRICE = "Base MSRP"
YEAR = "Model Year"
PLACE = "Place"


@pytest.fixture(scope="module")
def vehicles(table):
    rows = [
        (1, "acme", 100, 30000.0, "2018", "Alder,WA,US"),
        (2, "ACME", 200, 0.0, "2019", "Birch, OR"),
        (3, "zeta", 0, 45000.0, "2020", "no delimiter"),
        (4, "zeta", 300, math.nan, "2021", None),
        (5, None, 150, 38000.0, "n/a", ""),
        (6, "acme", None, 52000.0, None, "a,b,c,d"),
        (7, "acme", 100, 30000.0, "2018", "Alder,WA,US"),
        (8, "zeta", 900, 90000.0, "2022", ",WA,"),
    ]
    schema = "id int, m string, r int, p double, y string, l string"
    return table(rows, schema).toDF("id", MAKE, RANGE, PRICE, YEAR, PLACE)


def collect_ordered_by_id(df, column):
    return collect_column(df.orderBy("id"), column)


def test_select_drop_and_rename_columns(vehicles):
    assert projection.select_columns(vehicles, [RANGE, MAKE]).columns == [RANGE, MAKE]
    assert projection.drop_columns(vehicles, [MAKE, PLACE]).columns == [
        "id",
        RANGE,
        PRICE,
        YEAR,
    ]
    swapped_df = projection.rename_columns(vehicles, {"id": MAKE, MAKE: "id"})
    assert swapped_df.dtypes[:2] == [(MAKE, "int"), ("id", "string")]


def test_drop_columns_rejects_unknown_column(vehicles):
    with pytest.raises(ValueError, match="Colour"):
        projection.drop_columns(vehicles, ["Colour"])


def test_nan_is_missing_but_not_null(vehicles):
    assert projection.filter_not_null(vehicles, PRICE).count() == 8
    assert collect_ordered_by_id(
        cleaning.drop_missing(vehicles, [PRICE.upper(), MAKE]), "id"
    ) == [1, 2, 3, 6, 7, 8]


def test_filter_equals_is_exact_and_never_matches_null(vehicles):
    assert collect_ordered_by_id(
        projection.filter_equals(vehicles, MAKE, "acme"), "id"
    ) == [1, 6, 7]
    assert projection.filter_equals(vehicles, MAKE, None).isEmpty()


def test_split_fields_keeps_whitespace_and_returns_null_for_missing_fields(vehicles):
    states = collect_ordered_by_id(
        projection.split_fields(vehicles, PLACE, ["city", "state"]), "state"
    )

    assert states == ["WA", " OR", None, None, None, "b", "WA", "WA"]


def test_cleaning_steps_can_be_chained(vehicles):
    cleaned_df = (
        vehicles.transform(cleaning.sentinel_to_null, [RANGE, PRICE])
        .transform(cleaning.cast_numeric, [YEAR, RANGE])
        .transform(cleaning.drop_missing, [RANGE, PRICE, YEAR])
        .transform(cleaning.normalize_case, [MAKE])
        .transform(projection.select_columns, ["id", MAKE, YEAR])
    )

    assert_rows_equal(
        cleaned_df, [(1, "ACME", 2018.0), (7, "ACME", 2018.0), (8, "ZETA", 2022.0)]
    )


def test_normalize_case_uses_full_unicode_case_mapping(table):
    names = ["straße", "ǆ", "ﬁat", " é ", "ıi"]
    uppercase_df = cleaning.normalize_case(
        table([(name,) for name in names], "name string"), ["name"]
    )

    assert collect_column(uppercase_df, "name") == [name.upper() for name in names]


def test_fill_constant_replaces_null_and_nan(vehicles):
    filled_df = cleaning.fill_constant(vehicles, {MAKE: "?", PRICE: -1})

    assert (
        collect_ordered_by_id(filled_df, MAKE)[4],
        collect_ordered_by_id(filled_df, PRICE)[3],
    ) == ("?", -1.0)


def test_preview_sorts_by_given_columns(vehicles):
    assert collect_column(
        profiling.preview(vehicles.repartition(3), 3, [RANGE, "id"]), "id"
    ) == [6, 3, 1]


def test_schema_report(vehicles):
    report = profiling.schema_report(projection.select_columns(vehicles, [MAKE, PRICE]))

    assert_rows_equal(report, [(MAKE, 1, "string", True), (PRICE, 2, "double", True)])


def test_zero_and_empty_string_are_not_missing(vehicles):
    expected = [(column, 8, int(column != "id")) for column in vehicles.columns]

    assert_rows_equal(profiling.missing_counts(vehicles), expected)


def test_missing_patterns_treats_placeholders_as_missing(vehicles):
    assert_rows_equal(
        profiling.missing_patterns(vehicles, placeholders=[RANGE]),
        [
            ("", 0, 4),
            (RANGE, 1, 1),
            (f"{PRICE},{PLACE}", 2, 1),
            (MAKE, 1, 1),
            (f"{RANGE},{YEAR}", 2, 1),
        ],
    )


def test_null_counts_as_a_distinct_value(vehicles):
    assert_rows_equal(
        profiling.distinct_counts(vehicles, [MAKE, "id"]), [(MAKE, 4), ("id", 8)]
    )
    assert profiling.distinct_values(vehicles, [MAKE]).count() == 4


def test_stddev_is_zero_for_constant_column_and_null_for_single_value(spark):
    df = spark.range(0, 21, 1, 3).selectExpr(
        "0.1D AS `a.b`", "IF(id = 0, 5, NULL) AS single"
    )
    constant_stats, single_value_stats = profiling.describe_numeric(
        df, df.columns
    ).collect()

    assert (constant_stats.n, constant_stats.std_dev) == (21, 0.0)
    assert tuple(single_value_stats) == ("single", 1, 5.0, None, 5.0, 5.0)


def test_mode_breaks_ties_by_smallest_value(vehicles):
    assert_rows_equal(profiling.most_frequent(vehicles, [MAKE]), [(MAKE, "acme", 3)])
    assert (
        collect_ordered_by_id(imputation.impute_mode(vehicles, MAKE), MAKE)[4] == "acme"
    )


def test_mode_ignores_missing_values(table):
    df = table([(math.nan,)] * 3 + [(None,)] * 3 + [(2.0,)], "x double")

    assert_rows_equal(profiling.most_frequent(df, ["x"]), [("x", 2.0, 1)])
    assert collect_column(imputation.impute_mode(df, "x"), "x") == [2.0] * 7


def test_group_mode_imputation_falls_back_to_overall_mode(table):
    observed_rows = [("a", "x"), ("b", "y"), (None, "y")]
    df = table(
        [*observed_rows, ("a", None), ("c", None), (None, None)],
        "`g.1` string, `v.1` string",
    )

    assert_rows_equal(
        imputation.impute_mode_by_group(df, "v.1", "g.1", "source"),
        [(*row, "given") for row in observed_rows]
        + [("a", "x", "g.1"), ("c", "y", "overall"), (None, "y", "overall")],
    )


def test_hash_based_deduplication_matches_row_equality(table):
    rows = [
        (None, "a", 1.0),
        ("a", None, 1.0),
        ("", "a", 1.0),
        ("a", "", 1.0),
        ("ab", "c", 1.0),
    ]
    rows += [
        ("a", "bc", value) for value in (1.0, None, math.nan, -math.nan, 0.0, -0.0)
    ]
    duplicated_df = table(rows * 2, "`a.1` string, b string, c double")

    assert duplicates.drop_duplicates(duplicated_df).count() == 9
    assert_rows_equal(duplicates.duplicate_count(duplicated_df), [(22, 9, 13)])


def test_find_conflicting_keys_lists_differing_columns(vehicles):
    conflicts = duplicates.find_conflicting_keys(
        vehicles.where("id IN (1, 2, 6, 7)").drop("id"), MAKE
    )

    assert_rows_equal(conflicts, [("acme", 3, 2, f"{RANGE},{PRICE},{YEAR},{PLACE}")])


def test_rule_funnel_attributes_row_to_first_failed_rule(vehicles):
    rules = {"range": "`Electric Range` > 0", "price": "`Base MSRP` > 0"}

    assert_rows_equal(
        audits.rule_funnel(vehicles.drop("id"), rules),
        [(1, "range", 8, 2, 6), (2, "price", 6, 1, 5), (3, "repeat", 5, 1, 4)],
    )


def test_audits_report_cast_failures_and_spelling_variants(vehicles):
    assert_rows_equal(
        audits.cast_failure_audit(vehicles, [YEAR]), [(YEAR, 1, 0, 6, 1, "n/a")]
    )
    assert_rows_equal(
        audits.spelling_variants(vehicles, [MAKE, PLACE]),
        [(MAKE, "acme", "ACME", 3, True), (MAKE, "ACME", "ACME", 1, False)],
    )


def test_counts_use_documented_sort_order(vehicles):
    assert collect_column(summaries.count_by(vehicles, MAKE), MAKE) == [
        None,
        "ACME",
        "acme",
        "zeta",
    ]
    assert collect_column(summaries.top_k_by_count(vehicles, MAKE, 3), MAKE) == [
        "acme",
        "zeta",
        None,
    ]
    assert collect_column(summaries.cross_counts(vehicles, MAKE, RANGE), RANGE)[:4] == [
        150,
        200,
        None,
        100,
    ]


def test_top_k_shares_are_relative_to_group_total(vehicles):
    top_k_df = summaries.top_k_by_group(vehicles, MAKE, RANGE, k=1)

    assert_rows_equal(
        top_k_df,
        [
            ("acme", 100, 2, 1, 2 / 3),
            ("ACME", 200, 1, 1, 1.0),
            ("zeta", 0, 1, 1, 1 / 3),
        ],
    )


def test_highest_and_lowest_means_overlap_with_few_groups(vehicles):
    extremes = summaries.extremes_by_mean(vehicles, MAKE, RANGE, k=2)

    assert [tuple(row) for row in extremes.collect()] == [
        ("highest", "zeta", 3, 400.0),
        ("highest", "ACME", 1, 200.0),
        ("lowest", "ACME", 1, 200.0),
        ("lowest", "acme", 2, 100.0),
    ]


def test_null_keys_are_assigned_to_default_group(vehicles):
    means = summaries.mean_by_filled(vehicles, MAKE, RANGE, default="ACME")

    assert_rows_equal(
        means, [("acme", 2, 100.0), ("ACME", 2, 175.0), ("zeta", 3, 400.0)]
    )


def test_cumulative_trend_uses_same_month_ends_for_all_groups(table):
    rows = [("a", date(2020, 2, 3)), (None, date(2020, 4, 30)), ("a", None)]
    trend_df = trends.cumulative_trend(
        table(rows, "`g.1` string, `d.1` date"), "d.1", ["g.1"]
    )

    months = [date(2020, 2, 29), date(2020, 3, 31), date(2020, 4, 30)]
    assert_rows_equal(
        trend_df,
        [
            *zip("aaa", months, [1, 0, 0], [1, 1, 1]),
            *zip([None] * 3, months, [0, 0, 1], [0, 0, 1]),
        ],
    )


def test_derived_features_avoid_overflow_and_domain_errors(table):
    df = table([(2**31 - 1,), (-1,)], "x int")
    features_df = features.interaction_feature(
        features.log_feature(df, "x", "log"), "x", "x", "xx"
    )

    assert_rows_equal(
        features_df, [(2**31 - 1, math.log(2**31), (2**31 - 1) ** 2), (-1, None, 1)]
    )


def test_month_feature_rejects_numeric_column(vehicles):
    with pytest.raises(TypeError, match="has no month"):
        features.month_feature(vehicles, RANGE, "month")


def test_assemble_features_rejects_missing_values(vehicles):
    with pytest.raises(PySparkException, match="Missing value"):
        features.assemble_features(vehicles, ["id", PRICE]).collect()


@pytest.mark.parametrize(("names", "degree"), [("a", 2), ("ab", 2), ("abc", 3)])
def test_polynomial_term_order_matches_mllib(table, names, degree):
    df = table([(2, 3, 5)], "a int, b int, c int")
    assembled_df = VectorAssembler(inputCols=list(names), outputCol="v").transform(df)
    expected = PolynomialExpansion(
        degree=degree, inputCol="v", outputCol="p"
    ).transform(assembled_df)

    actual = features.polynomial_features(df, list(names), degree)
    assert actual.first().expanded == expected.first().p.toArray().tolist()
