"""Tests for the end-to-end study pipeline and its cleaning stages."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal, connect_duckdb
from voltscope.models.tuning import ParamGrid
from voltscope.plans import inputs
from voltscope.plans.index import JOBS, get_job_sql
from voltscope.registry import charts, cleaning, pricing, reports, study
from voltscope.registry.study import run_study
from voltscope.sources.stored import StoredTable

JOB_BY_RESULT = {
    "registry_profile": "registry_profile",
    "clean_registry": "clean_registry",
    "duplicate_count": "duplicates_by_stage",
    "describe_numeric": "range_and_price_summary",
    "monthly_trend": "registration_trend",
    "histogram": "range_histogram",
    "scatter_density": "range_price_density",
    "scatter_by_segment": "range_price_density_by_segment",
    "box_stats": "range_boxes",
    "mean_ci": "range_bars",
    "correlation_report": "correlation_report",
    "distinct_counts": "fleet_variety",
    "adoption_report": "adoption_report",
    "mean_by_filled": "range_by_state",
    "county_range_ranking": "county_range_ranking",
    "mean_by": "range_by_year_and_make",
    "value_counts": "city_ranking",
    "cross_counts": "types_by_country",
}


@pytest.mark.parametrize("stage", [cleaning.standardize, cleaning.clean_registry])
def test_cleaning_is_idempotent(spark, odd_data, stage):
    cleaned_df = stage(inputs.registrations(spark, odd_data))

    assert stage(cleaned_df).dtypes == cleaned_df.dtypes
    assert_rows_equal(stage(cleaned_df), cleaned_df.collect())


@pytest.mark.parametrize("data", ["odd_data", "constant_data", "empty_data"])
def test_analyses_on_preaggregated_counts_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    registrations = inputs.registrations(spark, data_dir)
    analysis_groups = [
        (study.ANALYSES_OF_RANGE_COUNTS, charts.range_counts(registrations)),
        (study.ANALYSES_OF_ADOPTION_COUNTS, reports.adoption_counts(registrations)),
    ]

    with connect_duckdb(data_dir) as connection:
        for analyses, counts in analysis_groups:
            for name, analysis in analyses.items():
                reference_sql = get_job_sql(JOBS[JOB_BY_RESULT[name]])
                assert_matches_sql(
                    analysis(registrations, counts=counts), connection, reference_sql
                )


def test_four_range_charts_scan_input_three_times(
    spark, constant_data, tmp_path, monkeypatch
):
    registrations = inputs.registrations(spark, constant_data)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    chart_names = ("histogram", "scatter_density", "scatter_by_segment", "box_stats")
    monkeypatch.setattr(study, "RESULTS", ("clean_registry", *chart_names))
    run_study(
        registrations.mapInArrow(count_rows_read, registrations.schema), str(tmp_path)
    )

    cleaning_scans = 1
    assert rows_read.value == (cleaning_scans + 3) * registrations.count()


def test_missing_columns_raise_before_any_write(spark, odd_data, tmp_path):
    incomplete_df = inputs.registrations(spark, odd_data).drop("county", "base_msrp")

    with pytest.raises(ValueError, match="county, base_msrp"):
        run_study(incomplete_df, str(tmp_path))

    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("resume", [False, True])
def test_rerun_after_interruption_produces_complete_results(
    spark, odd_data, tmp_path, monkeypatch, resume
):
    registrations = inputs.registrations(spark, odd_data)
    spark.sql("CREATE DATABASE IF NOT EXISTS study")

    def interrupt(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(pricing, "fit_price_models", interrupt)
        run_study(registrations, str(tmp_path), "study")
    report = run_study(
        registrations, str(tmp_path), "study", ParamGrid([2, 3], [2]), resume
    )

    row_counts = dict(report.collect())
    was_rewritten = bool(
        StoredTable(spark, str(tmp_path / "clean_registry")).folder.unused()
    )
    assert was_rewritten != resume
    assert (
        row_counts.pop("compare_models"),
        row_counts.pop("feature_importances"),
    ) == (5, 4)
    assert set(row_counts) == set(JOB_BY_RESULT)
    with connect_duckdb(odd_data) as connection:
        for name, job in JOB_BY_RESULT.items():
            stored_df = StoredTable(spark, str(tmp_path / name)).read()
            assert_matches_sql(stored_df, connection, get_job_sql(JOBS[job]))
            assert (
                row_counts[name]
                == stored_df.count()
                == spark.table(f"study.{name}").count()
            )


@pytest.mark.parametrize("begun", [True, False])
def test_resume_does_not_reuse_results_from_another_run(
    spark, odd_data, constant_data, tmp_path, monkeypatch, begun
):
    def interrupt(df):
        raise InterruptedError

    def run(data_dir, analysis, resume):
        monkeypatch.setattr(study, "ANALYSES_OF_ALL_ROWS", {"ids": analysis})
        return run_study(
            inputs.registrations(spark, data_dir), str(tmp_path), resume=resume
        )

    monkeypatch.setattr(study, "ANALYSES_OF_CLEAN_ROWS", {})
    monkeypatch.setattr(study, "RESULTS", ("clean_registry", "ids"))
    run(odd_data, lambda df: df.select("vehicle_id"), resume=False)
    if begun:
        with pytest.raises(InterruptedError):
            run(constant_data, interrupt, resume=False)

    report = run(constant_data, lambda df: df.select("vehicle_id"), resume=True)

    assert_rows_equal(report, [("clean_registry", 21), ("ids", 21)])
