"""Runs the full study, from the registry table to twenty stored result tables."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from voltscope.models.tuning import DEFAULT_GRID, ParamGrid
from voltscope.operators.frames import require_columns
from voltscope.operators.profiling import table_profile
from voltscope.registry import charts, pricing, quality, reports
from voltscope.registry.cleaning import clean_registry
from voltscope.registry.schema import REGISTRY_COLUMNS
from voltscope.runtime import run_concurrently, get_shared_folder, small_frame
from voltscope.sources.stored import StoredTable

logger = logging.getLogger(__name__)

Analysis = Callable[..., DataFrame]

ANALYSES_OF_ALL_ROWS: dict[str, Analysis] = {
    "registry_profile": table_profile,
    "duplicate_count": quality.duplicates_by_stage,
    "describe_numeric": reports.range_and_price_summary,
    "monthly_trend": charts.registration_trend,
    "mean_ci": charts.range_bars,
    "correlation_report": reports.correlation_report,
}
ANALYSES_OF_CLEAN_ROWS: dict[str, Analysis] = {
    "mean_by_filled": reports.range_by_state,
    "county_range_ranking": reports.county_range_ranking,
    "mean_by": reports.range_by_year_and_make,
    "cross_counts": reports.types_by_country,
}
ANALYSES_OF_RANGE_COUNTS: dict[str, Analysis] = {
    "histogram": charts.range_histogram,
    "scatter_density": charts.range_price_density,
    "scatter_by_segment": charts.range_price_density_by_segment,
    "box_stats": charts.range_boxes,
}
ANALYSES_OF_ADOPTION_COUNTS: dict[str, Analysis] = {
    "distinct_counts": reports.fleet_variety,
    "adoption_report": reports.adoption_report,
    "value_counts": reports.city_ranking,
}
MODEL_RESULTS = ("compare_models", "feature_importances")
RESULTS = (
    "clean_registry",
    *ANALYSES_OF_ALL_ROWS,
    *ANALYSES_OF_RANGE_COUNTS,
    *ANALYSES_OF_CLEAN_ROWS,
    *ANALYSES_OF_ADOPTION_COUNTS,
    *MODEL_RESULTS,
)


def run_study(
    registrations: DataFrame,
    output_folder: str,
    database: str | None = None,
    grid: ParamGrid = DEFAULT_GRID,
    resume: bool = False,
    parallelism: int = 4,
) -> DataFrame:
    """Write each result to its own table and return ``(result_name, n_rows)`` for each.

    Each result is written as a ``StoredTable`` at ``<output_folder>/<result_name>`` and is also
    registered in the catalog if ``database`` is given. The registry is cleaned once, and the
    grouped reports and the models read the stored clean table. Counts shared by several results
    are computed once.

    Each table is replaced atomically, so an interrupted study is safe to rerun. With ``resume``,
    the most recently started run is continued if it read the same input files, and only results
    tagged with that run's ID are reused.
    """
    spark = registrations.sparkSession
    _check_prerequisites(registrations, database)
    run_id = _begin_run(
        registrations, StoredTable(spark, f"{output_folder}/run"), resume
    )
    tables = {
        name: StoredTable(
            spark, f"{output_folder}/{name}", database and f"{database}.{name}", run_id
        )
        for name in RESULTS
    }
    pending = {name for name in RESULTS if not tables[name].folder.is_from_this_run()}

    def save_analysis(name: str, analysis: Analysis, df: DataFrame) -> None:
        if name in pending:
            tables[name].replace(analysis(df))
            logger.info("Saved %s", name)

    def save_from_counts(
        analyses: dict[str, Analysis], count_fn: Analysis, df: DataFrame
    ) -> None:
        if pending.intersection(analyses):
            counts_df = count_fn(df)
            for name, analysis in analyses.items():
                save_analysis(name, partial(analysis, counts=counts_df), df)

    def save_model_reports(df: DataFrame) -> None:
        if pending.intersection(MODEL_RESULTS):
            split = pricing.split_price_data(df).materialized()
            models = pricing.fit_price_models(split, grid=grid)
            tables["compare_models"].replace(
                pricing.build_comparison_report(models, split)
            )
            tables["feature_importances"].replace(
                pricing.build_importance_report(spark, models)
            )
            logger.info("Saved %s", " and ".join(MODEL_RESULTS))

    save_analysis("clean_registry", clean_registry, registrations)
    clean_df = tables["clean_registry"].read()
    tasks = {
        "models": partial(save_model_reports, clean_df),
        "range_counts": partial(
            save_from_counts,
            ANALYSES_OF_RANGE_COUNTS,
            charts.range_counts,
            registrations,
        ),
        "adoption_counts": partial(
            save_from_counts,
            ANALYSES_OF_ADOPTION_COUNTS,
            reports.adoption_counts,
            clean_df,
        ),
    }
    for analyses, df in (
        (ANALYSES_OF_ALL_ROWS, registrations),
        (ANALYSES_OF_CLEAN_ROWS, clean_df),
    ):
        for name, analysis in analyses.items():
            tasks[name] = partial(save_analysis, name, analysis, df)
    run_concurrently(spark, tasks, parallelism)

    for name in tables.keys() - pending:
        tables[name].publish()
    count_tasks = {
        name: partial(_count_stored_rows, table) for name, table in tables.items()
    }
    row_counts = run_concurrently(spark, count_tasks, parallelism)
    return small_frame(spark, row_counts.items(), "result_name string, n_rows bigint")


def _check_prerequisites(registrations: DataFrame, database: str | None) -> None:
    """Fail before any write if a required column, the database or the shared folder is missing."""
    spark = registrations.sparkSession
    require_columns(registrations, REGISTRY_COLUMNS)
    if database and not spark.catalog.databaseExists(database):
        raise ValueError(f"The catalog has no database {database}")
    get_shared_folder(spark)


def _begin_run(registrations: DataFrame, run_table: StoredTable, resume: bool) -> str:
    """Return the ID of the run to resume, or a new ID recorded before any result is written."""
    input_hash = hashlib.sha256(
        "\n".join(sorted(registrations.inputFiles())).encode()
    ).hexdigest()
    last_run = run_table.read().first() if resume and run_table.exists() else None
    if last_run and last_run["files"] == input_hash:
        return last_run["run_id"]
    run_id = uuid.uuid4().hex
    schema = "run_id string, files string"
    run_table.replace(
        small_frame(registrations.sparkSession, [(run_id, input_hash)], schema)
    )
    return run_id


def _count_stored_rows(table: StoredTable) -> int:
    return table.read().count()
