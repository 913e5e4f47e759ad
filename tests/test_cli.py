"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql, connect_duckdb
from tests.made_up import HEADER, csv_line, registration
from voltscope.cli import main
from voltscope.plans import cleaning, inputs, ranges, streams, upkeep
from voltscope.plans.index import JOBS
from voltscope.registry.schema import rename_to_titles
from voltscope.sources.stored import StoredTable, open_table


def test_all_jobs_are_listed(capsys):
    main(["jobs"])

    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize(
    ("command", "result", "statement"),
    [
        ("run range_by_state --data {data}", "", ranges.RANGE_BY_STATE_SQL),
        ("clean --registry titled", "", cleaning.CLEAN_REGISTRY_SQL),
        ("merge --registry titled --feed {feed}", "", upkeep.MERGED_REGISTRY_SQL),
        (
            "refresh --registry titled --feed {feed}",
            "summary",
            upkeep.REFRESHED_RANGE_SUMMARY_SQL,
        ),
        ("stream top-cities --feed {feed}", "table", streams.STREAMED_TOP_CITIES_SQL),
    ],
    ids=["run", "clean", "merge", "refresh", "stream"],
)
def test_commands_are_idempotent(spark, odd_data, tmp_path, command, result, statement):
    rename_to_titles(inputs.registrations(spark, odd_data)).createOrReplaceTempView(
        "titled"
    )
    args = command.format(
        data=odd_data, feed=f"{odd_data}/registry_feed.parquet"
    ).split()

    for _ in range(2):
        main([*args, "--output", str(tmp_path)], spark)

    assert_matches_sql(
        open_table(spark, str(tmp_path / result)), connect_duckdb(odd_data), statement
    )


def test_loads_uploads_and_estimates_prices(spark, tmp_path):
    records = [registration(1), registration(2), registration(3, base_msrp=0)]
    (tmp_path / "upload.csv").write_text("\n".join([HEADER, *map(csv_line, records)]))
    commands = [
        "load --uploads {0}/upload.csv --output {0}/registry --quarantine {0}/rejects",
        "estimate --fit --registry {0}/registry --model {0}/model --output {0}/out --name priced",
    ]

    for command in commands:
        main(command.format(tmp_path).split(), spark)

    (unpriced,) = spark.table("priced").where("known_price IS NULL").collect()
    assert (unpriced.vehicle_id, unpriced.estimate) == (3, pytest.approx(30000))


def test_initial_merge_requires_registry(spark, tmp_path):
    with pytest.raises(SystemExit, match="--registry"):
        main(["merge", "--feed", "feed", "--output", str(tmp_path)], spark)


def test_superseded_versions_are_listed_but_not_deleted(spark, tmp_path, capsys):
    for n_rows in (1, 2, 3):
        StoredTable(spark, str(tmp_path)).replace(spark.range(n_rows))

    main(["unused", "--table", str(tmp_path)], spark)

    listing = capsys.readouterr().out
    assert [str(path) in listing for path in sorted(tmp_path.iterdir())] == [
        True,
        True,
        False,
    ]
