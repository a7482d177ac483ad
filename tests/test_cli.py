"""In-process tests for the CLI commands."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfwright.cli import main
from shelfwright.registry import discover_reports
from shelfwright.sources.schemas import SCHEMAS
from tests.made_up import (
    DEPOT,
    LOOKUP_TABLES,
    to_arrow_table,
    level,
    make_listing,
    noon_timestamp,
)


@pytest.fixture
def land(tmp_path):
    """Seed the source tables and return a function that appends a file. Each table is a folder, as in production."""

    def append_file(table, rows):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            to_arrow_table(table, rows),
            folder / f"part-{len(list(folder.iterdir()))}.parquet",
        )

    seed_tables = {
        "inventory_levels": [level(noon_timestamp(8), 5, DEPOT)],
        "catalog_loads": [make_listing(datetime(2020, 10, 8))],
    }
    for table in SCHEMAS:
        append_file(table, (LOOKUP_TABLES | seed_tables).get(table, []))
    return append_file


@pytest.fixture
def run(land, tmp_path, target):
    path_args = ["--source", str(tmp_path), "--target", str(target.folder)]
    options = [*path_args, "--as-of", "2020-10-09T23:00:00-04:00"]

    def run_command(*args):
        assert main([*args, *options]) == 0
        return target.reopened()

    return run_command


def test_list_describes_every_report(capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_reports())


def test_run_publishes_report_under_its_name(run, target, capsys):
    run("run", "daily_inventory")
    main(["show", "daily_inventory", "--target", str(target.folder)])
    assert capsys.readouterr().out.count("NYC-Depot") == 2


def test_backfill_fails_when_score_card_is_not_published(
    land, tmp_path, target, capsys
):
    path_args = ["--source", str(tmp_path), "--target", str(target.folder)]
    assert (
        main(["backfill", "2020-10-08", "2020-10-09", *path_args, "--as-of", "now"])
        == 1
    )
    assert "score_card has not been published" in capsys.readouterr().err


def test_follow_rejects_single_file_source(small_folder, target, capsys):
    path_args = ["--source", small_folder, "--target", str(target.folder)]
    assert main(["follow", "current_stock", *path_args, "--as-of", "now"]) == 1
    assert "must be a folder" in capsys.readouterr().err


def test_refresh_reports_missing_source_table(spark, tmp_path, capsys):
    assert (
        main(
            [
                "refresh",
                "--source",
                str(tmp_path),
                "--target",
                str(tmp_path),
                "--as-of",
                "now",
            ]
        )
        == 1
    )
    assert "inventory_levels is missing" in capsys.readouterr().err
