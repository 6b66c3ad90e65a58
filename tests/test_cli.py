"""Tests for the command-line interface."""

import pytest

from tests.compare import rows_of
from trackmart.cli import discover_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job(spark, small_data, tmp_path, warehouse):
    result_path = str(tmp_path / "result")
    path_args = ["--data", small_data, "--output", warehouse.root]
    main(
        ["build_models", *path_args, "--models", "live_popular", "--save", result_path]
    )
    assert rows_of(spark.read.parquet(result_path)) == [
        ("live_popular", warehouse.table("live_popular").read().count())
    ]


def test_prints_result_by_default(spark, small_data, capsys):
    main(["catalog_cube", "--data", small_data])
    assert "explicit_flag" in capsys.readouterr().out
