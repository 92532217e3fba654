"""Test the CLI commands for running jobs and inspecting a store."""

from datetime import date

import pytest

from shelfrank.__main__ import build_parser, main
from shelfrank.jobs import JOBS


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--store" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    command = (
        "holdout_ranking_quality --data in --alphas 0 0.5 --first-test-day 2025-01-02"
    )
    options = build_parser().parse_args(command.split())
    assert (options.alphas, options.first_test_day) == ([0, 0.5], date(2025, 1, 2))


def test_writes_output_but_does_not_overwrite_existing_directory(
    spark, odd_dir, tmp_path
):
    output = str(tmp_path / "page")
    command = [
        "list_page",
        "--data",
        odd_dir,
        "--first",
        "2",
        "--last",
        "2",
        "--output",
        output,
    ]
    main(command)
    assert spark.read.parquet(output).filter(
        "customer_id = 'single'"
    ).first().products == ["P4"]
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_shows_store_log_and_unused_directories(spark, odd_dir, store_dir, capsys):
    for _ in range(2):
        main(["repair_lists", "--data", odd_dir, "--store", store_dir])
    assert "dropped_null" in capsys.readouterr().out
    main(["show_log", "--store", store_dir])
    assert capsys.readouterr().out.count("/repair") == 2
    main(["show_unused", "--store", store_dir])
    (unused_dir,) = capsys.readouterr().out.splitlines()
    assert "user_product_rankings/0000000001-" in unused_dir
