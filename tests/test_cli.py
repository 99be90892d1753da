"""Test the command-line interface."""

import pytest

from seedline import cli
from tests.building import make_report, write_inputs
from tests.comparing import assert_rows


def parse_args(command_line: str):
    return cli.build_parser().parse_args(command_line.split())


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.find_jobs())


def test_target_season_is_required(capsys):
    with pytest.raises(SystemExit):
        parse_args("train_and_forecast --data-dir tables")
    assert "--target-season" in capsys.readouterr().err


def test_stages_can_be_disabled_with_flags():
    args = parse_args("full_import_run --data-dir tables --no-power --last-season 2017")
    assert (args.efficiency, args.power, args.last_season) == (True, False, 2017)


def test_writes_output_to_result_dir(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", game_sides=[make_report("A", "B", 1), make_report("B", "A", 0)]
    )
    cli.main(["distinct_games", "--data-dir", input_dir, "--result-dir", str(tmp_path)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "distinct_games")),
        "winner n_rows",
        [("A", 2)],
    )
