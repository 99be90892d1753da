"""Test the pipeline end to end, from raw HTML and CSV files to championship forecasts."""

import random
from pathlib import Path

import pytest

from seedline import cli
from seedline.domain import ROUND_NAMES
from seedline.plans import end_to_end, sql
from tests.building import (
    make_efficiency_page,
    make_efficiency_row,
    power_page,
    make_power_team_chunks,
    write_inputs,
)
from tests.comparing import assert_rows, read_output_table

STRENGTHS = {"Alder State": 30, "Birch, Ohio": 0, "Cedar": 10, "Dogwood": 20}


def write_synthetic_league(folder: Path) -> None:
    """Write two seasons of rating pages, and CSVs in which the stronger team nearly always wins."""
    rng, files = random.Random(1), {}
    for season in (2003, 2004):
        raw_ratings = [
            (name.replace("State", "St."), str(value))
            for name, value in STRENGTHS.items()
        ]
        rows = (
            make_efficiency_row(1, name, margin=value) for name, value in raw_ratings
        )
        chunks = (
            chunk
            for name, value in raw_ratings
            for chunk in make_power_team_chunks(season, name, value)
        )
        files[f"pages/1/1/efficiency/{season}.html"] = make_efficiency_page(*rows)[
            "html"
        ]
        files[f"pages/1/1/power/{season}.html"] = power_page(season, *chunks)["html"]

    header = "Team,Opponent,Date,Year,Wins,Seed,Opponent Seed,RPI,Opponent RPI"
    games = []
    for game_no in range(84):
        team, opponent = rng.sample(list(STRENGTHS), 2)
        wins = int(STRENGTHS[team] - STRENGTHS[opponent] + rng.gauss(0, 8) > 0)
        game_date = f"2003-{game_no // 28 + 1:02}-{game_no % 28 + 1:02}"
        games.append(f'"{team}","{opponent}",{game_date},2003,{wins},1,1,1,1')
    entrants = "".join(f'\r\n"{name}",1,1' for name in STRENGTHS)
    files |= {
        "reports/1/history.csv": "\n".join([header, *games[:50], games[0]]),
        "uploads/1/2003_games.csv": "\n".join([header, *games[40:]]),
        "uploads/1/efficiency_names.csv": "Alias,Canonical\nAlder St.,Alder State",
        "uploads/1/power_names.csv": "Alias,Canonical\nAlder St.,Alder State",
        "uploads/1/7/team_data.csv": "Team,Team_Seed,Team_RPI" + entrants,
        "uploads/1/7/opponent_data.csv": "Opponent,Opp_Seed,Opp_RPI" + entrants,
        "uploads/1/7/matchups.csv": (
            "matchup_id,Year,Team,Opponent,Round,Location_City,Location_State,DOW\n"
            f'1,2004,"Birch, Ohio",Alder State,{ROUND_NAMES[4]},,,\n'
            f"2,2004,Cedar,Dogwood,{ROUND_NAMES[4]},,,\n"
            f"1,2004,,,{ROUND_NAMES[5]},,,"
        ),
    }
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8-sig")


def test_raw_files_produce_forecast_and_stages_can_be_skipped(spark, tmp_path, capsys):
    raw_dir, tables_dir, output_dir = (
        tmp_path / name for name in ("files", "tables", "out")
    )
    write_synthetic_league(raw_dir)
    cli.main(f"file_intake --data-dir {raw_dir} --output-dir {tables_dir}".split())
    options = f"--data-dir {tables_dir} --output-dir {output_dir} --target-season 2004"
    cli.main(f"import_and_forecast {options}".split())
    assert (
        f"Alder State defeats Dogwood in the {ROUND_NAMES[5]}"
        in capsys.readouterr().out
    )

    power_files = set(
        read_output_table(spark, output_dir / "power_ratings").inputFiles()
    )
    summary_df = end_to_end.full_import_run(
        spark, str(tables_dir), str(output_dir), last_season=2003, power=False
    )
    assert (
        power_files
        and set(read_output_table(spark, output_dir / "power_ratings").inputFiles())
        == power_files
    )
    assert_rows(
        summary_df,
        "season n_efficiency n_power n_games n_unmatched ok",
        [(2003, 4, 4, 84, 0, True), (2004, 0, 4, 0, 0, True)],
    )
    assert_rows(
        read_output_table(spark, output_dir / "coverage_verdict"),
        "n_unmatched ok",
        [(0, True)],
    )


def test_skipping_stage_without_prior_output_raises(spark, data_dir):
    with pytest.raises(FileNotFoundError, match="efficiency_ratings"):
        end_to_end.full_import_run(
            spark, data_dir, efficiency=False, power=False, aggregate=False
        )


@pytest.mark.parametrize(
    "name",
    [
        "case_blind_recovery",
        "feature_list_report",
        "forest_challenger",
        "rpi_from_results",
    ],
)
def test_empty_inputs_return_no_rows(spark, tmp_path, name):
    assert cli.find_jobs()[name](spark, write_inputs(tmp_path)).collect() == []
