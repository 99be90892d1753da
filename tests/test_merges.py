"""Tests that merge jobs apply new input to existing tables and rewrite only affected files."""

import pytest

from seedline.plans import history, ratings, sql, uploads
from tests.building import power_page, make_power_team_chunks, make_report, write_inputs
from tests.comparing import (
    assert_rows,
    assert_same_table,
    list_current_files,
    read_output_table,
)

GAME_HEADER = "Team,Opponent,Date,Year,Wins,Seed,Opponent Seed,RPI,Opponent RPI\n"
DISTANT_LEAGUE_ID = 1000


@pytest.fixture
def run(spark, tmp_path_factory, tmp_path):
    """Return a job runner that uses fresh inputs and the same output directory on each call."""
    return lambda job, **rows: job(
        spark, write_inputs(tmp_path_factory.mktemp("in"), **rows), str(tmp_path)
    )


def alias(alias_name: str, canonical_name: str) -> dict:
    return {
        "source": "power",
        "alias_name": alias_name,
        "canonical_name": canonical_name,
    }


def make_alias_uploads(lines: str) -> list[dict]:
    return [{"kind": "power_names", "content": f"Alias,Canonical\n{lines}"}]


def test_merge_does_not_use_another_jobs_output_as_target(
    spark, data_dir, duck, tmp_path
):
    uploads.game_history_import(spark, data_dir, str(tmp_path))
    merged_df = uploads.late_games_merge(spark, data_dir, str(tmp_path))
    expected = duck.sql(sql.build_statement("late_games_merge")).to_arrow_table()
    assert_same_table(merged_df.toArrow(), expected)


def test_new_reports_and_uploads_rewrite_only_affected_bucket(spark, run, tmp_path):
    def make_game_uploads(line: str) -> list[dict]:
        return [{"kind": "games", "content": GAME_HEADER + line}]

    reports = [
        make_report("A", "B", 1, team_seed=1),
        make_report("C", "D", 1, league_id=DISTANT_LEAGUE_ID),
    ]
    correction = make_game_uploads("B,A,2010-03-20,2010,0,,1,3,4")
    first_run_df = run(
        uploads.late_games_merge, game_sides=reports, csv_uploads=correction
    )
    columns = "winner team team_seed upload_id outcome"
    assert_rows(
        first_run_df,
        columns,
        [("A", "B", None, 1, "updated"), ("C", "C", None, None, "kept")],
    )

    files_before = list_current_files(spark, tmp_path / "merged_games")
    inputs = {
        "game_sides": [*reports, make_report("G", "H", 1, team_seed=7)],
        "csv_uploads": make_game_uploads("E,F,2011-03-20,2011,1,5,6,7,8"),
    }
    expected = [
        ("A", "B", None, None, "kept"),
        ("C", "C", None, None, "kept"),
        ("E", "E", 5, 1, "inserted"),
        ("G", "G", 7, None, "kept"),
    ]
    assert_rows(run(uploads.late_games_merge, **inputs), columns, expected)
    files_after = list_current_files(spark, tmp_path / "merged_games")
    assert {path.parent.name for path in files_before & files_after} == {
        "league_bucket=125"
    }
    assert_rows(run(uploads.late_games_merge, **inputs), columns, expected)
    assert list_current_files(spark, tmp_path / "merged_games") == files_after


def test_change_feed_emits_changes_once_and_replays_after_restore(spark, run, tmp_path):
    def run_change_feed(*lines: str):
        upload_rows = [
            {"kind": "games", "content": GAME_HEADER + line} for line in lines
        ]
        reports = [
            make_report("A", "B", 1, team_seed=1),
            make_report("C", "D", 1, league_id=DISTANT_LEAGUE_ID),
        ]
        return run(
            uploads.game_change_feed, game_sides=reports, csv_uploads=upload_rows
        )

    corrected_line = "A,B,2010-03-20,2010,1,2,,,"
    late_line = "E,F,2011-03-20,2011,1,5,6,7,8"
    columns = "winner team_seed change"
    assert_rows(run_change_feed(corrected_line), columns, [("A", 1, -1), ("A", 2, 1)])
    assert_rows(run_change_feed(corrected_line, late_line), columns, [("E", 5, 1)])
    assert_rows(run_change_feed(corrected_line, late_line), columns, [])
    history.restore_commit(spark, str(tmp_path), commit_no=2)
    assert_rows(
        read_output_table(spark, tmp_path / "merged_games"), "winner", zip("AC")
    )
    assert_rows(run_change_feed(corrected_line, late_line), columns, [("E", 5, 1)])


def test_change_feed_is_empty_for_empty_inputs(run):
    assert run(uploads.game_change_feed).isEmpty()


def test_power_upsert_applies_newer_loads_and_resets_previous_outcomes(run):
    stored_rows = [{"team": "Birch", "predictor": 70.0}]
    page = power_page(2004, *make_power_team_chunks(2004, "Alder"))
    run(ratings.power_ratings_upsert, stored_power=stored_rows, rating_pages=[page])
    stored_rows += [
        {"team": "Birch", "predictor": 75.0},
        {"team": "Cedar", "predictor": 60.0},
    ]
    assert_rows(
        run(ratings.power_ratings_upsert, stored_power=stored_rows),
        "team predictor previous_predictor outcome",
        [
            ("Alder", 92.25, 92.25, "kept"),
            ("Birch", 75.0, 75.0, "kept"),
            ("Cedar", 60.0, 60.0, "kept"),
        ],
    )
