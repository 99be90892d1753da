"""Tests for importing uploaded files. Malformed files are synthetic."""

from collections import Counter

from seedline.operators import uploads
from seedline.plans import sql
from seedline.plans import uploads as jobs
from seedline.sources.tables import CSV_UPLOADS
from tests.building import make_input_df, make_report, write_inputs
from tests.comparing import assert_rows, rows_of

GAME_HEADER = "Team,Opponent,Date,Year,Wins,Seed,Opponent Seed,RPI,Opponent RPI\n"


def upload(kind, content, **extra_fields):
    return {"kind": kind, "content": content} | extra_fields


def test_every_rejected_file_and_record_has_a_reason(spark):
    lines = "A,B,2010-03-20,2010,1,x,2,3,4\nA,B\n"
    lines += "A,B,2010-02-30,2010,1,1,2,3,4\nA,,2010-03-20,2010,,,,,"
    files = [
        upload("games", GAME_HEADER + lines),
        upload("games", "Team,Opponent\nA,B\nC,D"),
        upload("games", None),
        upload("games", GAME_HEADER),
    ]
    records_df = uploads.game_records(make_input_df(spark, CSV_UPLOADS, files))
    assert_rows(
        uploads.filter_valid_records(records_df),
        "winner team_seed opp_seed",
        [("A", None, 2)],
    )
    assert_rows(
        uploads.rejected(records_df),
        "upload_id record_no reason",
        [
            (1, 2, "malformed"),
            (1, 3, "no_valid_game_date"),
            (1, 4, "no_valid_winner"),
            (2, None, "missing_column"),
            (3, None, "empty_file"),
        ],
    )


def test_entrants_use_latest_uploads_even_if_invalid(spark):
    files = [
        upload(
            "team_data",
            "Team RPI,Team,Team_Seed\n9,A,9\n5,A,1\n,B,2\n7,C,3",
            bracket_id=1,
        ),
        upload(
            "opponent_data",
            "Opponent,Opp_Seed,Opp_RPI\nA,1,5\nB,2,\nC,3,8\nD,,",
            bracket_id=1,
        ),
        upload("team_data", "Team,Team_Seed,Team_RPI\nDraft,1,1", bracket_id=2),
        upload("team_data", "", bracket_id=2),
    ]
    records_df = uploads.read_entrant_records(make_input_df(spark, CSV_UPLOADS, files))
    assert_rows(
        uploads.entrants(uploads.filter_valid_records(records_df)),
        "team team_rpi opp_rpi files_agree",
        [
            ("A", 5, 5, True),
            ("B", None, None, True),
            ("C", 7, 8, False),
            ("D", None, None, False),
        ],
    )


def test_game_history_deduplicates_games_without_outcome_bias(spark, data_dir, duck):
    records = [
        row[:11] for row in duck.sql(sql.build_statement("uploaded_games")).fetchall()
    ]
    games = rows_of(jobs.game_history_import(spark, data_dir))
    assert sorted(game[:5] for game in games) == sorted(
        (*key, count)
        for key, count in Counter(record[:4] for record in records).items()
    )
    assert {game[:4] + game[5:] for game in games} <= set(records)

    outcomes = {(*record[:4], record[6]) for record in records}
    sampled_outcomes = [
        g[7] for g in games if g[4] == 2 and {(*g[:4], 0), (*g[:4], 1)} <= outcomes
    ]
    assert (
        abs(sum(sampled_outcomes) / len(sampled_outcomes) - 0.5)
        < 2.5 / len(sampled_outcomes) ** 0.5
    )


def test_late_games_are_upserted_into_existing_table(spark, tmp_path):
    reports = [
        make_report("A", "B", 1, team_seed=1),
        make_report("C", "D", 1, season=2009, team_seed=2),
    ]
    correction = upload("games", GAME_HEADER + "B,A,2010-03-20,2010,0,,1,3,4")
    new_game = upload("games", GAME_HEADER + "E,F,2011-03-20,2011,1,5,6,7,8")
    first_input_dir = write_inputs(
        tmp_path / "first", game_sides=reports, csv_uploads=[correction]
    )
    all_uploads = [correction, new_game]
    second_input_dir = write_inputs(
        tmp_path / "second", game_sides=reports, csv_uploads=all_uploads
    )

    jobs.late_games_merge(spark, first_input_dir, str(tmp_path / "out"))
    assert_rows(
        jobs.late_games_merge(spark, second_input_dir, str(tmp_path / "out")),
        "winner team team_seed upload_id outcome",
        [
            ("A", "B", None, 1, "updated"),
            ("C", "C", 2, None, "kept"),
            ("E", "E", 5, 2, "inserted"),
        ],
    )


def test_name_map_merge_is_idempotent(spark, tmp_path):
    stored_aliases = [
        {"source": "power", "alias_name": name, "canonical_name": "Old"}
        for name in "abc"
    ]
    files = [upload("power_names", "Alias,Canonical\na,Draft\na,New\nb,Old\nd,New\nc,")]
    input_dir = write_inputs(
        tmp_path / "in", name_aliases=stored_aliases, csv_uploads=files
    )
    expected = [
        ("a", "New", "updated"),
        ("b", "Old", "unchanged"),
        ("c", "Old", "unchanged"),
        ("d", "New", "inserted"),
    ]
    columns = "alias_name canonical_name outcome"
    output_dir = str(tmp_path / "out")
    assert_rows(jobs.name_map_merge(spark, input_dir, output_dir), columns, expected)
    assert_rows(jobs.name_map_merge(spark, input_dir, output_dir), columns, expected)
