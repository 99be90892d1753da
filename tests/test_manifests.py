"""Tests that incremental runs read only the files they need.

Some files are deliberately corrupted for these tests, so that any attempt to read them fails.
"""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from seedline.plans import ratings, uploads
from seedline.sources.incremental import InputChangeTracker
from seedline.sources.inputs import read_input
from seedline.sources.tables import (
    CSV_UPLOADS,
    GAME_SIDES,
    NAME_ALIASES,
    RATING_PAGES,
    Table,
)
from seedline.sources.warehouse import Warehouse
from tests.building import (
    make_arrow_table,
    power_page,
    make_power_team_chunks,
    make_report,
    write_inputs,
)
from tests.comparing import assert_rows, list_parquet_files, read_output_table

GAME_CSV = "Team,Opponent,Date,Year,Wins,Seed,Opponent Seed,RPI,Opponent RPI\nU,B,2009-03-20,2009,1,,,,"


@pytest.fixture
def inputs(tmp_path) -> Path:
    """Create the input tables, with game reports as a directory of Parquet files."""
    input_dir = tmp_path / "input tables"
    write_inputs(input_dir, csv_uploads=[{"kind": "games", "content": GAME_CSV}])
    (input_dir / "game_sides.parquet").unlink()
    (input_dir / "game_sides.parquet").mkdir()
    return input_dir


def write_delivery_file(input_dir: Path, name: str, **seasons: int) -> Path:
    """Write a game reports file with one win for each team=season argument."""
    rows = [
        make_report(team, "B", 1, season=year, side_id=ord(team))
        for team, year in seasons.items()
    ]
    return add_file(input_dir, GAME_SIDES, name, *rows)


def add_file(input_dir: Path, table: Table, name: str, *rows: dict) -> Path:
    """Add a file to an input table, first replacing a single-file table with an empty directory."""
    table_path = input_dir / f"{table.name}.parquet"
    if table_path.is_file():
        table_path.unlink()
        table_path.mkdir()
    pq.write_table(make_arrow_table(table, rows), table_path / f"{name}.parquet")
    return table_path / f"{name}.parquet"


def make_unreadable(*paths: Path) -> None:
    """Overwrite the files with zeros, preserving their size and modification time."""
    for path in paths:
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_merge_reads_only_new_files_and_affected_seasons(spark, inputs, tmp_path):
    def merge_and_assert_winners(expected: str) -> None:
        merged_df = uploads.late_games_merge(spark, str(inputs), str(tmp_path / "out"))
        assert_rows(merged_df, "winner", zip(expected))

    other_season_file = write_delivery_file(inputs, "first", A=2010)
    write_delivery_file(inputs, "second", C=2011)
    merge_and_assert_winners("ACU")
    make_unreadable(other_season_file, inputs / "csv_uploads.parquet")
    write_delivery_file(inputs, "third", D=2011)
    merge_and_assert_winners("ACDU")

    make_unreadable(*filter(Path.is_file, list_parquet_files(inputs)))
    files_before = list_parquet_files(tmp_path / "out")
    merge_and_assert_winners("ACDU")
    assert list_parquet_files(tmp_path / "out") == files_before


def test_name_map_merge_parses_only_new_uploads_and_retains_earlier_results(
    spark, inputs, tmp_path
):
    def write_upload(upload_id: int, lines: str) -> Path:
        row = {"kind": "power_names", "content": f"Alias,Canonical\n{lines}"}
        return add_file(
            inputs, CSV_UPLOADS, f"upload {upload_id}", row | {"upload_id": upload_id}
        )

    def merge_and_assert_aliases(
        expected: dict[str, str], rejected_ids: list[int]
    ) -> None:
        merged_df = uploads.name_map_merge(spark, str(inputs), str(tmp_path / "out"))
        assert_rows(merged_df, "alias_name canonical_name", expected.items())
        quarantine_df = read_output_table(
            spark, tmp_path / "out" / "rejected_name_records"
        )
        assert_rows(quarantine_df, "upload_id", zip(rejected_ids))

    processed_file = write_upload(5000, "a,Newest\nbroken")
    merge_and_assert_aliases({"a": "Newest"}, [5000])
    make_unreadable(processed_file)
    write_upload(1, "a,Older\nb,Late\nbroken")
    merge_and_assert_aliases({"a": "Newest", "b": "Late"}, [1, 5000])
    write_upload(1, "b,Corrected")
    merge_and_assert_aliases({"a": "Newest", "b": "Corrected"}, [5000])


def test_upsert_parses_only_new_pages_even_when_name_map_changes(
    spark, inputs, tmp_path
):
    def write_page(page_id: int, season: int, team: str) -> Path:
        page = power_page(
            season, *make_power_team_chunks(season, team), page_id=page_id
        )
        return add_file(inputs, RATING_PAGES, f"page {page_id}", page)

    def upsert_and_assert_teams(teams: str, last_season: int = 2018) -> None:
        output_dir = str(tmp_path / "out")
        power_df = ratings.power_ratings_upsert(
            spark, str(inputs), output_dir, last_season=last_season
        )
        assert_rows(power_df.filter("outcome != 'kept'"), "team", zip(teams.split()))

    processed_files = [write_page(1, 2004, "Alder"), write_page(2, 2016, "Birch")]
    upsert_and_assert_teams("Alder", last_season=2010)
    upsert_and_assert_teams("Alder Birch")
    make_unreadable(*processed_files)
    new_file = write_page(3, 2005, "Cedar")
    upsert_and_assert_teams("Alder Birch Cedar")
    make_unreadable(new_file)
    alias_row = {"source": "power", "alias_name": "Alder", "canonical_name": "Elder"}
    add_file(inputs, NAME_ALIASES, "first", alias_row)
    upsert_and_assert_teams("Birch Cedar Elder")


def test_partition_change_detection_depends_on_rows_not_file_layout(
    spark, inputs, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))

    def commit_and_get_changed_seasons() -> set[int]:
        scan = read_input(spark, str(inputs), GAME_SIDES)
        tracker = InputChangeTracker(warehouse, "games", [scan], col("season"))
        tracker.commit()
        return tracker.changed

    write_delivery_file(inputs, "first", A=2010, C=2011)
    second_file = write_delivery_file(inputs, "second", D=2012)
    third_file = write_delivery_file(inputs, "third", E=2013)
    assert commit_and_get_changed_seasons() == {2010, 2011, 2012, 2013}
    # Delete one file, compact another into the first, and move a game to 2014.
    third_file.unlink()
    second_file.unlink()
    write_delivery_file(inputs, "first", A=2010, C=2014, D=2012)
    assert commit_and_get_changed_seasons() == {2011, 2013, 2014}
