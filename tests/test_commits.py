"""Test atomic multi-table commits, snapshot isolation and restoring earlier commits."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, raise_error, upper, when

from seedline.operators.features import training_games
from seedline.parallel import run_concurrently
from seedline.plans import end_to_end, history
from seedline.sources.tables import Table, columns
from seedline.sources.warehouse import Warehouse
from tests.building import (
    make_efficiency_page,
    make_efficiency_row,
    make_df,
    make_report,
    write_inputs,
)
from tests.comparing import assert_rows, list_current_files, list_parquet_files, rows_of

TEAMS_SCHEMA = "season bigint, team string"
TEAMS = Table("teams", columns(TEAMS_SCHEMA), partition_by=("season",))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "Alder's tables"))


@pytest.fixture
def teams(spark):
    return lambda *names: make_df(spark, TEAMS_SCHEMA, enumerate(names))


def names(df) -> list[str]:
    return [name for (name,) in rows_of(df, "team")]


def test_task_failure_during_import_leaves_committed_tables_unchanged(
    spark, tmp_path, monkeypatch
):
    seasons = (2003, 2004)
    input_dir = write_inputs(
        tmp_path / "in",
        rating_pages=[
            make_efficiency_page(make_efficiency_row(1, "A"), season=year)
            for year in seasons
        ],
        game_sides=[make_report("A", "B", 1, season=year) for year in seasons],
    )
    output_dir = tmp_path / "out"
    run_import = partial(end_to_end.full_import_run, spark, input_dir, str(output_dir))
    first_summary_df = run_import(last_season=2003)
    commit_before = Warehouse(spark, str(output_dir)).log.latest()
    files_before = list_parquet_files(output_dir)

    def failing_training_games(games, profiles):
        team_col = when(col("season") == 2004, raise_error("stopped")).otherwise(
            col("team")
        )
        return training_games(games, profiles).withColumn("team", team_col)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(end_to_end, "training_games", failing_training_games)
        run_import(last_season=2004, power=False)
    reader = Warehouse(spark, str(output_dir))
    assert (
        reader.log.latest() == commit_before
        and commit_before.number == 1
        and files_before < list_parquet_files(output_dir)
    )
    assert_rows(reader.table("efficiency_ratings"), "season", [(2003,)])
    assert_rows(spark.table("efficiency_ratings_as_team"), "season", [(2003,)])
    assert_rows(
        first_summary_df, "season n_efficiency n_games", [(2003, 1, 1), (2004, 0, 1)]
    )
    uncommitted_df = history.version_folders(spark, str(output_dir)).filter(
        "state = 'uncommitted'"
    )
    assert {("efficiency_ratings",), ("games",)} <= set(
        rows_of(uncommitted_df, "table_name")
    )


def test_transaction_reads_own_writes_and_is_isolated_until_commit(
    spark, warehouse, teams
):
    original_df = warehouse.replace(TEAMS, teams("old"), "committed_teams")
    snapshot = warehouse.snapshot()
    with warehouse.transaction("rename") as txn:
        txn.replace(
            TEAMS, txn.read(TEAMS).withColumn("team", upper("team")), "committed_teams"
        )
        txn.save("copy", txn.read(TEAMS))
        assert (
            names(warehouse.read(TEAMS))
            == names(spark.table("committed_teams"))
            == ["old"]
        )
        assert warehouse.version("copy") is None
    assert (
        names(warehouse.table("copy"))
        == names(spark.table("committed_teams"))
        == ["OLD"]
    )
    assert names(original_df) == names(snapshot.read(TEAMS)) == ["old"]


def test_partition_overwrites_are_transactional(spark, warehouse):
    def make_partition_df(team_expr: str):
        return spark.range(1).selectExpr(f"{team_expr} AS team")

    rows = [(None, "undated"), (1, "old"), (2, "old"), (3, "old")]
    original_df = warehouse.replace(TEAMS, make_df(spark, TEAMS_SCHEMA, rows))
    with pytest.raises(Exception, match="stopped"):
        warehouse.put_partition(
            TEAMS, make_partition_df("raise_error('stopped')"), season=3
        )
    overwrite_partition = partial(
        warehouse.put_partition, TEAMS, make_partition_df("'new'")
    )
    run_concurrently(
        spark, *(partial(overwrite_partition, season=season) for season in (1, 2, 2, 4))
    )
    expected = [(None, "undated"), (1, "new"), (2, "new"), (3, "old"), (4, "new")]
    assert_rows(warehouse.read(TEAMS), "season team", expected)
    warehouse.append(TEAMS, original_df)
    assert_rows(warehouse.read(TEAMS), "season team", expected + rows)
    assert_rows(original_df, "season team", rows)
    assert_rows(warehouse.snapshot(1).read(TEAMS), "season team", rows)


def test_random_patches_match_reference_dict_with_bounded_folder_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("seedline.sources.warehouse.MAX_PATCHES", 3)
    rng, expected, states = (
        random.Random(1),
        dict.fromkeys([None, *range(12)], "first"),
        [],
    )
    warehouse.replace(TEAMS, make_df(spark, TEAMS_SCHEMA, expected.items()))
    for step in range(10):
        deleted_season, *upserted_seasons = seasons = rng.sample(range(16), 3)
        rows = dict.fromkeys(upserted_seasons, f"step {step}")
        partitions = {f"season={season}" for season in seasons}
        warehouse.patch(TEAMS, partitions, make_df(spark, TEAMS_SCHEMA, rows.items()))
        expected = {
            key: team
            for key, team in (expected | rows).items()
            if key != deleted_season
        }
        states.append((warehouse.snapshot(), expected))
        assert len(warehouse.version("teams").folders) <= 1 + 3
    subset_df = warehouse.read_folders(
        TEAMS, [f"season={season}" for season in range(8)]
    )
    assert_rows(
        subset_df,
        "season team",
        [row for row in expected.items() if row[0] in range(8)],
    )
    assert_rows(warehouse.compact("teams"), "season team", expected.items())
    assert (
        history.version_folders(spark, warehouse.root)
        .filter("state = 'current'")
        .count()
        == 1
    )
    for snapshot, rows in states:
        assert_rows(snapshot.read(TEAMS), "season team", rows.items())


def test_failed_or_replayed_batch_leaves_partitions_unchanged(warehouse, teams):
    def apply_batch(batch_no: int, suffix_expr: str) -> None:
        updated_df = warehouse.read(TEAMS).withColumn(
            "team", expr(f"concat(team, {suffix_expr})")
        )
        warehouse.patch(TEAMS, {"season=0", "season=1"}, updated_df, batch_no)

    warehouse.replace(TEAMS, teams("a", "b"))
    with pytest.raises(Exception, match="stopped"):
        apply_batch(0, "IF(season = 1, raise_error('stopped'), '?')")
    for batch_no in (0, 0, 1, 1):
        apply_batch(batch_no, f"'{batch_no}'")
        warehouse.compact("teams")
    assert names(warehouse.read(TEAMS)) == ["a01", "b01"]


def test_patching_unversioned_table_preserves_other_partitions(warehouse, teams):
    teams("a", "b").write.partitionBy("season").parquet(f"{warehouse.root}/teams")
    Path(warehouse.root, "teams", "_written").touch()
    snapshot = warehouse.snapshot()
    snapshot.append(TEAMS, teams("d"))
    assert names(snapshot.read(TEAMS)) == ["a", "b", "d"]
    warehouse.patch(TEAMS, {"season=0"}, teams("c"))
    assert names(warehouse.read(TEAMS)) == ["b", "c"]


def test_table_changes_skips_unchanged_partitions(spark, warehouse, teams):
    warehouse.replace(TEAMS, teams("a", "b"))
    files_before = list_current_files(spark, f"{warehouse.root}/teams")
    warehouse.patch(TEAMS, {"season=0"}, teams("c"))
    # Corrupt the file shared by both versions so that any attempt to read it fails.
    (shared_file,) = files_before & list_current_files(spark, f"{warehouse.root}/teams")
    shared_file.write_bytes(b"not Parquet")
    changes_df = history.table_changes(
        spark, warehouse.root, table="teams", since_commit=1
    )
    assert_rows(changes_df, "team change", [("a", -1), ("c", 1)])


def test_earlier_commit_supports_time_travel_diff_and_restore(spark, warehouse, teams):
    root = warehouse.root
    warehouse.replace(TEAMS, teams("a", "b"), "restored_teams")
    with warehouse.transaction("a bad load") as txn:
        txn.save("extra", txn.replace(TEAMS, teams("a", "c"), "restored_teams"))
    assert names(history.show_table(spark, root, table="teams", commit_no=1)) == [
        "a",
        "b",
    ]
    changes_df = history.table_changes(spark, root, table="teams", since_commit=1)
    assert_rows(changes_df, "team change", [("b", -1), ("c", 1)])

    commits_df = history.restore_commit(spark, root, commit_no=1)
    both_tables = ["extra", "teams"]
    expected = [
        ("replace teams", ["teams"]),
        ("a bad load", both_tables),
        ("restore commit 1", both_tables),
    ]
    assert_rows(commits_df.filter("committed_at <= now()"), "note tables", expected)
    assert names(history.show_table(spark, root, table="teams")) == ["a", "b"]
    assert names(spark.table("restored_teams")) == ["a", "b"]
    expected_states = [
        ("extra", "superseded", 2),
        ("teams", "current", 3),
        ("teams", "superseded", 2),
    ]
    assert_rows(
        history.version_folders(spark, root),
        "table_name state last_commit_no",
        expected_states,
    )
