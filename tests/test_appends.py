"""Test that appends are atomic under concurrent writes and keep the folder count low."""

import random
import subprocess
import sys
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from seedline.parallel import run_concurrently
from seedline.plans import history
from seedline.sources.tables import Table, columns
from seedline.sources.warehouse import TIER_SIZE, Warehouse
from tests.building import make_df
from tests.comparing import assert_rows, list_parquet_files

TEAMS_SCHEMA = "season bigint, team string"
TEAMS = Table("teams", columns(TEAMS_SCHEMA), partition_by=("season",))
TABLE_LAYOUTS = [
    replace(TEAMS, partition_by=partition_cols) for partition_cols in [(), ("season",)]
]
TABLE_LAYOUTS.append(TEAMS.divided("letters", "length(team)"))
N_CONCURRENT_COMMITS = 150
CONCURRENT_WRITER_SCRIPT = """
import sys
from seedline.session import build_session
from seedline.sources.warehouse import Warehouse
from tests.test_appends import commit_often

warehouse = Warehouse(build_session("local[1]"), sys.argv[1])
warehouse.log.latest()
print("ready", flush=True)
commit_often(warehouse, "rival")
"""


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "Alder's tables"))


@pytest.fixture
def teams(spark):
    return lambda *rows: make_df(spark, TEAMS_SCHEMA, rows)


@pytest.fixture
def small_tiers(monkeypatch):
    monkeypatch.setattr("seedline.sources.warehouse.TIER_SIZE", 2)


@pytest.mark.parametrize(
    "table", TABLE_LAYOUTS, ids=lambda table: str(len(table.partition_by))
)
def test_failed_empty_and_replayed_batches_add_no_rows(
    warehouse, teams, small_tiers, table
):
    rows = [(1, "a"), (1, "a"), (2, "bb"), (None, None)]
    warehouse.append(table, teams(), batch_no=0)
    assert warehouse.read(table).isEmpty()
    failing_df = teams(*rows).selectExpr(
        "season", "IF(season = 2, raise_error('stop'), team) AS team"
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.append(table, failing_df, batch_no=1)
    for batch_no in (1, 1, 2, 2):
        warehouse.append(table, teams(*rows), batch_no)
    assert_rows(warehouse.read(table), "season team", rows * 2)
    warehouse.compact("teams")
    warehouse.append(table, teams(*rows), batch_no=2)
    assert len(warehouse.version("teams").folders) == 1
    assert_rows(warehouse.read(table), "season team", rows * 2)


def test_random_writes_match_reference_list_and_preserve_existing_files(
    warehouse, teams, small_tiers, tmp_path
):
    rng, expected, states, files = random.Random(3), [], [], set()
    for step in range(12):
        rows = [(season, f"step {step}") for season in rng.sample([None, 0, 1, 2], 2)]
        season = rng.randrange(3)
        if step % 4 < 3:
            warehouse.append(TEAMS, teams(*rows))
            expected = expected + rows
        else:
            warehouse.patch(TEAMS, {f"season={season}"}, teams((season, "patched")))
            expected = [row for row in expected if row[0] != season] + [
                (season, "patched")
            ]
        states.append(expected)
        assert files < (files := list_parquet_files(tmp_path))
    subset_df = warehouse.read_folders(TEAMS, ["season=0", "season=2", "season=9"])
    assert_rows(subset_df, "season team", [row for row in expected if row[0] in (0, 2)])
    for commit_no, rows in enumerate(states, 1):
        assert_rows(warehouse.snapshot(commit_no).read(TEAMS), "season team", rows)
    for from_idx, to_idx in (rng.sample(range(12), 2) for _ in range(12)):
        from_snapshot = warehouse.snapshot(from_idx + 1)
        to_snapshot = warehouse.snapshot(to_idx + 1)
        changes_df = to_snapshot.changes_since(from_snapshot, "teams")
        deltas = Counter(states[to_idx])
        deltas.subtract(states[from_idx])
        assert_rows(
            changes_df,
            "season team change",
            [(*row, n) for row, n in deltas.items() if n],
        )


def test_concurrent_appends_do_not_lose_or_duplicate_rows(
    spark, warehouse, teams, small_tiers
):
    def append_row(row: tuple) -> None:
        Warehouse(spark, warehouse.root).append(TEAMS, teams(row))

    rows = [(i % 3, f"team {i}") for i in range(12)]
    run_concurrently(spark, *(partial(append_row, row) for row in rows))
    assert_rows(warehouse.read(TEAMS), "season team", rows)


def test_compaction_does_not_restore_concurrently_overwritten_rows(
    warehouse, teams, small_tiers
):
    for name in ("first", "old"):
        warehouse.append(TEAMS, teams((1, name)))
    with warehouse.transaction("append and merge") as txn:
        txn.append(TEAMS, teams((2, "late")))
        warehouse.put_partition(TEAMS, teams((1, "new")), season=1)
    assert_rows(warehouse.read(TEAMS), "season team", [(1, "new"), (2, "late")])


def test_many_updates_need_three_file_scans_and_appear_in_change_feed(
    spark, warehouse, teams
):
    warehouse.replace(TEAMS, teams((0, "kept")))
    for season in (1, 2, 3):
        warehouse.put_partition(TEAMS, teams((season, "put")), season=season)
        warehouse.append(TEAMS, teams((season, "added")))
    plan = warehouse.read(TEAMS)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 3
    changes_df = history.table_changes(
        spark, warehouse.root, table="teams", since_commit=6
    )
    assert_rows(changes_df, "season team change", [(3, "added", 1)])
    assert len(changes_df.inputFiles()) == 1
    assert_rows(
        history.version_folders(spark, warehouse.root), "state", [("current",)] * 7
    )


def test_append_rejects_bucketed_table(warehouse, teams):
    with pytest.raises(ValueError, match="only be replaced"):
        warehouse.append(replace(TEAMS, bucket_by=("team",), n_buckets=2), teams())
