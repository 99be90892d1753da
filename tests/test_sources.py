"""Tests for tables, files, databases and shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, spark_partition_id

from seedline.parallel import run_concurrently
from seedline.plans.intake import file_intake
from seedline.sources.files import infer_numeric, read_csv
from seedline.sources.scratch import cached
from seedline.sources.tables import Table, columns
from seedline.sources.warehouse import Warehouse
from tests.building import make_df
from tests.comparing import assert_rows

TEAMS_SCHEMA = "season bigint, team string"
TEAMS = Table("teams", columns(TEAMS_SCHEMA), partition_by=("season",))


def make_fake_cluster_session(**conf):
    """Return a stub SparkSession that reports a cluster master."""
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cached_coalesces_partitions_and_unpersists_on_exit(spark):
    with cached(spark.range(100).groupBy((col("id") % 50).alias("key")).count()) as df:
        assert df.select(spark_partition_id()).distinct().count() == 1
    assert not df.storageLevel.useMemory
    assert (
        spark.conf.get("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        == "false"
    )


def test_warehouse_write_modes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read_or_empty(TEAMS).isEmpty()
    warehouse.append(
        TEAMS, make_df(spark, TEAMS_SCHEMA, [(1, "a"), (2, "b"), (3, "c")])
    )
    warehouse.append(TEAMS, make_df(spark, TEAMS_SCHEMA, [(1, "d")]))
    warehouse.patch(TEAMS, {"season=2"}, make_df(spark, TEAMS_SCHEMA, [(2, "e")]))
    warehouse.put_partition(TEAMS, make_df(spark, TEAMS_SCHEMA, []), season=3)
    assert_rows(warehouse.read(TEAMS), "season team", [(1, "a"), (1, "d"), (2, "e")])

    warehouse.replace(
        TEAMS, make_df(spark, TEAMS_SCHEMA, [(4, "f")]), catalog_name="named_teams"
    )
    assert_rows(spark.sql("SELECT * FROM named_teams"), "season team", [(4, "f")])
    assert warehouse.replace(TEAMS, make_df(spark, TEAMS_SCHEMA, [])).isEmpty()


def test_infers_numeric_csv_column_only_if_all_values_are_numeric(spark, tmp_path):
    lines = [
        "Team,Team Seed,Avg. Luck,Note,Blank",
        '"Birch, ""B""",1,-.012,7,',
        "Alder,,3,1d,",
    ]
    (tmp_path / "teams.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    teams_df = infer_numeric(read_csv(spark, str(tmp_path / "teams.csv")))
    assert teams_df.columns == ["Team", "Team_Seed", "Avg._Luck", "Note", "Blank"]
    assert [dtype for _, dtype in teams_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "string",
    ]
    expected = [('Birch, "B"', 1, -0.012, "7", None), ("Alder", None, 3.0, "1d", None)]
    assert teams_df.collect() == expected


def test_intake_handles_missing_files_and_never_overwrites_inputs(spark, tmp_path):
    files_dir = tmp_path / "files"
    tables_dir = str(tmp_path / "tables")
    (files_dir / "uploads" / "3").mkdir(parents=True)
    for name in ("2018_games.csv", "notes.csv"):
        (files_dir / "uploads" / "3" / name).write_text("Team\nAlder")
    expected = [
        ("csv_uploads", 1),
        ("game_sides", 0),
        ("name_aliases", 0),
        ("rating_pages", 0),
    ]
    assert_rows(
        file_intake(spark, str(files_dir), tables_dir), "table_name n_rows", expected
    )
    with pytest.raises(AnalysisException, match="already exists"):
        file_intake(spark, str(files_dir), tables_dir)


def test_concurrent_steps_inherit_job_group_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.jobGroup.id")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [1, "nightly"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
