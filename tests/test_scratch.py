"""Tests that a run deletes only the scratch data it created that is no longer referenced."""

import inspect

import pytest

from seedline import cli
from seedline.parallel import run_concurrently
from seedline.plans import history
from seedline.sources.lineage import folders_read
from seedline.sources.scratch import ScratchRun, materialize, owns_scratch, save_step
from tests.building import make_report, write_inputs
from tests.comparing import list_scratch_folders


@pytest.fixture
def left(spark):
    """Return a function that lists the remaining scratch folders created during the test."""
    initial_folders = list_scratch_folders(spark)
    return lambda: list_scratch_folders(spark) - initial_folders


@pytest.mark.parametrize("keep", [save_step, materialize])
def test_retains_only_result_dependencies_until_outer_run_exits(spark, left, keep):
    @owns_scratch
    def job():
        first_df, second_df = run_concurrently(
            spark, lambda: keep(spark.range(3)), lambda: keep(spark.range(2))
        )
        filtered_df = keep(first_df.filter("id > 0"))
        assert len(left()) == 3
        return filtered_df.filter(
            filtered_df.id > second_df.selectExpr("max(id)").scalar()
        )

    with ScratchRun():
        result_df = job()
        assert left() == folders_read(result_df) and len(left()) == 2
        assert result_df.collect() == [(2,)]
    assert not left()


def test_failed_run_cleans_up_scratch_but_preserves_inputs(spark, left):
    input_df = save_step(spark.range(3))
    with pytest.raises(InterruptedError), ScratchRun():
        materialize(save_step(input_df))
        raise InterruptedError
    assert left() == folders_read(input_df) and input_df.count() == 3


def test_loop_retains_only_latest_checkpoint(spark, left):
    with ScratchRun() as scratch:
        df = spark.range(2)
        for _ in range(3):
            df = save_step(df.selectExpr("id + 1 AS id"))
            scratch.keep_only(df)
            assert len(left()) == 1
        assert sorted(df.collect()) == [(3,), (4,)]


def test_cli_command_cleans_up_scratch(spark, left, tmp_path):
    input_dir = write_inputs(
        tmp_path, game_sides=[make_report("A", "B", 1, round_name="Qualifying")]
    )
    cli.main(["rpi_from_results", "--data-dir", input_dir])
    assert not left()


def test_all_non_history_jobs_own_their_scratch():
    jobs = cli.find_jobs()
    undecorated_jobs = {
        name for name, job in jobs.items() if inspect.unwrap(job) is job
    }
    assert undecorated_jobs == cli.find_jobs(history).keys()
