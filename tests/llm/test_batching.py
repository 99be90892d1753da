"""Test that small-batch settings are scoped to the DataFrame and respect session overrides."""

from seedline.llm.batching import SMALL_BATCHES, in_small_batches
from seedline.sources.lineage import folders_read
from seedline.sources.scratch import save_step


def test_settings_apply_only_to_result_session(spark):
    session, (overridden_key, unset_key) = spark.newSession(), SMALL_BATCHES
    session.conf.set(overridden_key, "5m")
    input_df = save_step(session.range(3))
    result_df = in_small_batches(input_df)
    assert list(map(result_df.sparkSession.conf.get, SMALL_BATCHES)) == [
        "5m",
        SMALL_BATCHES[unset_key],
    ]
    assert [session.conf.get(key, None) for key in SMALL_BATCHES] == ["5m", None]
    assert result_df.count() == 3 and folders_read(result_df) == folders_read(input_df)
    assert in_small_batches(result_df) is result_df
