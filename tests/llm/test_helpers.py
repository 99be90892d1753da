"""Tests for the helpers shared by the corpus operators."""

import pickle
import subprocess
import sys

import numpy as np
from pyspark.sql.functions import col, xxhash64

from seedline.llm.block_lstm import BiLstm
from seedline.llm.documents import bounded_sample
from seedline.llm.key_filter import KeyFilter
from seedline.llm.shipping import PickleByValue


def test_pickled_model_runs_when_package_is_not_importable():
    model = PickleByValue(BiLstm(2, np.random.default_rng(0)))
    script = (
        "import pickle, sys, numpy; sys.modules['seedline'] = None;"
        "pickle.load(sys.stdin.buffer).logits([numpy.ones((3, 2))])"
    )
    subprocess.run(
        [sys.executable, "-c", script], input=pickle.dumps(model), check=True
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).withColumn("key", xxhash64("id"))
    key = col("key")
    key_filter = KeyFilter(df.filter("id < 100000"), key)
    flagged = key_filter.flag(df, key, "passes").orderBy("id").toArrow()
    passes = flagged["passes"].to_numpy()
    assert passes[:100_000].all() and passes[100_000:].mean() < 0.003
    assert (key_filter.for_arrays()(flagged["key"].to_numpy()) == passes).all()


def test_bounded_sample_caps_size_and_samples_whole_table(spark):
    sample = [
        row.id
        for row in bounded_sample(spark.range(100_000), 300, "test", "id").collect()
    ]
    assert len(sample) == 300 and 40_000 < np.median(sample) < 60_000
    assert bounded_sample(spark.range(7), 300, "test", "id").count() == 7
