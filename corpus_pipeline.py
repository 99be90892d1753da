"""From raw documents to packed training windows, in five stages.

    python corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output documents, and the input table
directory. Its output is written to shared storage, and the previous stage's output is then deleted.

Every stage processes texts of any length without truncation, returns an empty result for empty
input, and leaves the session configuration unchanged. All but the last pass extra columns through,
regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from seedline.llm.batching import in_small_batches, save_large_step
from seedline.llm.decontamination import drop_contaminated
from seedline.llm.exact_dedup import drop_exact_duplicates
from seedline.llm.jaccard_join import drop_near_duplicates
from seedline.llm.jobs import (
    train_corpus_language_model,
    build_packed_pieces,
    read_table,
)
from seedline.llm.language_id import drop_rejected
from seedline.session import build_session
from seedline.sources.inputs import repartition_scan
from seedline.sources.scratch import ScratchRun, owns_scratch

# The same executors run all five stages and retain the buffers allocated by each, so limit the
# cache size to trade a little speed for lower memory usage.
WORD_CACHE_SIZE = 100_000


@owns_scratch
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language identification model trained on the corpus.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    classified but excluded from training. If no row has both a language label and a letter,
    classification is not possible and all rows are kept. Duplicate rows are kept or dropped
    together, and a document is rejected if more than two languages tie.
    """
    docs = in_small_batches(docs)
    return drop_rejected(repartition_scan(docs), train_corpus_language_model(docs))


@owns_scratch
def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest ID.

    Null, empty and blank texts are duplicates of one another, as are repeated rows. Null IDs sort
    last.
    """
    return drop_exact_duplicates(in_small_batches(docs))


@owns_scratch
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts
    without words, including nulls, never match and are always kept. Other duplicate rows are
    reduced to one. Null IDs sort last.
    """
    return drop_near_duplicates(in_small_batches(docs))


@owns_scratch
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    docs = in_small_batches(docs)
    return drop_contaminated(docs, read_table(docs.sparkSession, sf_dir, "benchmark"))


@owns_scratch
def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training windows that each match the corpus's source mix.

    A null or empty text yields only the end-of-text token, a long text spans multiple windows, and
    duplicate rows are packed once per occurrence. Rows without a source form a separate source.
    """
    return build_packed_pieces(in_small_batches(docs), remembered_words=WORD_CACHE_SIZE)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return each window's segments and token IDs."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchRun() as scratch:
        for stage in filter_stages:
            docs = save_large_step(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
        return scratch.hand_over(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents and benchmark")
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args()
    with ScratchRun():
        run(build_session(), options.tables).write.parquet(options.output)
