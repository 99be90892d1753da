"""Group spelling variants (words at edit distance 1) under their more frequent forms.

Candidate pairs come from an inverted index of variable-length grams; see
:mod:`seedline.llm.variable_grams`. All grams in the vocabulary are counted, and the dictionary is
pruned to the frequent ones. Each word is decomposed using that dictionary, with a bound on how many
of its grams one edit can affect. Its posting lists are then merged: the two shortest that cannot
both be affected are probed, the longer ones are checked against each candidate's bitmap, and a
candidate missing from more lists than the bound allows is dropped. The remaining candidates are
verified. There are no false negatives.

Cost scales with the number of words times the length of the posting lists they probe. Long lists
are split into tiles to spread them across tasks.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    stack,
    struct,
    substr,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from seedline.functions.arrays import prevent_inlining
from seedline.llm import variable_grams
from seedline.llm.documents import doc_id, text_or_empty
from seedline.llm.shipping import broadcast_model
from seedline.llm.variable_grams import (
    BITMAP_WORDS,
    MIN_GRAM_SIZE,
    GramDictionary,
    Grams,
)
from seedline.operators.graph import follow_chains
from seedline.operators.joins import lookup, tiled_join
from seedline.sources.scratch import save_step

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2
# A gram is frequent if its count exceeds both this threshold and 1 / ``MAX_GRAMS`` of all
# occurrences. The dictionary therefore has fewer than ``MAX_GRAMS`` entries: at most 8 MiB.
RARE_GRAM_COUNT = 64
MAX_GRAMS = 1 << 19

# Spark's levenshtein is quadratic in word length, so longer words are compared directly.
_LONG_WORD_BYTES = 256
_BITMAP_COLUMNS = [f"bitmap_{i}" for i in range(BITMAP_WORDS)]
_ENTRY_COLUMNS = ["word", "n", "affected", *_BITMAP_COLUMNS]


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` per maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z is lowercased. Null and empty texts produce no rows, duplicate rows count separately,
    and other columns are ignored.
    """
    tokens = regexp_extract_all(
        text_or_empty(), lit(f"{LETTERS}{{{max(min_length, 1)},}}+"), 0
    )
    token = col("run")
    # F.lower is faster but also lowercases non-ASCII letters, so use it only for ASCII tokens.
    lowercased = when(length(token) == octet_length(token), lower(token)).otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )
    occurrences = docs.select(doc_id(), explode(tokens).alias("run"))
    return occurrences.select("doc_id", lowercased.alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance_ratio: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Return one row per ``word`` that meets the length and count thresholds, with its count ``n``.

    ``n_near`` is the number of words at edit distance 1. The most frequent of them, with ties going
    to the first in code point order, is the word's ``form`` if its count ``form_n`` is at least
    ``dominance_ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the chain
    of forms. Null words and other columns are ignored, and empty input produces no rows.
    """
    if dominance_ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variant, or forms could go in circles"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    words = save_step(
        counts.filter((length("word") >= min_length) & (col("n") >= min_count))
    )
    symmetric_pairs = stack(
        lit(2), *"word n other other_n other other_n word n".split()
    )
    form_n = -col("best.rarity")
    is_dominant = form_n >= dominance_ratio * col("n")
    word_forms = save_step(
        find_one_edit_pairs(words)
        .select(symmetric_pairs.alias("word", "n", "other", "other_n"))
        .groupBy("word", "n")
        .agg(
            count("*").alias("n_near"),
            F.min(struct((-col("other_n")).alias("rarity"), "other")).alias("best"),
        )
        .select(
            "word",
            "n_near",
            when(is_dominant, col("best.other")).alias("form"),
            when(is_dominant, form_n).alias("form_n"),
        )
    )
    edges = word_forms.select("word", "form").dropna().toDF("node", "target")
    roots = follow_chains(edges, []).withColumnRenamed("node", "word")
    return lookup(lookup(words, word_forms, ["word"]), roots, ["word"]).select(
        "word",
        "form",
        coalesce("target", "word").alias("root"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        "form_n",
    )


def find_one_edit_pairs(
    words: DataFrame, rare_count: int = RARE_GRAM_COUNT
) -> DataFrame:
    """Find all (``word``, ``other``) pairs at Levenshtein distance 1, measured in code points.

    Input words must be distinct, each with a count ``n``. Each pair appears once, with both counts.
    """
    # Nest the edit distance in F.when so it is only computed for pairs that pass the bitmap filter.
    is_long = octet_length("word") > _LONG_WORD_BYTES
    is_near = when(
        _passes_bitmap_filter(), is_long | (levenshtein("word", "other", 1) == 1)
    )
    pairs = (
        _generate_candidates(words, rare_count)
        .filter(is_near)
        .select("word", "n", "other", "other_n")
    )
    verified = prevent_inlining(when(is_long, _equal_after_one_edit()).otherwise(True))
    return (
        pairs.distinct()
        .withColumn("verified", verified)
        .filter("verified")
        .drop("verified")
    )


def build_gram_dictionary(
    words: DataFrame, rare_count: int = RARE_GRAM_COUNT
) -> GramDictionary:
    """Count the grams of all sizes in all words, and keep the frequent ones."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, padded_words in variable_grams.group_by_word_length(batches):
            width = padded_words.shape[1]
            hashes_by_size = variable_grams.gram_hashes(
                padded_words, variable_grams.gram_size_limit(width)
            )
            for size, hashes in enumerate(hashes_by_size, 1):
                if size >= MIN_GRAM_SIZE:
                    gram_counts = np.unique(
                        hashes[:, : width - size + 1], return_counts=True
                    )
                    yield pa.record_batch(list(gram_counts), ["gram", "n"])

    partial_counts = words.select("word").mapInArrow(count_grams, "gram long, n long")
    counts = save_step(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")))
    (total,) = counts.agg(zeroifnull(F.sum("n"))).first()
    frequent = counts.filter(col("n") > max(rare_count, total // MAX_GRAMS)).toArrow()
    return GramDictionary(
        *(column.to_numpy() for column in frequent.sort_by("gram").columns)
    )


def _generate_candidates(words: DataFrame, rare_count: int) -> DataFrame:
    """Join each word to the entries of the posting lists it probes."""
    words = words.select("word", col("n").cast("long")).filter("word IS NOT NULL")
    dictionary = broadcast_model(
        words.sparkSession, build_gram_dictionary(words, rare_count)
    )

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, padded_words in variable_grams.group_by_word_length(batches):
            # Probe for words of the same length and, for non-empty words, one code point shorter.
            for length_diff in range(min(2, padded_words.shape[1] - 1)):
                grams = Grams(padded_words, dictionary.value, length_diff)
                entry = [rows["word"], rows["n"], grams.affected(), *grams.bitmaps()]
                probe_keys = grams.lists_to_read()
                index_keys = (
                    pa.nulls(len(rows), probe_keys.type)
                    if length_diff
                    else grams.own_lists()
                )
                yield pa.record_batch(
                    [*entry, index_keys, probe_keys],
                    [*_ENTRY_COLUMNS, "own", "to_read"],
                )

    numeric_fields = ", ".join(f"{name} long" for name in _ENTRY_COLUMNS[1:])
    schema = f"word string, {numeric_fields}, own array<long>, to_read array<long>"
    index = save_step(words.mapInArrow(decompose, schema))
    probes = index.select(
        explode("to_read").alias("list"),
        isnull("own").alias("is_longer"),
        *_ENTRY_COLUMNS,
    )
    postings = index.select(explode("own"), *_ENTRY_COLUMNS)
    posting_cols = ["list", "other", *(f"other_{name}" for name in _ENTRY_COLUMNS[1:])]
    return tiled_join(probes, postings.toDF(*posting_cols).hint("merge"), ["list"])


def _passes_bitmap_filter() -> Column:
    """Check that neither word lacks more of the other's grams than one edit can affect."""

    def is_within_bound(prefix: str, other_prefix: str) -> Column:
        missing_counts = (
            expr(f"bit_count({prefix}{name} & ~{other_prefix}{name})")
            for name in _BITMAP_COLUMNS
        )
        return sum(missing_counts) <= col(f"{prefix}affected")

    is_canonical_order = col("is_longer") | (col("word") < col("other"))
    return (
        is_within_bound("", "other_")
        & is_within_bound("other_", "")
        & is_canonical_order
    )


def _equal_after_one_edit() -> Column:
    """Check that the words' suffixes are equal after one edit at the first mismatch."""
    chars_equal = zip_with(
        split("word", ""), split("other", ""), lambda a, b: a.eqNullSafe(b)
    )
    suffix_start = array_position(chars_equal, False).cast("int") + 1
    length_diff = length("word") - length("other")
    return length_diff.between(0, 1) & (
        substr("word", suffix_start) == substr("other", suffix_start - length_diff)
    )
