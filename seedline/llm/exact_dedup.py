"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are duplicates if they are identical after removing all ASCII whitespace. Documents are first
grouped by normalized length. A prefix hash is computed only for those that share a length, and a
full hash only for those that share both. Grouping uses narrow rows and map-side partial
aggregation, so duplicate groups can be arbitrarily large.

Each group keeps the text with the most code points, breaking ties by smallest id (nulls last).
Null, empty and blank texts are duplicates of each other. Of identical rows, exactly one is kept.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from seedline.llm.documents import doc_id, nulls_last_key, text_or_empty
from seedline.llm.key_filter import KeyFilter
from seedline.operators.joins import lookup
from seedline.operators.keyed import deduplicate_by_key
from seedline.sources.scratch import save_step

WHITE_SPACE = " \t\n\v\f\r"
PREFIX_CHARS = 128


def content() -> Column:
    """Return the normalized text used for comparison, with whitespace removed."""
    return _remove_whitespace(text_or_empty())


def find_exact_duplicates(
    docs: DataFrame, *extra_cols: Column, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extra_cols`` for each row."""
    hashed = _with_digests(docs, struct(doc_id(), *extra_cols), prefix_chars)
    hashed = save_step(hashed.withColumn("row_no", monotonically_increasing_id()))
    sort_key = struct("precedence", "row_no", "row.doc_id")
    candidates = hashed.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        count("*").alias("group_size"), F.min(sort_key).alias("keeper")
    )
    unique_docs = hashed.filter("digest IS NULL").withColumns(
        {"group_size": lit(1).cast("long"), "keeper": sort_key}
    )
    return (
        lookup(candidates, groups, ["digest"])
        .unionByName(unique_docs)
        .select(
            "row.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("keeper.row_no") == col("row_no")).alias("kept"),
            *(
                col("row")[name].alias(name)
                for name in docs.select(*extra_cols).columns
            ),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Drop exact duplicates, preserving all columns. Only candidate duplicates are shuffled."""
    hashed = _with_digests(docs, struct("*"), prefix_chars)
    deduplicated = deduplicate_by_key(
        hashed.filter("suspect"), ["digest"], "precedence"
    )
    return (
        hashed.filter("NOT suspect").select("row.*").union(deduplicated.select("row.*"))
    )


def _with_digests(docs: DataFrame, row: Column, prefix_chars: int) -> DataFrame:
    """Return ``row`` with its content ``digest``, which is null for texts known to be unique."""
    precedence = struct(
        (-length(text_or_empty())).alias("shortness"), nulls_last_key(doc_id())
    )
    # Identifies a row across scans without hashing its text. Rows with null or duplicate ids can
    # share a key; if any of them is a candidate, all of them advance to the next stage.
    row_key = xxhash64(doc_id(), octet_length(text_or_empty())).alias("handle")
    keyed_docs = docs.select(
        row.alias("row"), precedence.alias("precedence"), row_key, text_or_empty()
    )

    lengths = save_step(
        keyed_docs.select("handle", octet_length(content()).alias("length"))
    )
    same_length = save_step(_filter_duplicate_keys(lengths, "length").distinct())
    prefix = regexp_extract("text", rf"\A(?:\s*+\S){{0,{prefix_chars}}}+", 0)
    prefixes = _flag_candidates(keyed_docs, same_length).filter("suspect")
    prefixes = prefixes.select(
        "handle", xxhash64(_remove_whitespace(prefix)).alias("prefix")
    )
    fingerprints = save_step(prefixes.join(same_length.hint("merge"), "handle"))
    same_prefix = _filter_duplicate_keys(fingerprints, "length", "prefix")

    digest = when(col("suspect"), unhex(sha2(content(), 256)))
    return _flag_candidates(keyed_docs, same_prefix).select(
        "row", "precedence", "suspect", digest.alias("digest")
    )


def _flag_candidates(df: DataFrame, candidates: DataFrame) -> DataFrame:
    return KeyFilter(candidates, col("handle")).flag(df, col("handle"), "suspect")


def _remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    return lookup(df, df.groupBy(*keys).count().filter("count > 1"), keys, "left_semi")
