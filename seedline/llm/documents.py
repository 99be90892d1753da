"""Helpers to key, sample, join and filter documents without shuffling all of their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from seedline.functions.draws import uniform
from seedline.llm.key_filter import KeyFilter
from seedline.operators.joins import lookup

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def doc_key() -> Column:
    """Build the ``doc`` join key, which identifies a document even with a null or duplicate id.

    Rows share a key only if they have the same id and text.
    """
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def nulls_last_key(id_col: Column) -> Column:
    """Build a sort key that orders by id with nulls last."""
    return struct(id_col.isNull().alias("unnamed"), id_col.alias("id"))


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Add the ``doc`` key and nest the input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(doc_key(), struct("*").alias("row"))


def left_join_sparse(
    keyed_docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Left-join annotations that cover a minority of the documents, with one row per ``doc``.

    Returns two DataFrames: the joined candidates, and the rows guaranteed to have no match. The
    latter bypass the join, so their text is not shuffled.
    """
    key = xxhash64("doc")
    flagged = KeyFilter(annotations, key).flag(keyed_docs, key, "_concerned")
    candidates = flagged.filter("_concerned").drop("_concerned")
    return lookup(candidates, annotations, ["doc"]), flagged.filter(
        "NOT _concerned"
    ).drop("_concerned")


def exclude_docs(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on the ``doc`` key."""
    exclusions = (
        excluded_keys.select("doc").distinct().withColumn("unwanted", lit(True))
    )
    joined, unmatched = left_join_sparse(wrap_with_doc_key(docs), exclusions)
    return (
        joined.filter("unwanted IS NULL")
        .select("row.*")
        .union(unmatched.select("row.*"))
    )


def bounded_sample(
    df: DataFrame, max_rows: int, salt: str, *key_cols: Column | str
) -> DataFrame:
    """Return a deterministic, uniform sample of at most ``max_rows`` rows.

    The table is pre-filtered so that only slightly more rows than needed reach the sort.
    """
    random_value = uniform(salt, 0, *key_cols)
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)
