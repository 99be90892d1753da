"""Byte-level BPE encoding and decoding for texts of any length, using tree concatenation.

A long text is recursively split in half, ignoring word boundaries, until the leaves are short. The
leaves are encoded in parallel tasks and then merged bottom-up. At each merge, a growing window
around the boundary is re-encoded until it matches both sides; see :mod:`seedline.llm.seams`. The
token IDs equal the ``tokenizers`` library's output for the full text, even without whitespace.

A short text is a single leaf and needs no shuffle. A long text is shuffled once as text and once
as token IDs, and no task holds more of it than its IDs and one window. That window only spans an
entire half when the text repeats one character or syllable throughout.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    format_string,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from seedline.llm.byte_vocabulary import ByteVocabulary
from seedline.llm.documents import doc_id, doc_key, text_or_empty
from seedline.llm.seams import Splicer
from seedline.llm.shipping import broadcast_model
from seedline.llm.words import chunks, list_array

LEAF_CHARS = 8192


class BytePairCodec:
    """Encodes and decodes columns using a tokenizer file that is read on the driver.

    The file must define plain byte-level BPE: no normalizer, prefix space, dropout or affixes.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        vocabulary = ByteVocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))
        self._vocabulary = broadcast_model(spark, vocabulary)

    def encode(self, docs: DataFrame, leaf_chars: int = LEAF_CHARS) -> DataFrame:
        """Tokenize each row, returning its ``doc_id``, token ``ids`` and leaf count ``n_leaves``.

        Null or empty text yields no tokens. Special tokens are not added, but any that appear
        literally in the text are encoded to their IDs. Duplicate rows and rows with a null ID are
        preserved. Other columns are ignored, and empty input gives an empty result.
        """
        if leaf_chars < 1:
            raise ValueError("a leaf needs at least one character")
        texts_df = docs.select(doc_id(), text_or_empty())
        is_leaf = length("text") <= leaf_chars
        short_df = self._encode_leaves(texts_df.filter(is_leaf)).withColumn(
            "n_leaves", lit(1)
        )
        # The shuffle that counts duplicate rows also distributes each text's leaves across tasks.
        leaves_df = (
            texts_df.filter(~is_leaf)
            .select(
                doc_key(), _split_into_leaves(col("text"), leaf_chars).alias("leaves")
            )
            .select("doc", posexplode("leaves").alias("leaf_no", "text"))
            .groupBy("doc", "leaf_no", "text")
            .agg(count("*").cast("int").alias("copies"))
        )
        trees_df = (
            self._encode_leaves(leaves_df, packed=True)
            .groupBy("doc", "copies")
            .agg(
                sort_array(collect_list(struct("leaf_no", "ids")))["ids"].alias("parts")
            )
        )
        repeated_id = explode(array_repeat("doc.doc_id", col("copies")))
        return short_df.union(
            self._concatenate(trees_df).select(repeated_id, "ids", "n_leaves")
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token IDs to text, including special tokens.

        A null array decodes to an empty string. Null and unknown IDs are skipped, and invalid
        UTF-8 is replaced with U+FFFD.
        """
        vocab_bc = self._vocabulary

        @arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_bytes = pa.array([*vocab_bc.value.spellings, b""])
            n_vocab = len(token_bytes) - 1
            for batch in batches:
                flat = batch.flatten().fill_null(-1).to_numpy()
                tokens = token_bytes.take(
                    np.where((flat < 0) | (flat > n_vocab), n_vocab, flat)
                )
                end_offsets = batch.value_lengths().fill_null(0).to_numpy().cumsum()
                texts = pc.binary_join(
                    pa.ListArray.from_arrays([0, *end_offsets], tokens), b""
                )
                yield pa.array(
                    [text.decode(errors="replace") for text in texts.to_pylist()]
                )

        return decode_batches(ids)

    def _encode_leaves(self, df: DataFrame, packed: bool = False) -> DataFrame:
        """Replace ``text`` with ``ids``, optionally packed as binary to reduce shuffle size."""
        vocab_bc = self._vocabulary

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                ids = list(map(vocab_bc.value.encode, batch["text"].to_pylist()))
                packed_ids = (
                    leaf.astype(vocab_bc.value.id_type).tobytes() for leaf in ids
                )
                column = (
                    pa.array(packed_ids, pa.binary()) if packed else list_array(ids)
                )
                yield batch.drop_columns("text").append_column("ids", column)

        data_type = "binary" if packed else "array<int>"
        return df.mapInArrow(
            encode_batches, _schema_with_ids(df.drop("text"), data_type)
        )

    def _concatenate(self, df: DataFrame) -> DataFrame:
        """Replace the per-leaf token IDs in ``parts`` with ``n_leaves`` and the merged ``ids``."""
        vocab_bc = self._vocabulary

        def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            splicer = Splicer(vocab_bc.value)
            id_type = vocab_bc.value.id_type
            for batch in batches:
                ids = [
                    splicer.concatenate(
                        [np.frombuffer(leaf, id_type) for leaf in parts]
                    )
                    for parts in batch["parts"].to_pylist()
                ]
                yield batch.drop_columns("parts").append_column("ids", list_array(ids))

        df = df.withColumn("n_leaves", size("parts"))
        return df.mapInArrow(
            merge_leaves, _schema_with_ids(df.drop("parts"), "array<int>")
        )


def _split_into_leaves(text: Column, leaf_chars: int) -> Column:
    """Split text in one pass into leaves sized by repeated halving to at most ``leaf_chars``."""
    n_leaves = F.pow(2, ceil(log2(length(text) / leaf_chars)))
    leaf_pattern = format_string("(?s).{1,%d}+", ceil(length(text) / n_leaves))
    return regexp_extract_all(text, leaf_pattern, 0)


def _schema_with_ids(df: DataFrame, data_type: str) -> StructType:
    return df.withColumn("ids", lit(None).cast(data_type)).schema
