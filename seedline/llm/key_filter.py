"""A fixed-size bitmap filter that prunes most non-matching rows before a join shuffles them."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    zeroifnull,
)

# Regardless of key count, the bitmap is at most 2 ** 16 pages x 16 words x 64 bits = 8 MiB.
_N_PAGES, _PAGE_WORDS = 1 << 16, 16


class KeyFilter:
    """Single-hash Bloom filter for 64-bit hashes. Allows false positives but no false negatives.

    Its bounded size makes it safe to broadcast. With billions of keys it saturates and passes every
    row, so the downstream step must not rely on it for correctness.
    """

    def __init__(self, keys_df: DataFrame, key: Column):
        word_aggs = ", ".join(
            f"bit_or(IF(word = {n}, bit, 0))" for n in range(_PAGE_WORDS)
        )
        self._pages = (
            keys_df.select(*_place(key))
            .toDF("_page", "word", "bit")
            .groupBy("_page")
            .agg(expr(f"array({word_aggs}) AS _words"))
        )

    def flag(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean column that is false when the row's key is definitely not in the filter."""
        page, word, mask = _place(key)
        joined = df.join(broadcast(self._pages), page == col("_page"), "left")
        is_bit_set = zeroifnull(col("_words")[word]).bitwiseAND(mask) != 0
        return joined.withColumn(output_col, is_bit_set).drop("_page", "_words")

    def for_arrays(self) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast the bitmap and return a vectorized membership test for arrays of hashes."""
        page_ids, words = (
            column.combine_chunks() for column in self._pages.toArrow().columns
        )
        bitmap = np.zeros((_N_PAGES, _PAGE_WORDS), np.int64)
        bitmap[page_ids.to_numpy()] = (
            words.flatten().to_numpy().reshape(-1, _PAGE_WORDS)
        )
        broadcast_bitmap = self._pages.sparkSession.sparkContext.broadcast(
            bitmap.ravel()
        )

        def might_contain(keys: np.ndarray) -> np.ndarray:
            bits = broadcast_bitmap.value[(keys >> 6) & (_N_PAGES * _PAGE_WORDS - 1)]
            return (bits >> (keys & 63)) & 1 == 1

        return might_contain


def _place(key: Column) -> tuple[Column, Column, Column]:
    """Map a key's low-order bits to a page index, a word index within the page, and a bit mask."""
    bit_idx = key.bitwiseAND(_N_PAGES * _PAGE_WORDS * 64 - 1).cast("int")
    word_idx = shiftright(bit_idx, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_idx % 64)
    return (
        shiftright(word_idx, _PAGE_WORDS.bit_length() - 1),
        word_idx % _PAGE_WORDS,
        mask,
    )
