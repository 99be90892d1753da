"""Vectorized tokenization and shingling for batches of texts. These helpers run on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

# Byte translation tables that lowercase A-Z and map word delimiters to whitespace.
WHITESPACE_SPLIT_TABLE = bytes(range(256)).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in WHITESPACE_SPLIT_TABLE
)
NON_LETTER_SPLIT_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in WHITESPACE_SPLIT_TABLE
)

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio, as a signed integer.
HASH_MULTIPLIER = np.int64(0x9E3779B97F4A7C15 - 2**64)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``CHUNK_BYTES`` to bound memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64).view(
        np.int64
    )


def split_words(texts: pa.Array, table: bytes | None) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace, after translating their bytes with ``table``."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(table))
    trimmed = pc.ascii_trim_whitespace(
        pa.StringArray.from_buffers(len(texts), offsets, translated)
    )
    # Replace empty texts with null so that they yield no words instead of one empty word.
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.values.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
    )


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` word hashes. Shorter non-empty input gives one shingle."""
    size = min(size, len(hashes))
    n_shingles = len(hashes) - size + 1
    result = hashes[:n_shingles].copy()
    for offset in range(1, size):
        result *= HASH_MULTIPLIER
        result += hashes[offset : offset + n_shingles]
    return result


def list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from one or more NumPy arrays of the same dtype."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
