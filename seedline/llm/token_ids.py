"""Encode batches of texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

import re
from collections.abc import Callable
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seedline.llm.words import split_words

# Each cached word takes about 180 bytes.
WORD_CACHE_SIZE = 600_000

# Latin-1 letters, which no Unicode version or normalization form splits or combines.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_PROBE_TEXT = " It's  Ünï-cödé,\n\tStraße. A1 (23)!? two words é 日本 end "


class Encoder:
    """Produces the same ids as the tokenizer without special tokens, followed by ``end_id``.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes a word the same way
    in any context. In that case each distinct word is encoded once, which is several times faster.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, remembered_words: int = WORD_CACHE_SIZE
    ):
        self._remembered_words = remembered_words
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        fits_uint16 = max(self._tokenizer.get_vocab_size() - 1, end_id) < 2**16
        self.id_type = np.dtype("<u2" if fits_uint16 else "<u4")
        self._end = self._packed([end_id])
        self._known: dict[str, bytes] = {}
        self._spelling = char_map = self._letter_spellings()
        self._caseless = ascii_uppercase.translate(
            char_map
        ) == ascii_lowercase.translate(char_map)
        probe = pa.array([_PROBE_TEXT])
        self._by_word = bool(char_map) and self._by_words(probe) == self._by_texts(
            probe
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each non-null text, packed as ``id_type`` bytes."""
        ids = self._by_words(texts) if self._by_word else self._by_texts(texts)
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _letter_spellings(self) -> dict[int, str]:
        """Map each Latin-1 letter to its normalized, pre-tokenized form.

        The map is empty if the tokenizer lacks an end-of-word suffix, normalizer or pre-tokenizer.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return {}
        if normalizer is None or pre_tokenizer is None:
            return {}
        return {
            ord(letter): pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(letter)
            )[0][0]
            for letter in _LETTERS
        }

    def _by_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._encode_texts(texts.to_pylist()), pa.binary())

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, None)
        stems, suffixes = _split_stems_and_suffixes(words.distinct)
        ids = pc.binary_join_element_wise(
            self._recall(
                pc.ascii_lower(stems) if self._caseless else stems, self._encode_stems
            ),
            self._recall(suffixes, self._encode_texts),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(words.codes)), b""
        )

    def _recall(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Look up each word's token ids in the cache, encoding any misses.

        Common words tend to appear early, so a full cache stops growing rather than evicting.
        """
        dict_array = words.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, distinct)), pa.binary())
        is_miss = ids.is_null()
        uncached_words = distinct[is_miss.to_numpy(zero_copy_only=False)].tolist()
        encoded = encode(uncached_words)
        if len(self._known) < self._remembered_words:
            self._known.update(zip(uncached_words, encoded))
        return pc.replace_with_mask(ids, is_miss, pa.array(encoded, pa.binary())).take(
            dict_array.indices
        )

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        """Apply BPE merges directly, as Latin-1 stems can skip the normalizer and pre-tokenizer."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids = []
        offsets = [0]
        bytes_per_id = self.id_type.itemsize
        for stem in stems:
            for token in tokenize(stem.translate(char_map)):
                ids.append(token.id)
            offsets.append(len(ids) * bytes_per_id)
        packed = self._packed(ids)
        return [packed[start:end] for start, end in pairwise(offsets)]

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        return [
            self._packed(encode(text, add_special_tokens=False).ids) for text in texts
        ]

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.id_type).tobytes()


def _split_stems_and_suffixes(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into a stem of Latin-1 letters and a suffix of trailing punctuation.

    A word that does not match this pattern gets an empty stem and is returned whole as the suffix.
    """
    stems = pc.ascii_rtrim(words, punctuation)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    stem_size, suffix_size, word_size = map(pc.binary_length, (stems, suffixes, words))
    is_splittable = pc.equal(pc.add(stem_size, suffix_size), word_size)
    return pc.if_else(is_splittable, stems, ""), pc.if_else(
        is_splittable, suffixes, words
    )
