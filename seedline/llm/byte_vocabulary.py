"""A byte-level BPE vocabulary and encoder for short text segments."""

import json
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Bytes that map to their own code points in a byte-level vocabulary. The rest map to consecutive
# code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Regex that the byte-level pre-tokenizer uses to split text into words.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Greek, Cyrillic, punctuation, kana, common Han and Hangul: stable across Unicode versions.
_STABLE_UNICODE_RANGES = (
    r"\u0000-\u04ff\u2000-\u205e\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3"
)
# Rank-based merging can take quadratic time in the word length.
_MAX_CHARS_BY_RANKS = 1 << 14


class ByteVocabulary:
    """A parsed ``tokenizers`` file with no normalizer, prefix space, dropout or affixes.

    ``spellings`` maps each token ID to its bytes. Encoders are built lazily, inside a task.
    """

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "the tokenizer file does not describe plain byte-level BPE"
            )
        remapped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE)
        byte_map = dict(enumerate(remapped_bytes, 0x100))
        vocab = config["model"]["vocab"]
        self._definition = config_json
        self.added = {token["id"]: token["content"] for token in config["added_tokens"]}
        bpe_ids = {token: id_ for token, id_ in vocab.items() if id_ not in self.added}
        by_id = {
            id_: token.translate(byte_map).encode("latin-1")
            for token, id_ in bpe_ids.items()
        }
        by_id |= {id_: content.encode() for id_, content in self.added.items()}
        self.spellings = [by_id.get(id_, b"") for id_ in range(max(by_id) + 1)]
        self.id_type = np.dtype("<u2" if len(self.spellings) <= 1 << 16 else "<i4")
        use_regex = config["pre_tokenizer"].get("use_regex", True)
        self._ids_are_ranks = use_regex and _ids_are_ranks(
            config_json, config["model"], bpe_ids
        )
        special_patterns = map(re.escape, self.added.values())
        self._unusual = re.compile(
            "|".join([f"[^{_STABLE_UNICODE_RANGES}]", *special_patterns])
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as ``tokenizers`` does, using the faster ``tiktoken`` where equivalent."""
        is_ordinary = len(text) <= _MAX_CHARS_BY_RANKS and not self._unusual.search(
            text
        )
        if self._ids_are_ranks and is_ordinary:
            return np.array(self._by_ranks.encode_ordinary(text), np.int32)
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.int32
        )

    @cached_property
    def _by_ranks(self) -> tiktoken.Encoding:
        ranks = {
            token: id_
            for id_, token in enumerate(self.spellings)
            if id_ not in self.added
        }
        return tiktoken.Encoding(
            "leaves",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _ids_are_ranks(config_json: str, model: dict, vocab: dict[str, int]) -> bool:
    """Return whether merging by lowest token ID is equivalent to following the merge list.

    This holds if every byte is a token, IDs increase along the merge list, and every token
    encodes to itself.
    """
    merge_ids = [
        vocab.get("".join(merge).replace(" ", ""), -1) for merge in model["merges"]
    ]
    tokenize = Tokenizer.from_str(config_json).model.tokenize
    in_order = merge_ids == sorted(set(merge_ids)) and len(vocab) == 256 + len(
        merge_ids
    )
    return in_order and all(len(tokenize(token)) == 1 for token in vocab)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            token[flag] for token in config["added_tokens"] for flag in token_flags
        )
    )
