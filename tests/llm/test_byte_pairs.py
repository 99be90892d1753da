"""Test BPE tree concatenation against reference encoding of the full text. Texts are synthetic."""

import os
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from seedline.llm import jobs
from seedline.llm.byte_pairs import BytePairCodec
from seedline.llm.byte_vocabulary import ByteVocabulary
from seedline.llm.seams import Splicer
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, stored

TOKENIZER_FOLDER = Path(os.environ[jobs.TOKENIZER_FOLDER_VARIABLE])
TOKENIZER_PATH = str(TOKENIZER_FOLDER / jobs.BYTE_LEVEL_TOKENIZER)
# Fragments sensitive to chunk boundaries because of pre-tokenization, special tokens or UTF-8.
EDGE_CASE_FRAGMENTS = ["<|endoftext|>", "<|", "'s", "'ll", "ab", *"' \n\xa00a=😀語"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))


def reference_encode(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 301])
        ),
        min_size=1,
    ),
    st.integers(1, 400),
)
def test_chunked_encoding_matches_full_text_encoding(
    vocabulary, library, runs, chunk_size
):
    text = "".join(fragment * count for fragment, count in runs)
    chunk_size = max(chunk_size, len(text) // 64)
    chunks = [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]
    merged_ids = Splicer(vocabulary).concatenate(list(map(vocabulary.encode, chunks)))
    assert merged_ids.tolist() == reference_encode(library, text)


def test_single_chunk_matches_reference_across_code_points(vocabulary, library):
    for start in range(0, 0xD800, 16):
        text = "".join(
            f"a{chr(code)}'s 1{chr(code)}  " for code in range(start, start + 16)
        )
        assert vocabulary.encode(text).tolist() == reference_encode(library, text)


def test_splice_window_grows_only_on_token_mismatch(vocabulary, library, monkeypatch):
    splicer = Splicer(vocabulary)
    encode = vocabulary.encode
    windows = []
    monkeypatch.setattr(
        vocabulary, "encode", lambda text: windows.append(text) or encode(text)
    )

    def get_window_sizes(text: str, split_at: int) -> list[int]:
        windows.clear()
        assert splicer.join(
            encode(text[:split_at]), encode(text[split_at:])
        ).tolist() == reference_encode(library, text)
        return list(map(len, windows))

    assert max(get_window_sizes(generate_text(1, 2000), 7003)) < 400
    misaligned_sizes = get_window_sizes("z" * 4000, 2001)
    assert len(misaligned_sizes) > 4 and 2000 < misaligned_sizes[-1] < 2300


@pytest.mark.parametrize("leaf_chars", [50, 8192])
def test_edge_case_rows_round_trip(spark, library, leaf_chars):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "x" * 45 + "<|endoftext|>" + " it's" * 9),
        (2, "😀a" * 9000),
    ]
    codec = BytePairCodec(spark, TOKENIZER_PATH)
    result_df = codec.encode(documents(spark, rows), leaf_chars).withColumns(
        {"text": codec.decode(col("ids")), "halved": col("n_leaves") > 1}
    )
    expected = [
        (i, reference_encode(library, t), t or "", len(t or "") > leaf_chars)
        for i, t in rows
    ]
    assert_rows(result_df, "doc_id ids text halved", expected)
    assert codec.encode(documents(spark, [])).isEmpty()


def test_decoding_invalid_ids_matches_reference(spark, library):
    invalid_ids = (
        reference_encode(library, "a😀")[:-1]
        + [50256, 99_999]
        + reference_encode(library, "語")[1:]
    )
    ids_df = spark.createDataFrame(
        [(invalid_ids,), (None,), ([None, -1, 64],)], "ids array<int>"
    )
    decoded_df = ids_df.select(
        BytePairCodec(spark, TOKENIZER_PATH).decode(col("ids")).alias("text")
    )
    expected = [library.decode(invalid_ids, skip_special_tokens=False), "", "a"]
    assert_rows(decoded_df, "text", zip(expected))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, str(TOKENIZER_FOLDER / jobs.PACKING_TOKENIZER))


def test_job_matches_reference_tokenizer(spark, data_dir, library):
    expected = []
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        ids = reference_encode(library, text)
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        )
    result_df = jobs.byte_pair_round_trip(spark, data_dir)
    assert_rows(result_df, "doc_id n_tokens ids_sha256 decoded_sha256", expected)
