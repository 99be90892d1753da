"""Tests for sequence packing: lossless token ID round trips and per-window source mixture."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seedline.llm import jobs
from seedline.llm.mixture import Mixture
from seedline.llm.packing import PackingLayout, pack_sequences
from seedline.llm.token_ids import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, stored

SMALL_LAYOUT = PackingLayout(window=48, lane_windows=5)


def get_vocabulary_path(name: str = jobs.PACKING_TOKENIZER) -> str:
    return str(Path(os.environ[jobs.TOKENIZER_FOLDER_VARIABLE], name))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("remembered_words", [0, 1000])
@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, remembered_words):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encoder = Encoder(
        Path(get_vocabulary_path(name)).read_text(encoding="utf-8"), 2, remembered_words
    )
    fragments = st.sampled_from([*"aZßÉÿΣİ'st.,!1 \n\x0b\x1c\x85 ́😀", "<|endoftext|>"])

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=2), max_size=15).map("".join),
            min_size=1,
        )
    )
    def check_encoding(texts):
        actual = [
            np.frombuffer(ids, "<u2").tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts
        ]

    check_encoding()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 400), st.integers(1, 1000)), min_size=1, max_size=8
    )
)
def test_deficits_carry_over_between_lanes(queues):
    mixture = Mixture(*zip(*queues))
    served = np.zeros(len(queues), int)
    for start in range(0, mixture.total, 60):
        assert served.tolist() == mixture.served(start)
        for allocations in mixture.rounds(start, start + 60, 20):
            assert min(allocations) >= 0 and sum(allocations) == min(
                20, mixture.total - served.sum()
            )
            served += allocations
            assert np.abs(served - mixture.credited(served.sum())).max() < 4
    assert served.tolist() == mixture.sizes


def test_job_packs_each_token_once_and_preserves_mixture_per_window(
    spark, data_dir, ids_of
):
    rows = stored(data_dir, "documents", "doc_id", "text", "source")
    docs = {doc_id: (ids_of(text), source) for doc_id, text, source in rows}
    pieces = (
        jobs.mixture_packing(spark, data_dir).orderBy("sequence_id", "offset").collect()
    )
    packed_counts = Counter()
    window_counts = defaultdict(Counter)
    source_totals = Counter()
    for piece in pieces:
        ids, source = docs[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.offset == window_counts[piece.sequence_id].total()
        assert piece.ids_crc32 == crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
        window_counts[piece.sequence_id][source] += piece.length
        source_totals[source] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, (ids, _) in docs.items()}
    for sequence_id in range(len(window_counts) - 1):
        assert window_counts[sequence_id].total() == 4096
        for source, total in source_totals.items():
            assert (
                abs(
                    window_counts[sequence_id][source]
                    - 4096 * total / source_totals.total()
                )
                < 4
            )


def test_mixture_weights_hold_until_a_source_is_exhausted(spark, ids_of):
    rows = [
        (n, generate_text(n, 30), ["code", "web", "web", None, "rest"][n % 5])
        for n in range(50)
    ]
    docs = documents(spark, rows, ", source string")
    packed = pack_sequences(
        docs, get_vocabulary_path(), {"code": 0.6, "web": 0.3}, SMALL_LAYOUT
    ).orderBy("sequence_id")
    unpacked_ids = defaultdict(list)
    served = Counter()
    code_tokens = sum(len(ids_of(text)) for _, text, source in rows if source == "code")
    for _, ids, pieces in packed.collect():
        window = np.frombuffer(ids, "<u4").tolist()
        for piece in pieces:
            unpacked_ids[piece.doc_id] += window[
                piece.offset : piece.offset + piece.length
            ]
            served[piece.queue] += piece.length
        if served["code"] < code_tokens:
            for queue, weight in {"code": 0.6, "web": 0.3, None: 0.1}.items():
                assert abs(served[queue] - weight * served.total()) < 2
    assert unpacked_ids == {doc_id: ids_of(text) for doc_id, text, _ in rows}


def test_preserves_proportions_across_hundreds_of_sources(spark, ids_of):
    rows = [(n, "word " * 59, f"large {n}") for n in range(400)]
    rows += [(n, "word", f"tiny {n % 500}") for n in range(400, 2400)]
    layout = PackingLayout(window=1000, lane_windows=1)
    packed = pack_sequences(
        documents(spark, rows, ", source string"), get_vocabulary_path(), layout=layout
    )
    sources = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    served = Counter()
    for _, text, source in rows:
        sizes[source] += len(ids_of(text))
    for window in packed.orderBy("sequence_id").collect():
        for piece in window.pieces:
            served[sources[piece.doc_id]] += piece.length
        # Compare with what a simple weighted round-robin over all sources would have allocated.
        progress = served.total() / sizes.total()
        assert (
            max(abs(served[source] - progress * size) for source, size in sizes.items())
            < 4
        )
    assert served == sizes


def test_edge_case_rows(spark, ids_of):
    docs = documents(spark, [(*row, None) for row in EDGE_CASE_ROWS], ", source string")
    pieces = jobs.build_packed_pieces(docs).collect()
    sizes = Counter((doc_id, len(ids_of(text))) for doc_id, text in EDGE_CASE_ROWS)
    assert Counter((p.doc_id, p.doc_tokens) for p in pieces if p.start == 0) == sizes
    assert sum(p.length for p in pieces) == sum(size for _, size in sizes.elements())


@pytest.mark.parametrize(
    "n_docs, ids", [(0, []), (2, [[2, 2]]), (3, [[2, 2, 2] + [0] * 45])]
)
def test_last_window_is_padded_unless_length_is_power_of_two(spark, n_docs, ids):
    docs = documents(spark, [(n, "", "web") for n in range(n_docs)], ", source string")
    windows = pack_sequences(docs, get_vocabulary_path(), layout=SMALL_LAYOUT).collect()
    assert [np.frombuffer(window.ids, "<u4").tolist() for window in windows] == ids
