"""Tests for main-text extraction: HTML parsing, BiLSTM gradients and held-out pages."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from seedline.llm import jobs
from seedline.llm.block_lstm import BiLstm
from seedline.llm.main_text import extract_main_text, train_block_labeller
from seedline.llm.page_blocks import extract_leaf_blocks
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, stored
from tests.llm.layouts import LAYOUTS, MISLEADING_LAYOUTS, make_page_and_article

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_expected_article(page: str) -> str:
    """Return the expected article text of a stored page. These all share one simple layout."""
    parts = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
    blocks = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
    )
    return "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return train_block_labeller(
        jobs.read_table(spark, data_dir, "pages").filter("page_id % 2 = 0")
    )


def test_blocks_match_rendered_text():
    page = (
        "<title>no</title><p class=ad>a<b>b<br>c<p>d<script>'</p>'</script>e &amp;amp; &#233;"
        "<!-- no --><ul><li>f\n g<li hidden>no<li>h</ul>i<![x]>"
    )
    blocks = extract_leaf_blocks(page)
    assert [block.text for block in blocks] == ["ab c", "de &amp; é", "f g", "h", "i"]
    assert [block.in_clutter for block in blocks] == [True, False, False, False, False]


@pytest.mark.parametrize(
    "opening, in_clutter",
    [
        ("<div class=cookieNotice>", True),
        ("<DIV CLASS='SITE-FOOTER'>", True),
        ("<div class=notice>", True),
        ("<div class='page has-sidebar noAds'>", False),
        ("<div class='tag-news sidebar'>", True),
        ("<form><article>", False),
        ("<article><form>", True),
        ("<form><aside><article>", True),
    ],
)
def test_detects_boilerplate_from_tags_and_classes(opening, in_clutter):
    assert [block.in_clutter for block in extract_leaf_blocks(opening + "a")] == [
        in_clutter
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a <li> </b> <td> <svg> <![ &# ; > < x <!-- </".split()
        )
    )
)
def test_parses_malformed_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_leaf_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "opening", ["<a ", '<a b="', "<!--", "<script>", "<div>", "</"]
)
def test_parses_unclosed_markup_in_one_pass(opening):
    assert [block.text for block in extract_leaf_blocks("a" + opening * 100_000)] == [
        "a"
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(5, rng, width=3)
    network.weights = {
        name: rng.normal(0, 0.7, w.shape) for name, w in network.weights.items()
    }
    sequences = [rng.normal(size=(length, 5)) for length in (4, 1, 6)]
    labels = [rng.random(len(sequence)) < 0.5 for sequence in sequences]

    def compute_loss(name: str, delta: np.ndarray) -> float:
        network.weights[name] += delta
        logits = np.concatenate(network.logits(sequences))
        network.weights[name] -= delta
        return np.logaddexp(0, np.where(np.concatenate(labels), -logits, logits)).mean()

    for name, gradient in network.gradients(sequences, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)


def test_job_extracts_every_article(spark, data_dir):
    articles = [
        (n, extract_expected_article(page))
        for n, page in stored(data_dir, "pages", "page_id", "html")
    ]
    expected = [(page_id, text, len(text)) for page_id, text in articles]
    assert_rows(jobs.page_main_texts(spark, data_dir), "page_id text n_chars", expected)


def test_extracts_held_out_articles_without_semantic_markup(spark, data_dir, labeller):
    pages = {
        n: page for n, page in stored(data_dir, "pages", "page_id", "html") if n % 2
    }
    semantic_tag_pattern = r'(?<=[</])(nav|article|footer|div class="ad")(?=>)'
    rows = [
        (n, None, re.sub(semantic_tag_pattern, "div", page))
        for n, page in pages.items()
    ]
    actual = extract_main_text(make_df(spark, PAGES_SCHEMA, rows), labeller).collect()
    assert (
        np.mean(
            [row.text == extract_expected_article(pages[row.page_id]) for row in actual]
        )
        > 0.9
    )


def test_labeller_learns_multiple_layouts_with_and_without_semantic_markup(spark):
    def make_pages_df(seeds: range):
        rows = [
            (n, layout, make_page_and_article(layout, n)[0])
            for layout in LAYOUTS
            for n in seeds
        ]
        return make_df(spark, PAGES_SCHEMA, rows)

    result_df = extract_main_text(
        make_pages_df(range(100, 140)), train_block_labeller(make_pages_df(range(50)))
    )
    exact_matches = Counter(
        layout
        for seed, layout, text in result_df.collect()
        if text.split("\n") == make_page_and_article(layout, seed)[1]
    )
    assert all(exact_matches[layout] >= 38 for layout in LAYOUTS), exact_matches


def test_labeller_learns_misleading_layouts_from_few_examples(spark, data_dir):
    def make_pages_df(seeds: range):
        rows = [
            (n, layout, make_page_and_article(layout, n)[0])
            for layout in MISLEADING_LAYOUTS
            for n in seeds
        ]
        return make_df(spark, PAGES_SCHEMA, rows)

    train_df = jobs.read_table(spark, data_dir, "pages").union(make_pages_df(range(10)))
    actual = extract_main_text(
        make_pages_df(range(100, 140)), train_block_labeller(train_df)
    ).collect()
    exact_matches = Counter(
        layout
        for seed, layout, text in actual
        if text.split("\n") == make_page_and_article(layout, seed)[1]
    )
    assert all(
        exact_matches[layout] >= 38 for layout in MISLEADING_LAYOUTS
    ), exact_matches


def test_batched_logits_match_reference_forward_pass():
    rng = np.random.default_rng(1)
    network = BiLstm(5, rng, width=3)
    sequences = [rng.normal(size=(n, 5)) for n in (4, 1, 6)]
    weights = network.weights

    def run_lstm(inputs: np.ndarray, direction: int) -> list[np.ndarray]:
        hidden_states, cell = [np.zeros(3)], np.zeros(3)
        for x in inputs:
            gates = (
                x @ weights["input"][direction]
                + hidden_states[-1] @ weights["recurrent"][direction]
            )
            *gates, candidate = np.split(gates + weights["bias"][direction, 0], 4)
            input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(gates)))
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden_states.append(output_gate * np.tanh(cell))
        return hidden_states[1:]

    for sequence, logits in zip(sequences, network.logits(sequences)):
        inputs = np.tanh(sequence @ weights["embed"])
        features = np.hstack(
            [inputs, run_lstm(inputs, 0), run_lstm(inputs[::-1], 1)[::-1]]
        )
        assert logits == pytest.approx(features @ weights["vote"], abs=1e-5)


def test_unseen_layouts_and_edge_case_rows(spark, labeller):
    lines = [generate_text(seed, 5 + seed % 40) for seed in range(3000)]
    body = "".join(f"<p>{line}" for line in lines[:4])
    noisy_page = (
        f"<body class=has-sidebar><header>{lines[10]}</header>"
        f"<div id=cookie-notice>{lines[11]}</div>"
        f"<main>{body}<div class=advert>{lines[12]}</div><ul><li>{lines[4]}</ul>"
        f"<form>{lines[13]}</form><section class=comments><p>{lines[34]}<p>{lines[35]}</section>"
        f"</main><aside><p>{lines[36]}</aside>"
    )
    long_page = f"<nav><a>x</a></nav><article><p>{'<p>'.join(lines)}</article><footer>y</footer>"
    cases = [
        (1, noisy_page, lines[:5]),
        (1, noisy_page, lines[:5]),
        (2, body, lines[:4]),
        (3, long_page, lines),
    ]
    cases += [(4, None, []), (None, "", []), (5, "<nav><a>x</a></nav>", [])]
    cases.append((6, lines[9], lines[9:10]))
    pages = make_df(spark, PAGES_SCHEMA, [(n, None, page) for n, page, _ in cases])
    result_df = extract_main_text(pages.withColumn("text", lit("clash")), labeller)
    assert_rows(
        result_df,
        "page_id url text",
        [(n, None, "\n".join(text)) for n, _, text in cases],
    )


def test_empty_input(spark):
    pages = make_df(spark, PAGES_SCHEMA, [])
    untrained_labeller = train_block_labeller(pages)
    assert extract_main_text(pages, untrained_labeller).collect() == []
    result_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, [(1, None, "<nav>a</nav><p>b")]),
        untrained_labeller,
    )
    assert_rows(result_df, "text", [("a\nb",)])
