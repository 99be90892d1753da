"""Heuristic block labels derived from page markup and structure, used to train a classifier.

No single cue is reliable. A sidebar class may wrap the whole page, a "related" section may be part
of the main content, and a teaser may be an ``article``. Cues are therefore weighed against the
headline, the amount of prose and the link density.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import groupby

from seedline.llm.page_blocks import Block

# A container's prose score decays by this factor for each container between it and the headline.
_DECAY_FACTOR = 0.25
# Score multipliers for prose grouped with the headline and for prose under an article cue.
_HEADLINE_WEIGHT, _ARTICLE_WEIGHT = 4, 16
# At or above this link density, a block counts as a link rather than as prose with links.
_LINK_DENSITY_THRESHOLD = 0.8


def drop_contradicted_cues(blocks: list[Block]) -> list[Block]:
    """Return the blocks after clearing any cues that the rest of the page contradicts."""
    wrapper_id = _find_content_wrapper(blocks)
    # An element with an ambiguous cue is boilerplate unless it contains only plain prose.
    boilerplate_ids = {
        element_id
        for element_id, group in _group_blocks(blocks, "doubted").items()
        if element_id
        and any(_is_link(block) or block.box > element_id for block in group)
    }
    blocks = [
        (
            block._replace(
                clutter=block.doubted if block.doubted in boilerplate_ids else 0
            )
            if block.clutter in (0, wrapper_id)
            else block
        )
        for block in blocks
    ]
    other_article_ids = _find_other_articles(blocks)
    return [
        (
            block._replace(in_article=False)
            if block.article in other_article_ids and not _is_headline(block)
            else block
        )
        for block in blocks
    ]


def label_main_content(blocks: list[Block]) -> list[bool]:
    """Flag the main content blocks of a page whose contradicted cues have been dropped.

    Select the blocks marked as article content, excluding runs of consecutive links. If there are
    none, fall back to the headline and the container with the most prose near it.
    """
    runs = (list(run) for _, run in groupby(map(_is_link, blocks)))
    in_menu = [is_link and len(run) > 1 for run in runs for is_link in run]
    labels = [
        b.in_article and not (b.in_clutter or menu) for b, menu in zip(blocks, in_menu)
    ]
    if any(labels):
        return labels
    prose_indices = [
        i
        for i, block in enumerate(blocks)
        if block.link_share < 0.5 and not block.in_clutter
    ]
    headline_indices = [i for i in prose_indices if blocks[i].tag == "h1"][:1]
    box_sizes = Counter()
    for i in prose_indices:
        if i > max(headline_indices, default=-1):
            box_sizes[blocks[i].box] += len(blocks[i].text)
    decay = _DECAY_FACTOR if headline_indices else 1
    scores = {
        box: size * decay**rank for rank, (box, size) in enumerate(box_sizes.items())
    }
    best_box = max(scores, key=scores.get, default=None)
    main_indices = {
        *headline_indices,
        *(i for i in prose_indices if blocks[i].box == best_box),
    }
    return [i in main_indices for i in range(len(blocks))]


def _find_content_wrapper(blocks: list[Block]) -> int:
    """Return the ID of the element that has a boilerplate cue but wraps the main content, or 0."""

    def detect_signals(group: list[Block]) -> tuple[bool, bool]:
        return any(map(_is_headline, group)), any(
            b.in_article and not _is_link(b) for b in group
        )

    def score(element_id: int) -> int:
        has_headline, has_article_cue = detect_signals(groups[element_id])
        if element_id and has_headline + has_article_cue <= n_outside_signals:
            return -1
        return (
            _prose_length(groups[element_id])
            * _HEADLINE_WEIGHT**has_headline
            * _ARTICLE_WEIGHT**has_article_cue
        )

    groups = _group_blocks(blocks, "clutter")
    n_outside_signals = sum(detect_signals(groups[0]))
    return max(groups, key=score)


def _find_other_articles(blocks: list[Block]) -> set[int]:
    """Return the IDs of ``article`` elements that contain link blocks, except the main article.

    Also include 0 for article content outside any such element, unless that is the main article.
    """

    def score(article_id: int) -> int:
        group = articles[article_id]
        return _prose_length(group) * _ARTICLE_WEIGHT ** (
            any(map(_is_headline, group)) + (article_id in prose_only_ids)
        )

    articles = _group_blocks(
        (b for b in blocks if b.in_article and not b.in_clutter), "article"
    )
    prose_only_ids = {
        article_id
        for article_id in articles
        if article_id and not any(map(_is_link, articles[article_id]))
    }
    return articles.keys() - prose_only_ids - {max(articles, key=score, default=0)}


def _group_blocks(blocks: Iterable[Block], field: str) -> dict[int, list[Block]]:
    groups = defaultdict(list)
    for block in blocks:
        groups[getattr(block, field)].append(block)
    return groups


def _prose_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks if not _is_link(block))


def _is_link(block: Block) -> bool:
    return block.link_share >= _LINK_DENSITY_THRESHOLD and block.tag != "h1"


def _is_headline(block: Block) -> bool:
    return block.tag == "h1" and block.link_share < _LINK_DENSITY_THRESHOLD
