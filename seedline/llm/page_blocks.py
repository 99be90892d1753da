"""Parse a web page into a sequence of visible leaf text blocks, each with its tag path."""

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple
from zlib import crc32

PATH_BITS = 256

# HTML tag categories: void, inline, never rendered as text, and implicitly closed by a sibling.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_NON_CONTENT_TAGS = set("button canvas iframe noscript select svg template".split())
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Block-level tags that hold prose. Any other block-level tag is a layout container (a "box").
_PROSE_TAGS = set("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
# Tag names and class, id and role keywords that indicate article content or boilerplate.
_ARTICLE_CUES = set("article articlebody entry main post story".split())
_BOILERPLATE_CUES = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer form header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Keywords used both for link or comment lists and for sections of an article.
_AMBIGUOUS_CUES = set(
    "discussion feedback reactions recommended related responses thread".split()
)
# Classes such as "has-sidebar" and "tag-social" describe what an element has, not what it is.
_MODIFIER = re.compile(r"(?<![\w-])(?:category|has|no|tag|with|without)(?=[-_A-Z])\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# An unterminated construct consumes the rest of the page, as in a browser. The standard
# library's parser instead retries at every "<", which takes quadratic time on such pages.
_TOKEN = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(script|style|textarea|title)[\s/>].*?(?:</\1\s*+>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?
    | (.[^<]*+)
    """,
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# A numeric character reference with too many digits for Python to parse.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A text block with its markup cues and its ancestors' names hashed into the ``path`` bitmap.

    ``tag`` is the block's own tag. Four fields hold the ID of the nearest ancestor of a given type,
    or 0 if there is none: ``clutter`` (boilerplate cue), ``box`` (layout container), ``doubted``
    (ambiguous cue) and ``article`` (article element).
    """

    text: str
    path: int
    in_article: bool
    clutter: int
    link_share: float
    tag: str
    box: int
    doubted: int
    article: int

    @property
    def in_clutter(self) -> bool:
        return self.clutter > 0


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    for _, closing_slash, tag, attributes, text in _TOKEN.findall(
        _OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html)
    ):
        if text:
            parser.add_text(unescape(text))
        elif closing_slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    """An open element and its inherited state. ``block_depth`` indexes the nearest open block."""

    tag: str = ""
    block_depth: int = 0
    box: int = 0
    path: int = 0
    in_article: bool = False
    cues: frozenset[str] = frozenset()
    clutter: int = 0
    doubted: int = 0
    article: int = 0
    in_link: bool = False
    unseen: bool = False


class _BlockParser:
    """Tracks the stack of open elements and buffers text until a block ends."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open, self._n_open = [_Element()], Counter()
        self._numbers = count(1)
        self._texts: list[tuple[str, _Element]] = []

    def start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS
        if is_block:
            self.end_block()
            while (enclosing := self._open[self._open[-1].block_depth]).tag == "p" or (
                tag in _CLOSED_BY.get(enclosing.tag, ())
            ):
                self._close(enclosing.tag)
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open.append(self._element(tag, attributes, is_block))
            self._n_open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close(tag)

    def add_text(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._texts.append((data, self._open[-1]))

    def end_block(self) -> None:
        chunks, self._texts = self._texts, []
        if text := " ".join("".join(data for data, _ in chunks).split()):
            sizes, elements = zip(
                *((len(data), elem) for data, elem in chunks if data.strip())
            )
            link_chars = sum(
                size for size, elem in zip(sizes, elements) if elem.in_link
            )
            in_article = any(elem.in_article for elem in elements)
            boilerplate_id = min(elem.clutter for elem in elements)
            first = elements[0]
            tag = self._open[elements[0].block_depth].tag
            ancestor_ids = first.box, first.doubted, first.article
            self.blocks.append(
                Block(
                    text,
                    first.path,
                    in_article,
                    boilerplate_id,
                    link_chars / sum(sizes),
                    tag,
                    *ancestor_ids,
                )
            )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].block_depth == len(self._open) - 1:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def _element(self, tag: str, attributes: str, is_block: bool) -> _Element:
        parent = self._open[-1]
        names, hidden = (
            _parse_element_attributes(tag, attributes) if attributes else ({tag}, False)
        )
        path = parent.path
        cues = parent.cues
        boilerplate_id = parent.clutter
        element_id = next(self._numbers)
        for name in names:
            path |= 1 << crc32(name.encode()) % PATH_BITS
        # Some sites wrap the whole page in a single form.
        if tag == "main" or (tag == "article" and cues == {"form"}):
            cues, boilerplate_id = frozenset(), 0
        # A header inside an article holds its title, so it is not boilerplate.
        if (
            own_cues := (names - {"header"} if parent.article else names)
            & _BOILERPLATE_CUES
        ):
            cues, boilerplate_id = cues | own_cues, element_id
        return _Element(
            tag,
            len(self._open) if is_block else parent.block_depth,
            element_id if is_block and tag not in _PROSE_TAGS else parent.box,
            path,
            parent.in_article or not names.isdisjoint(_ARTICLE_CUES),
            cues,
            boilerplate_id,
            parent.doubted if names.isdisjoint(_AMBIGUOUS_CUES) else element_id,
            element_id if tag == "article" else parent.article,
            parent.in_link or tag == "a",
            parent.unseen or tag in _NON_CONTENT_TAGS or hidden,
        )


def _parse_element_attributes(tag: str, attributes: str) -> tuple[set[str], bool]:
    """Return an element's tag and attribute keywords, and whether its attributes hide it."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = {tag}
    # The classes of these elements describe the page, not a part of it.
    if tag not in ("html", "body", "main"):
        for key in values.keys() & {"class", "id", "role", "itemprop"}:
            names.update(
                map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", values[key])))
            )
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
