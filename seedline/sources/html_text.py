"""Extract the text nodes needed by the rating imports from malformed HTML.

Spark's ``xpath`` only reads well-formed XML, so this step runs in a Python UDF on batches of
pages. All downstream processing uses native Spark expressions.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from html import unescape
from html.entities import html5
from itertools import accumulate, compress
from operator import getitem

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Text nodes directly inside a <td>.
CELL = "cell"
# Text nodes directly inside an <a> whose parent is a <td>.
LINK = "link"
# Text nodes at any depth in a <pre> that is its parent's second <pre>, within the container.
BLOCK = "block"
# Text nodes directly inside a <font>, within the container.
FONT = "font"
SELECTORS = (CELL, LINK, BLOCK, FONT)

# CSS class of the <div> that contains the list on a power ratings page.
CONTAINER_CLASS = "power-page"

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_SCRIPT = "|".join(
    rf"{name}(?=[\s/>]){_ATTRIBUTES}>.*?(?:</{name}\s*>|\Z)"
    for name in ("script", "style")
)
_MARKUP = re.compile(
    rf"(<(?:/[a-z][^>]*+>?|{_SCRIPT}|[a-z]{_ATTRIBUTES}>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_ENTITY = re.compile(r"&(?:#[0-9]{1,12};|#[xX][0-9a-fA-F]{1,12};|(\w+;))")
_CHILDLESS_TAGS = frozenset(
    "area base br col embed hr img input link meta param script source style track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
# As Python objects, text nodes and cached transitions use many times the memory of the raw HTML.
_CHARS_PER_BATCH = 1 << 18
_TEXTS_ARROW_TYPE = pa.list_(pa.list_(pa.string()))


def page_texts(
    html: Column, selectors: Column, container_class: str = CONTAINER_CLASS
) -> Column:
    """Return the matching text nodes, in document order, for each entry in ``selectors``."""

    @arrow_udf("array<array<string>>")
    def extract(pages: pa.Array, wanted: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_selections(pages, wanted, container_class)))

    return extract(html, selectors)


def _selections(
    pages: pa.Array, wanted: pa.Array, container_class: str
) -> Iterator[pa.Array]:
    """Yield text nodes a few pages at a time to bound memory regardless of Spark's batch size."""
    batch = []
    n_chars = 0
    top = _Place(container_class)
    for page, selectors in zip(pages, wanted):
        html = page.as_py() or ""
        batch.append(_select_text_nodes(html, selectors.as_py(), top))
        n_chars += len(html)
        if n_chars >= _CHARS_PER_BATCH:
            yield pa.array(batch, _TEXTS_ARROW_TYPE)
            top.forget()
            batch, n_chars = [], 0
    top.forget()
    yield pa.array(batch, _TEXTS_ARROW_TYPE)


def _select_text_nodes(
    html: str, selectors: Sequence[str], top: "_Place"
) -> list[list[str]]:
    """Return each selector's text nodes: non-empty strings between tags, comments or scripts."""
    tokens = _MARKUP.split(html)
    raw_texts = tokens[::2]
    states = list(compress(accumulate(tokens[1::2], getitem, initial=top), raw_texts))
    texts = [
        _ENTITY.sub(_decode_entity, raw) if ";" in raw else raw
        for raw in raw_texts
        if raw
    ]
    return [
        [text for text, state in zip(texts, states) if selector in state.selectors]
        for selector in selectors
    ]


class _Place(dict):
    """Parser state for a stack of open elements, mapping each markup token to the next state.

    Transitions are memoized because a page repeats the same few for every team.
    """

    __slots__ = (
        "container_class",
        "name",
        "parent",
        "in_container",
        "selectors",
        "n_pres",
    )

    def __init__(
        self, container_class, name="", parent=None, in_container=False, selectors=()
    ):
        self.container_class = container_class
        self.name = name
        self.parent = parent
        self.in_container = in_container
        self.selectors = selectors
        self.n_pres = 0

    def __missing__(self, markup: str) -> "_Place":
        tag, next_state = _TAG.match(markup), self
        if tag and tag[1]:
            next_state = self._end(tag[2].lower())
        elif tag:
            name = tag[2].lower()
            for unclosed_tag in _IMPLIED_END_TAGS.get(name, ()):
                next_state = next_state._end(unclosed_tag)
            if name not in _CHILDLESS_TAGS:
                next_state = next_state._start(name, markup[tag.end() :])
        self[markup] = next_state
        return next_state

    def forget(self) -> None:
        """Clear all reachable cached transitions. Their reference cycles are slow to collect."""
        stack = [self]
        while stack:
            state = stack.pop()
            stack.extend(state.values())
            state.clear()

    def _end(self, name: str) -> "_Place":
        """Close the nearest open element with this name, without crossing a table boundary."""
        state = self
        while state.name not in (name, "table", ""):
            state = state.parent
        return state.parent if state.name == name else self

    def _start(self, name: str, rest_of_tag: str) -> "_Place":
        attributes = _ATTRIBUTE.findall(rest_of_tag)
        if rest_of_tag.endswith("/>") and not (
            attributes and attributes[-1][-1].endswith("/")
        ):
            return self
        classes = [
            "".join(value) for key, *value in attributes if key.lower() == "class"
        ]
        in_container = self.in_container or (
            name == "div" and classes[:1] == [self.container_class]
        )
        matches = {
            CELL: name == "td",
            LINK: name == "a" and self.name == "td",
            BLOCK: BLOCK in self.selectors
            or (name == "pre" and in_container and self.n_pres == 1),
            FONT: name == "font" and in_container,
        }
        parent = self
        if name == "pre":
            parent = _Place(
                self.container_class,
                self.name,
                self.parent,
                in_container,
                self.selectors,
            )
            parent.n_pres = self.n_pres + 1
        selectors = tuple(compress(matches, matches.values()))
        return _Place(self.container_class, name, parent, in_container, selectors)


def _decode_entity(entity: re.Match) -> str:
    """Decode an entity ending in a semicolon. A bare ``&nbsp`` is kept: it marks power records."""
    return html5.get(entity[1], entity[0]) if entity[1] else unescape(entity[0])


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
