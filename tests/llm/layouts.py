"""Synthetic web pages in several site layouts, with their expected article text."""

import random

from tests.llm.corpora import generate_text

LAYOUTS = {
    "semantic": (
        "<header>{motto}<nav><ul>{menu}</ul></nav></header><div role=dialog>{notice}</div>"
        "<main><article><header><h1>{title}</h1></header>{body}</article>"
        "<section id=comments>{comments}</section></main><aside><p>{teaser}</aside>"
        "<footer><ul>{menu}</ul>{legal}</footer>"
    ),
    "camel_case": (
        "<div class=siteHeader>{motto}<ul class=mainNav>{menu}</ul></div>"
        "<div class='page has-sidebar'><div class='blogPost tag-social'><h1>{title}</h1>{body}"
        "<div class=adSlot>{advert}</div><p style='display: none'>{notice}</div>"
        "<div class=commentList>{comments}</div></div><div class=siteFooter>{legal}</div>"
    ),
    "one_form": (
        "<form method=post><ul class=menu>{menu}</ul><div>{notice}</div>"
        "<article><h1>{title}</h1>{body}</article><div id=comments>{comments}</div>"
        "<div>{legal}</div></form>"
    ),
    "nameless": (
        "<div class={a}>{motto}<ul>{menu}</ul></div><div class={b}><p>{notice}</div>"
        "<div class={c}><h1>{title}</h1>{body}</div><div class={d}>{comments}</div>"
        "<div class={e}><p>{teaser}</div><div>{legal}</div>"
    ),
    "title_apart": (
        "<div><ul>{menu}</ul></div><div>{advert}</div><div><h1>{title}</h1><div>{body}</div></div>"
        "<div>{comments}</div><div><ul>{menu}</ul><p>{legal}</div>"
    ),
    "table": (
        "<table><tr><td colspan=3>{motto}<tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}"
        "<td><p>{teaser}<p>{advert}<tr><td colspan=3>{legal}</table>"
    ),
}
# Layouts whose tags or class names mislabel content as boilerplate, or vice versa.
_PAGE_TEMPLATE = "<header><nav><ul>{menu}</ul></nav></header>%s<footer>{legal}</footer>"
MISLEADING_LAYOUTS = {
    name: _PAGE_TEMPLATE % content
    for name, content in {
        "wrapper": "<div class=content-sidebar-wrap><article><h1>{title}</h1>{body}</article>"
        "<aside><p>{teaser}</aside></div>",
        "open_comments": "<article class='post comments-open'><h1>{title}</h1>{body}</article>"
        "<div id=comments>{comments}</div>",
        "body_in_form": "<form><div class=article-body><h1>{title}</h1>{body}</div>"
        "<div class=sidebar>{teaser}</div></form>",
        "related_work": "<article><h1>{title}</h1>{opening}<section id=related-work>{closing}"
        "</section></article>",
        "discussion": "<main><h1>{title}</h1>{body}<section id=discussion>{comments}</section>"
        "</main>",
        "inner_menu": "<div id=main><ul>{menu}</ul><h1>{title}</h1>{body}</div>",
        "teasers": "<article><h1>{title}</h1>{body}</article><article><a href=/>{motto}</a>"
        "</article><article><h3><a href=/>{notice}</a></h3><p>{teaser}</article>",
    }.items()
}


def make_page_and_article(layout: str, seed: int) -> tuple[str, list[str]]:
    """Return an HTML page with a menu of up to 60 links, and its article's text blocks."""
    rng = random.Random(f"{layout} {seed}")

    def make_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    article = [make_text(3, 9), *(make_text(10, 80) for _ in range(rng.randint(1, 12)))]
    comments = (
        f"<div><b>{make_text(1, 2)}</b><p>{make_text(5, 60)}</div>"
        for _ in range(seed % 5)
    )
    paragraphs = [f"<p>{block}</p>" for block in article[1:]]
    page = (LAYOUTS | MISLEADING_LAYOUTS)[layout].format(
        title=article[0],
        body="".join(paragraphs),
        opening="".join(paragraphs[:-2]),
        closing="".join(paragraphs[-2:]),
        menu="".join(
            f"<li><a href=/>{make_text(1, 2)}</a>" for _ in range(rng.randint(3, 60))
        ),
        comments="".join(comments),
        **{
            part: make_text(4, 30)
            for part in ("motto", "notice", "teaser", "advert", "legal")
        },
        **{name: f"x{rng.getrandbits(24):x}" for name in "abcde"},
    )
    return page, article
