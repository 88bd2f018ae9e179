"""Labelled pages used as the default training set for the block classifier.

The pages are synthetic and cover common layouts: semantic tags, descriptive class names, opaque
class names, layout tables and unstructured markup. A pilcrow marks the start of each main text
block, and ``{n}`` is a placeholder for about n words. Each layout is rendered with articles of
varying structure and length, since the classifier depends on text length rather than wording.
"""

import random
import re
from itertools import product

from footfall.llm.html_blocks import PageParser

_MAIN_TEXT_MARKER = "¶"
_NUM_VARIANTS = 3

_HTML_FRAGMENTS = {
    "MENU": "<ul><li><a href=/>{1}</a><li><a href=/>{2}</a><li><a href=/>{1}</a></ul>",
    "LINKS": "<ul><li><a href=/>{7}</a><li><a href=/>{5}</a> {1}<li><a href=/>{9}</a></ul>",
    "ROW": "<a href=/>{1}</a> | <a href=/>{2}</a> | <a href=/>{1}</a> | <a href=/>{1}</a>",
}

_LONG_ARTICLES = (
    "<p>¶{70}<p>¶{45} <a href=/>{3}</a> {20}<p>¶{3}<p>¶{90}",
    "<p>¶{50}<h2>¶{3}</h2><p>¶{120}<ul><li>¶{6}<li>¶{9}</ul><p>¶{40} <a href=/>{6}</a>",
    "<div>¶{60}</div><div>¶{8}</div><blockquote>¶{36}</blockquote><div>¶{44}</div>",
)
_SHORT_ARTICLES = (
    "<p>¶{2}",
    "<p>¶{12}<p>¶{1}<p>¶{1}<p>¶{5}<p>¶{25}<p>¶{2}",
    "<p>¶{4}<p>¶{30}<p>¶{1} <a href=/>{6}</a><pre>¶{7}</pre><p><a href=/>¶{2}</a><p>¶{16}",
    "<p>¶{20}<table><tr><th>¶{1}<th>¶{2}<tr><td>¶{1}<td>¶{1}</table><p>¶{9}<br>¶{4}",
)
_NESTED_ARTICLES = (
    """<p>¶{15}<section><h2>¶{2}</h2><p>¶{70}<p>¶{30}</section>
    <section><h2><a href=/>¶{4}</a></h2><p>¶{3}<ol><li>¶{2}<li>¶{8} <a href=/>{1}</a></ol>
    </section><figure><figcaption>¶{9}</figcaption></figure><p><a href=/>¶{14}</a> {2}""",
    """<div><p>¶{25}<p>¶{1}</div><div><p>¶{3} <a href=/>{4}</a><p>¶{50}<p>¶{40}</div>
    <ul><li>¶{1}<li>¶{1}<li>¶{20} <a href=/>{5}</a></ul><div>¶{20} <a href=/>{6}</a></div>""",
)

_STRUCTURED_LAYOUTS = (
    """<header><h1><a href=/>{2}</a></h1><p>{8}</p><nav>MENU</nav></header>
    <main><article><h1>¶{8}</h1>ARTICLE</article><section id=comments><h2>{2}</h2>
    <article><p>{60}</p></article><article><p>{12}<p>{45}</article></section></main>
    <aside><h3>{2}</h3><p>{55}</p>LINKS</aside><footer><p>{30}</p>ROW</footer>""",
    """<div role=dialog><p>{40}</p></div><nav>ROW</nav><div>{14}</div>
    <article><header><h1>¶{10}</h1><p>{5}</p></header>ARTICLE<div class=advert>{25}</div>
    <p>¶{18}</p><aside>{48}</aside><p>¶{3}</p>LINKS<footer>{9}</footer></article>
    <div><p>{50}<p>{42}</div><form><p>{22}</p><label>{2}</label></form><p>{11}""",
    """<div id=cookie-banner>{35}</div><div id=header>{3}</div><div class=menu>MENU</div>
    <div class='page has-sidebar'><div id=content><h1>¶{6}</h1>ARTICLE
    <div class=share>{2} ROW</div></div><div class=sidebar><p>{4}</p>LINKS</div></div>
    <div id=footer>{6}</div>""",
    """<div class=topbar>ROW</div><h1>¶{9}</h1><div class=byline>{4}</div>
    <div class=post-body>ARTICLE</div><div><h3>{2}</h3>LINKS</div><div class=comment-list>
    <div><b>{2}</b><div class=content><p>{80}</div></div></div><div>{20}</div>""",
    """<div class=c1>MENU</div><main><div>ROW</div><h2>¶{7}</h2>ARTICLE<div>LINKS</div></main>
    <div class=c2><p>{46}</p><p>{38}</p></div><div class=c3>{12}</div>""",
)
_NON_SEMANTIC_LAYOUTS = (
    """<div class=x1>{24} <a href=/>{2}</a></div><div class=x2>MENU</div>
    <div class=x3><div class=x4><h1>¶{7}</h1><p>¶{45}</p>ARTICLE<div class=ad>{16}</div></div>
    <div class=x5><h3>{2}</h3><p>{36}</p>LINKS</div></div><div class=x6><h3>{2}</h3>
    <div><a href=/>{2}</a><p>{40}</p></div><div><b>{1}</b><p>{15}</p></div></div>
    <div>{18}</div>""",
    """<table><tr><td colspan=3>{5}<tr><td>MENU<td><h2>¶{5}</h2><p>¶{55}</p>ARTICLE<div>LINKS</div>
    <td><p>{34}</p>ROW<tr><td colspan=3>{14} <a href=/>{1}</a></table>""",
    """<div>ROW</div><div>{9}</div><h1>¶{5}</h1><div>ARTICLE<p>¶{48}</p><p>¶{2}</p></div>
    <div>{38}</div><div><p>{6}</p>ROW</div>""",
)
_FLAT_LAYOUTS = (
    "<p>{3}<p>ROW<h1>¶{6}</h1>ARTICLE<p>¶{8}<hr><p>ROW<p>{9} <a href=/>{2}</a>",
    "{2}<br>MENU<b>¶{5}</b>ARTICLE<p><a href=/>{3}</a><p>{2}</p>LINKS{12}<br>{4}",
    "ARTICLE",
)
_MINIMAL_PAGES = (
    "¶{1}",
    "<p>¶{14}",
    "<p>¶{4}<p>¶{9} <a href=/>{1}</a><p>¶{5}",
    "<h1>¶{3}</h1><p>¶{6}<p>¶{2}",
    "<nav>MENU</nav><p>¶{5}<p>¶{12}<div class=ad>{30}</div><footer><p>{40}</footer>",
    "<nav>MENU</nav><div class=ad>{8}</div><article></article><footer>{12}</footer>",
    "MENU",
)


def _render_layout(layout: str, article: str, rng: random.Random) -> tuple[str, str]:
    def fill_placeholder(placeholder: re.Match) -> str:
        count = max(round(int(placeholder[1]) * rng.uniform(0.5, 1.6)), 1)
        return " ".join([f"word{placeholder.start()}"] * count)

    html = re.sub("MENU|LINKS|ROW", lambda match: _HTML_FRAGMENTS[match[0]], layout)
    html = re.sub(r"\{(\d+)\}", fill_placeholder, html.replace("ARTICLE", article))
    main_texts = [
        block.text[1:]
        for block in PageParser(html).blocks
        if block.text.startswith(_MAIN_TEXT_MARKER)
    ]
    return html.replace(_MAIN_TEXT_MARKER, ""), "\n".join(main_texts)


def generate_labelled_pages(seed: int = 0) -> list[tuple[str, str]]:
    """Return ``(html, main_text)`` pairs. The seed determines the block lengths."""
    pages = [
        *product(
            _STRUCTURED_LAYOUTS, _LONG_ARTICLES + _SHORT_ARTICLES + _NESTED_ARTICLES
        ),
        *product(_NON_SEMANTIC_LAYOUTS, _LONG_ARTICLES + _SHORT_ARTICLES),
        *product(_FLAT_LAYOUTS, _LONG_ARTICLES),
        *product(_MINIMAL_PAGES, [""]),
    ]
    rng = random.Random(seed)
    return [
        _render_layout(layout, article, rng)
        for layout, article in pages * _NUM_VARIANTS
    ]
