"""Parse a web page into a flat list of text blocks and extract features for each block."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "group_link_density",
    "in_furniture",
    "in_body",
    "is_headline",
    "is_paragraph",
)

# HTML tags, grouped by their effect on text flow.
_PARAGRAPH_TAGS = set("p h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | set(_IMPLIED_END_TAGS)
    | set(
        """address article aside blockquote body br caption center details dialog div dl fieldset
    figcaption figure footer form header hgroup hr html legend main menu nav ol pre section summary
    table tbody tfoot thead ul""".split()
    )
)
_PROSE_CONTAINER_TAGS = set(
    "blockquote dd dl figure li ol pre table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Tags, ARIA roles and class or id tokens that mark an element as boilerplate or main content.
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement adverts alert aside banner breadcrumb breadcrumbs
    byline comment comments consent cookie cookies copyright disclaimer discussion disqus foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply respond responses share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_NAMES = set("article entry post story".split())
_MAIN_CONTENT_NAMES = {"content", "main"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HEADLINE_BONUS = 4


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element, with flags derived from its markup and totals over its text blocks."""

    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    article: "_Element | None" = None
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    named_furniture: bool = False
    named_article: bool = False
    holds_title: bool = False
    holds_article: bool = False
    blocks: int = 0
    plain_words: float = 0.0
    group: "_Element | None" = None
    column: "_Element | None" = None


@dataclass(slots=True, eq=False)
class TextBlock:
    """Contiguous text between block-level tags."""

    text: str
    words: int
    link_density: float
    element: _Element


@lru_cache(maxsize=4096)
def _tokenize_class_names(names: str) -> frozenset[str]:
    """Split class names into tokens. Letters between digits are part of a hash, not a token."""
    tokens = re.split("[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])", names)
    return frozenset(token.lower().rstrip("0123456789") for token in tokens)


class PageParser(HTMLParser):
    """Parse a page into visible text ``blocks``, tolerating unclosed and unmatched tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._current = _Element("")
        self._current.block = self._current.group = self._current.column = self._current
        self._elements = [self._current]
        self._open_tags = Counter()
        self._runs: list[tuple[str, _Element]] = []
        # Like a browser, treat marked sections as comments and extend unterminated tags or comments
        # to the end of input. HTMLParser fails on the former and is quadratic on the latter.
        self.feed(html.replace("<![", "<!-[") + "<!---->")
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Close any implicitly ended elements, then open the new element."""
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag == "a":
            self._close("a")
        elif tag in _BLOCK_TAGS and not self._current.unseen:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._current.block.tag
            ) in _PARAGRAPH_TAGS or open_tag in tags_to_close:
                self._close(open_tag)
        self._current = self._describe(
            tag, {name: value or "" for name, value in attrs}
        )
        self._elements.append(self._current)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close an element and any unclosed descendants."""
        self._close(tag)
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        """Add visible text to the current block."""
        if not self._current.unseen:
            self._runs.append((data, self._current))

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._current
        role = attributes.get("role")
        element = _Element(tag, parent, parent.block, parent.article)
        names = frozenset()
        if attributes and tag not in ("html", "body"):
            names = _tokenize_class_names(
                f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            hidden_by_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            element.unseen = "hidden" in attributes or bool(hidden_by_style)
        element.unseen |= parent.unseen or tag in _NON_TEXT_TAGS
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        element.furniture = (
            parent.furniture or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        )
        element.named_furniture = tag == "form" or not names.isdisjoint(
            _BOILERPLATE_NAMES
        )
        element.holds_title = tag in ("h1", "main")
        if tag in _BLOCK_TAGS:
            element.block = element
            labels = {tag, role} | (set() if element.named_furniture else names)
            element.named_article = not labels.isdisjoint(_ARTICLE_NAMES)
            if tag not in _PARAGRAPH_TAGS and (
                element.named_article or labels & _MAIN_CONTENT_NAMES
            ):
                element.article = element
        return element

    def _close(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (words := "".join([text for text, _ in runs]).split()):
            sizes = [
                (size, element) for text, element in runs if (size := len(text.strip()))
            ]
            link_chars = sum(size for size, element in sizes if element.linked)
            element = sizes[0][1] if len(sizes) == 1 else sizes[0][1].block
            link_density = link_chars / sum(size for size, _ in sizes)
            self.blocks.append(
                TextBlock(" ".join(words), len(words), link_density, element)
            )

    def _settle_parts(self) -> None:
        """Flag boilerplate elements and assign each element its ``group`` and ``column``.

        A name such as "has-sidebar" is ignored on an element that contains a titled article, or
        the title and most of the text. A group is the innermost element with more than one block,
        and a column is the innermost group that is not a list, table or quotation.
        """
        for block in self.blocks:
            block.element.blocks += 1
            if not block.element.furniture:
                block.element.plain_words += block.words * (1 - block.link_density)
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.blocks += element.blocks
            element.parent.plain_words += element.plain_words
            element.parent.holds_title |= element.holds_title
            is_article = (
                element.article is element
                and element.holds_title
                and element.blocks > 1
            )
            is_article &= not (element.furniture or element.named_furniture)
            element.parent.holds_article |= element.holds_article or is_article
        for element in elements:
            wraps_page = (
                element.holds_title and 2 * element.plain_words > root.plain_words
            )
            flagged_by_name = element.named_furniture and not (
                wraps_page or element.holds_article
            )
            element.furniture |= element.parent.furniture or flagged_by_name
            is_group = (
                element.blocks > 1 and element.block is element and element.tag != "p"
            )
            is_column = is_group and element.tag not in _PROSE_CONTAINER_TAGS
            element.group = element if is_group else element.parent.group
            element.column = element if is_column else element.parent.column

    def _inside(self, root: _Element | None) -> set[_Element]:
        subtree = {root} if root else set()
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree

    def _headline(self) -> TextBlock | None:
        """Return the first ``h1`` in an article, falling back to the first outside boilerplate."""
        titles = [block for block in self.blocks if block.element.block.tag == "h1"]

        def score_title(title: TextBlock) -> int:
            article = title.element.article
            base_score = (
                1 + 3 * article.named_article
                if article and not article.furniture
                else 0
            )
            return base_score + 2 * (not title.element.furniture)

        return max(filter(score_title, titles), key=score_title, default=None)

    def _body(
        self, content_blocks: list[TextBlock], headline: TextBlock | None
    ) -> _Element | None:
        """Return the element marked as the article, falling back to the column with the most text.

        A generic main content container may include other columns, so it is narrowed to its longest
        column if that column contains the headline.
        """
        container = headline and headline.element.article
        while container and (
            container.furniture or container.blocks == 1 and container.tag != "article"
        ):
            container = container.parent.article
        container = container or _find_main_container(content_blocks, "article")
        if container and container.named_article:
            return container
        if container:
            subtree = self._inside(container)
            content_blocks = [
                block for block in content_blocks if block.element in subtree
            ]
        title_column = headline and headline.element.column
        column = _find_main_container(content_blocks, "column", title_column)
        if container:
            return (
                column
                if column and column is title_column and column in subtree
                else container
            )
        if column and column.tag == "section" and column is not title_column:
            column = column.parent
        return column if column and column.blocks < len(self.blocks) else None

    def features(self) -> list[tuple[float, ...]]:
        """Return the ``FEATURES`` of each block.

        ``in_body`` is 1 inside the main content container, -1 outside it, and 0 if there is none.
        """
        self._settle_parts()
        content_blocks = [block for block in self.blocks if not block.element.furniture]
        headline = self._headline()
        body = self._body(content_blocks, headline)
        body_elements = self._inside(body)

        word_counts = Counter()
        link_word_counts = Counter()
        for block in content_blocks:
            word_counts[block.element.group] += block.words
            link_word_counts[block.element.group] += block.words * block.link_density
        stats = [
            (0, 0.0),
            *((block.words, block.link_density) for block in self.blocks),
            (0, 0.0),
        ]
        return [
            (
                *stats[i + 1],
                *stats[i],
                *stats[i + 2],
                link_word_counts[block.element.group]
                / max(word_counts[block.element.group], 1),
                block.element.furniture and block is not headline,
                (1 if block.element in body_elements else -1) if body else 0,
                block is headline,
                block.element.block.tag in _PARAGRAPH_TAGS,
            )
            for i, block in enumerate(self.blocks)
        ]


def _find_main_container(
    blocks: list[TextBlock], container_attr: str, preferred: _Element | None = None
) -> _Element | None:
    """Return the article or column whose own blocks have the most non-link words."""
    scores = Counter()
    for block in blocks:
        if container := getattr(block.element, container_attr):
            weight = _HEADLINE_BONUS if container is preferred else 1
            scores[container] += weight * block.words * (1 - block.link_density)
    return max(+scores, key=scores.get, default=None)
