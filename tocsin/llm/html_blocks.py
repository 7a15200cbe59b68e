"""Split an HTML page into text blocks annotated with features from their markup."""

import re
from collections import Counter
from html.parser import HTMLParser

from tocsin.llm.html_layout import (
    IN_ARTICLE,
    IN_MAIN,
    UNMARKED,
    Block,
    Element,
    annotate_block_layout,
)
from tocsin.llm.html_markup import PageRole, infer_page_roles

# Inline tags do not end a block, void tags have no end tag, and ignored tags have no visible text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
# Elements that are implicitly closed by the next start tag of the same type.
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    # If the page is truncated inside a tag or comment, close() would emit it as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    return parser.blocks()


class _BlockParser(HTMLParser):
    """Linear-time block parser that tolerates unmatched and missing end tags."""

    def __init__(self):
        super().__init__()
        self._open = [Element()]
        self._n_open = Counter()
        self._parts, self._link_chars = [], 0
        self._found: list[tuple[Block, Element]] = []
        self._titles: list[Element] = []

    def blocks(self) -> list[Block]:
        self._end_block()
        return annotate_block_layout(self._found, self._titles)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
            and not self._open[-1].unseen
        ):
            self._end_block()
            self.handle_endtag("p")
        if tag == "a" or tag in _OPTIONAL_END_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag in ("main", "h1"):
            for element in reversed(self._open):
                if element.wraps_article:
                    break
                element.wraps_article = True
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._n_open[tag] += 1
        if tag == "h1":
            self._titles.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        if tag not in _INLINE_TAGS and not self._open[-1].unseen:
            self._end_block()
        closed_tag = None
        while closed_tag != tag:
            element = self._open.pop()
            closed_tag, element.end = element.tag, len(self._found)
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._n_open["a"]:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_ignored = parent.unseen or tag in _IGNORED_TAGS or bool(is_hidden)
        element = Element(
            tag, parent, len(self._found), region=parent.region, unseen=is_ignored
        )
        element.furniture = parent.furniture
        element.article = element if tag == "article" else parent.article
        if tag in _INLINE_TAGS or tag in _HEADING_TAGS or tag in _PARAGRAPH_TAGS:
            element.holder = parent.holder or parent
        roles = infer_page_roles(
            tag, " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        if tag in _INLINE_TAGS:
            element.unseen |= PageRole.ADVERT in roles
        elif tag not in ("html", "body"):
            is_decorative = attributes.get("aria-hidden") == "true"
            _classify_element(
                element, roles | PageRole.BESIDE if is_decorative else roles
            )
        return element

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            link_density = self._link_chars / sum(map(len, words))
            tag_flags = (
                any(map(self._n_open.get, tags))
                for tags in (_HEADING_TAGS, _PARAGRAPH_TAGS)
            )
            block = Block(" ".join(words), len(words), link_density, *tag_flags)
            self._found.append((block, self._open[-1]))
        self._parts, self._link_chars = [], 0


def _classify_element(element: Element, roles: PageRole) -> None:
    """Set an element's region and decide from its roles and ancestors whether it is boilerplate."""
    if not roles:
        return
    parent = element.parent
    # An article's header is part of the article, whereas a "main-header" belongs to the site.
    belongs_to_article = parent.region > UNMARKED or PageRole.ARTICLE in roles
    element.is_frame = PageRole.FRAME in roles and not belongs_to_article
    is_thread = PageRole.THREAD in roles and parent.region < IN_ARTICLE
    # Per the HTML standard, a nested article is a comment on the outer one or related content.
    is_nested_article = (
        element.tag == "article" and parent.article and parent.article.wraps_article
    )
    if (
        element.is_frame
        or is_thread
        or is_nested_article
        or roles & (PageRole.BESIDE | PageRole.ADVERT)
    ):
        element.furniture = element
    elif (
        PageRole.ARTICLE in roles
        and parent.furniture
        and parent.furniture.tag == "form"
    ):
        # Some sites wrap the entire page in a single form.
        parent.furniture.wraps_article |= not parent.furniture.parent.in_furniture()
    region = (
        IN_ARTICLE
        if PageRole.ARTICLE in roles
        else IN_MAIN if PageRole.MAIN in roles else UNMARKED
    )
    element.region = max(element.region, region)
