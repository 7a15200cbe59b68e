"""Page layout analysis: locate each text block in boilerplate, main content or another region."""

import sys
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from tocsin.llm.html_markup import is_comments_heading

FURNITURE, ELSEWHERE, UNMARKED, IN_MAIN, IN_ARTICLE = range(5)

# Boost a container by _TITLED_WEIGHT if it has a title and two blocks of at least _PROSE_WORDS
# words, since a comment section is often longer than the article itself.
_PROSE_WORDS, _TITLED_WEIGHT = 20, 5


class Block(NamedTuple):
    """A run of text between two block-level tags.

    ``region`` is 0 for boilerplate, 1 for text in another article or in less specific markup than
    the main container, and otherwise 2 for unmarked text, 3 for the main area and 4 for an article.
    ``with_title`` is 1 inside the article root (the smallest element enclosing the main container
    and its title), -1 outside it, and 0 if the root spans the whole page.
    """

    text: str
    n_words: int
    link_density: float
    heading: bool
    paragraph: bool
    region: int = 0
    with_title: int = 0


BLOCK_FIELDS = (
    "text: string, n_words: int, link_density: double, heading: boolean, paragraph: boolean, "
    "region: int, with_title: int"
)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the block indices ``[first, end)``.

    ``furniture`` is the innermost enclosing element marked as boilerplate, and ``article`` is the
    innermost ``<article>``. A paragraph, heading or inline element belongs to its ``holder``.
    """

    tag: str = ""
    parent: "Element | None" = None
    first: int = 0
    end: int = sys.maxsize
    region: int = UNMARKED
    unseen: bool = False
    furniture: "Element | None" = None
    article: "Element | None" = None
    holder: "Element | None" = None
    is_frame: bool = False
    wraps_article: bool = False

    def is_part(self) -> bool:
        """Return whether this element is a ``<section>`` or is nested inside an article."""
        within_article = self.parent is not None and self.parent.region == IN_ARTICLE
        return within_article or self.tag == "section"

    def in_furniture(self) -> bool:
        """Return whether this element is inside boilerplate.

        A marked element that wraps the whole article is ignored, unless it is the page frame.
        """
        boilerplate = self.furniture
        return boilerplate is not None and (
            boilerplate.is_frame or not boilerplate.wraps_article
        )

    def container(self) -> "Element":
        """Return the smallest enclosing container that spans more than one block."""
        element = self.holder or self
        while element.end - element.first <= 1:
            element = element.parent
        return element


def annotate_block_layout(
    blocks: Sequence[tuple[Block, Element]], titles: Sequence[Element]
) -> list[Block]:
    """Set each block's layout fields from its innermost element and the page's ``<h1>`` elements.

    If the main container's text is mostly outside paragraph tags, all its blocks count as
    paragraphs.
    """
    is_boilerplate = _flag_boilerplate(blocks)
    containers = {
        i: element.container()
        for i, (_, element) in enumerate(blocks)
        if not is_boilerplate[i]
    }
    titles = [title for title in titles if title.first in containers]
    if not containers:
        return [block for block, _ in blocks]
    main = _find_main_container(blocks, containers, titles)
    article_root = _find_article_root(main, titles)
    article_indices = range(len(blocks))[article_root.first : article_root.end]
    word_counts = Counter()
    for i in (i for i, container in containers.items() if container is main):
        word_counts[blocks[i][0].paragraph] += blocks[i][0].n_words
    untagged = word_counts[False] > 4 * word_counts[True] and len(
        article_indices
    ) < len(blocks)
    titled = {title.article for title in titles} - {None}

    def get_region(element: Element) -> int:
        is_teaser = (
            main.article in titled
            and element.article is not None
            and element.article not in titled
        )
        return (
            ELSEWHERE if is_teaser or element.region < main.region else element.region
        )

    return [
        block._replace(
            paragraph=block.paragraph or untagged and containers.get(i) is main,
            region=FURNITURE if is_boilerplate[i] else get_region(element),
            with_title=(
                0
                if len(article_indices) == len(blocks)
                else 1 if i in article_indices else -1
            ),
        )
        for i, (block, element) in enumerate(blocks)
    ]


def _flag_boilerplate(blocks: Sequence[tuple[Block, Element]]) -> list[bool]:
    """Flag blocks that are in boilerplate elements or unmarked comment sections.

    A comment section runs from its heading to the next heading of the same or a higher level, or
    to the end of its container.
    """
    flags, comments_end, comments_tag = [], 0, ""
    for i, (block, element) in enumerate(blocks):
        if block.heading and element.tag != "h1" and is_comments_heading(block.text):
            comments_end = element.container().end
            comments_tag = element.tag
        elif block.heading and "h1" <= element.tag <= comments_tag:
            comments_end = 0
        flags.append(i < comments_end or element.in_furniture())
    return flags


def _find_main_container(
    blocks: Sequence[tuple[Block, Element]],
    containers: dict[int, Element],
    titles: Sequence[Element],
) -> Element:
    """Return the container with the most non-link words, after applying the title boost."""
    scores, n_prose = Counter(), Counter()
    for i, container in containers.items():
        block = blocks[i][0]
        scores[container] += block.n_words * (1 - block.link_density)
        n_prose[container] += block.n_words >= _PROSE_WORDS
    for container in {containers[title.first] for title in titles}:
        scores[container] *= _TITLED_WEIGHT if n_prose[container] >= 2 else 1
    return max(scores, key=scores.get)


def _find_article_root(main: Element, titles: Sequence[Element]) -> Element:
    """Return the smallest element enclosing the main container and the last title in or before it.

    Elements that are only part of an article, such as sections, are skipped.
    """
    title_starts = [title.first for title in titles if title.first < main.end]
    root = main
    while root.is_part() or title_starts and root.first > title_starts[-1]:
        root = root.parent
    return root
