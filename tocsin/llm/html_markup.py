"""Classify HTML elements by their tag and their class, id and role attributes."""

import re
from enum import Flag, auto


class PageRole(Flag):
    """An element's roles in a page. ``FRAME`` and ``THREAD`` can also match parts of an article."""

    ARTICLE = auto()
    MAIN = auto()
    FRAME = auto()
    THREAD = auto()
    ADVERT = auto()
    BESIDE = auto()


# The tags, ARIA roles and class or id keywords that indicate each page role.
_KEYWORDS_BY_ROLE = {
    PageRole.ARTICLE: "article entry post story",
    PageRole.MAIN: "content main maincontent",
    PageRole.FRAME: "banner header logo masthead topbar",
    PageRole.THREAD: "discussion feedback reactions responses talkback thread",
    PageRole.ADVERT: "ad adbox ads adsbygoogle adsense adslot advert advertisement advertising adverts "
    "sponsor sponsored",
    PageRole.BESIDE: "alert alertdialog aside byline comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus foot footer form gdpr menu meta modal nav "
    "notice pager pagination paywall popup promo recommended related replies reply respond search "
    "share side signup social subscribe tags toolbar",
}
_ROLE_BY_KEYWORD = {
    word: role for role, words in _KEYWORDS_BY_ROLE.items() for word in words.split()
}
# Stems that indicate boilerplate even when concatenated with other words.
_COMPOUND = re.compile(
    "breadcrumb|comment(?!ar)|cookie(?=ba|co|no)|footer|menu$|^menu|nav$|^nav(?!al|y)|newsletter"
    "|sidebar|widget"
)
# Names that describe a state or a topic, such as "has-comments", rather than an element's role.
_MODIFIER = re.compile(
    "(?:category|has|is|no|tag|topic|with|without)[-_](?!cloud|list)", re.I
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Common comment section headings in English, German, Spanish and French.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |no |readers?'? |user )?(?:comments|kommentare|comentarios|commentaires)"
    r"(?: \(\d+\))?:?|\d+ (?:comment|reply|replies|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def infer_page_roles(tag: str, attr_values: str) -> PageRole:
    """Infer an element's page roles from its tag and space-separated class, id and role values."""
    if attr_values.isspace():
        return _ROLE_BY_KEYWORD.get(tag, PageRole(0))
    relevant_names = " ".join(
        name for name in attr_values.split() if not _MODIFIER.match(name)
    )
    roles = PageRole(0)
    for word in (tag, *map(str.lower, _NAME_WORD.findall(relevant_names))):
        roles |= (
            PageRole.BESIDE
            if _COMPOUND.search(word)
            else _ROLE_BY_KEYWORD.get(word, PageRole(0))
        )
    return roles


def is_comments_heading(heading: str) -> bool:
    """Return whether a heading introduces a comment section."""
    return bool(_COMMENTS_HEADING.fullmatch(heading))
