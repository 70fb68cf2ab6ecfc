"""Split an HTML page into visible text blocks and flag boilerplate based on its markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Matches a comment, a non-content element, a tag or a declaration. Any of them may be truncated.
_MARKUP = re.compile(
    r"<!--.*?(?:(?<=--)>|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe|template)(?=[\s>])(?![^>]*/>)"
    r".*?(?:</\1\b[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Attributes that affect an element's role. Most tags have none of them.
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|itemprop|role|style")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(readers?'? |user )?(comments?|replies)( \(\d+\))?:?|leave a (reply|comment)",
    re.IGNORECASE,
)

# HTML elements grouped by how they affect text flow.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, ARIA roles and class or id keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer foot footer login masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class names and ids with these prefixes describe a state or a topic, such as "has-sidebar".
_MODIFIER_NAMES = frozenset("category has no tag with without".split())

_ARTICLE = "article"
_MAIN = "main"
_HEADER = "header"
_FURNITURE = "furniture"
_SUSPECT = "suspect"
_TAG_ROLES = {
    **{tag: tag for tag in (_ARTICLE, _MAIN, _HEADER)},
    **dict.fromkeys(_BOILERPLATE_TAGS, _FURNITURE),
    "form": _SUSPECT,
}


class Page(NamedTuple):
    """A page's text blocks in document order, stored as parallel lists."""

    texts: list[str]
    # The block-level tags between each block and the previous one.
    tags: list[str]
    # A group ID shared by blocks whose elements are siblings.
    families: list[int]
    # Whether the markup identifies each block as boilerplate outside the article.
    furniture: list[bool]
    # Whether the markup explicitly identifies the article.
    marked: bool


@dataclass(slots=True)
class _Element:
    tag: str
    role: str | None
    parent: "_Element | None"
    first: int
    end: int = 0


def parse_page(source: str) -> Page:
    """Parse an HTML page into text blocks, tolerating malformed markup."""
    reader = _Reader(source)
    outline = _Outline(reader)
    boilerplate_mask = outline.furniture()
    content_counts = _BlockPrefixSum(
        [not is_boilerplate for is_boilerplate in boilerplate_mask]
    )
    elements = [elem for elem in outline.elements if content_counts.within(elem)]
    articles = outline.articles(elements, boilerplate_mask)
    content_region = articles or [elem for elem in elements if elem.role == _MAIN]
    in_region = (
        outline.inside(content_region)
        if content_region
        else [True] * len(boilerplate_mask)
    )
    # The headline may appear just before the article element.
    keep_outer_headline = not any(map(outline.headlines.within, content_region))
    for block_index, is_headline in enumerate(outline.in_headline):
        is_menu = reader.links[block_index] and not articles and not is_headline
        is_content = (
            in_region[block_index]
            and not is_menu
            or is_headline
            and keep_outer_headline
        )
        boilerplate_mask[block_index] |= not is_content
    return Page(
        reader.texts, reader.tags, reader.families, boilerplate_mask, bool(articles)
    )


class _BlockPrefixSum:
    """Prefix sums of per-block values, for O(1) sums over any element's blocks."""

    def __init__(self, values: list[int]):
        self._before = [0, *accumulate(values)]
        self.total = self._before[-1]

    def within(self, element: _Element) -> int:
        return self._before[element.end] - self._before[element.first]


class _Outline:
    """The elements of a page that contain text, and their roles."""

    def __init__(self, reader: "_Reader"):
        self._texts = reader.texts
        self.elements = [elem for elem in reader.elements if elem.end > elem.first]
        self.in_headline = self.inside(
            [elem for elem in self.elements if elem.tag == "h1"]
        )
        self.headlines = _BlockPrefixSum(self.in_headline)
        in_content = self.inside(
            [
                elem
                for elem in self.elements
                if {elem.tag, elem.role} & {_ARTICLE, _MAIN}
            ]
        )
        self._content = _BlockPrefixSum(in_content)
        self._titles = _BlockPrefixSum([*map(min, in_content, self.in_headline)])
        lengths = zip(map(len, reader.texts), reader.links)
        self._prose = _BlockPrefixSum(
            [0 if is_link else length for length, is_link in lengths]
        )

    def inside(self, elements: list[_Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of ``elements``."""
        depth_deltas = [0] * (len(self._texts) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def furniture(self) -> list[bool]:
        """Return a mask of the blocks in boilerplate elements or reader comment sections."""
        comment_sections = [
            _Element(elem.tag, _FURNITURE, None, elem.first, elem.parent.end)
            for elem in self.elements
            if elem.tag in _HEADING_TAGS and elem.tag != "h1"
            if _COMMENTS_HEADING.fullmatch(self._texts[elem.first])
        ]
        return self.inside(
            [*filter(self._is_furniture, self.elements), *comment_sections]
        )

    def articles(
        self, elements: list[_Element], boilerplate_mask: list[bool]
    ) -> list[_Element]:
        """Select articles by headline, or else by text share, as teasers use article markup too."""
        candidates = [elem for elem in elements if _ARTICLE in (elem.tag, elem.role)]
        if with_headline := list(filter(self.headlines.within, candidates)):
            return with_headline
        content_chars = sum(
            len(text)
            for text, is_boilerplate in zip(self._texts, boilerplate_mask)
            if not is_boilerplate
        )
        return (
            candidates
            if 4 * sum(map(self._prose.within, candidates)) >= content_chars
            else []
        )

    def _is_furniture(self, element: _Element) -> bool:
        if element.role == _HEADER:
            return not self._content.within(element)
        if element.role != _SUSPECT or self._titles.within(element):
            return element.role == _FURNITURE
        # A form, or a layout container named after its sidebar, may wrap most of the page.
        has_all_content = 0 < self._content.within(element) == self._content.total
        is_large = 2 * self._prose.within(element) > self._prose.total
        return not (is_large and (has_all_content or self.headlines.within(element)))


class _Reader:
    """Single-pass HTML parser that collects text blocks and each element's block range."""

    def __init__(self, source: str):
        self.texts: list[str] = []
        self.tags: list[str] = []
        self.families: list[int] = []
        # Whether each block consists mostly of link text.
        self.links: list[bool] = []
        self.elements: list[_Element] = []
        self._current = _Element("", None, None, 0)
        self._open: Counter[str] = Counter()
        # Stack of open block element IDs, starting with two sentinels for the document root.
        self._ancestors = [0, 0]
        self._muted = 0
        self._fragments: list[str] = []
        self._linked_chars = 0
        self._recent_tags: list[str] = []

        position = 1 if source.startswith("\ufeff") else 0
        for match in _MARKUP.finditer(source):
            if match.start() > position:
                self._text(source[position : match.start()])
            position = match.end()
            _, slash, tag, attributes = match.groups()
            if tag:
                self._tag(tag.lower(), slash, attributes)
        self._text(source[position:])
        self._end_block()
        while self._current:
            self._leave()

    def _text(self, raw_text: str) -> None:
        if not self._muted:
            self._fragments.append(html.unescape(raw_text))
            if self._open["a"]:
                self._linked_chars += len(self._fragments[-1].strip()) + 1

    def _tag(self, tag: str, slash: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._recent_tags.append(f"<{slash}{tag}>")
            if not slash and tag != "br":
                self._close("p")
        if slash:
            self._close(tag)
        elif tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            if tag in _IMPLICITLY_CLOSED_TAGS and self._current.tag == tag:
                self._leave()
            # Ignore attributes inside code: syntax highlighters use classes such as "comment".
            role = _infer_role(
                tag, "" if self._open["pre"] or self._open["code"] else attributes
            )
            self._current = _Element(tag, role, self._current, len(self.texts))
            self._open[tag] += 1
            self._muted += _is_inline_boilerplate(self._current)
            if tag in _BLOCK_TAGS:
                self.elements.append(self._current)
                self._ancestors.append(len(self.elements))

    def _close(self, tag: str) -> None:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._leave()

    def _leave(self) -> None:
        element, self._current = self._current, self._current.parent
        element.end = len(self.texts)
        self._open[element.tag] -= 1
        self._muted -= _is_inline_boilerplate(element)
        if element.tag in _BLOCK_TAGS:
            self._ancestors.pop()

    def _end_block(self) -> None:
        if not self._fragments:
            return
        if text := " ".join("".join(self._fragments).split()):
            self.texts.append(text)
            self.tags.append(" ".join(self._recent_tags))
            self.families.append(self._ancestors[-2])
            self.links.append(3 * self._linked_chars > 2 * len(text))
            self._recent_tags = []
        self._fragments, self._linked_chars = [], 0


def _infer_role(tag: str, source: str) -> str | None:
    if not source or not _RELEVANT_ATTRIBUTE.search(source.lower()):
        return _TAG_ROLES.get(tag)
    attributes = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }
    aria_role = attributes.get("role", "").lower()
    if tag in ("html", "body"):
        return None
    if (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or _is_hidden(attributes)
    ):
        return _FURNITURE
    if _MAIN in (tag, aria_role):
        return _MAIN
    # Ignore heading ids, which are generated from the heading text.
    labels = [
        attributes.get("class", ""),
        "" if tag in _HEADING_TAGS else attributes.get("id", ""),
    ]
    names = [
        [*map(str.lower, _NAME_PART.findall(label))]
        for label in " ".join(labels).split()
    ]
    parts = {
        part
        for name in names
        if name and name[0] not in _MODIFIER_NAMES
        for part in name
    }
    if tag == "form" or parts & _BOILERPLATE_NAMES:
        return _SUSPECT
    if _ARTICLE in (tag, aria_role) or attributes.get("itemprop") == "articleBody":
        return _ARTICLE
    return (
        _HEADER
        if tag == _HEADER or [_HEADER] in names or ["site", _HEADER] in names
        else None
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_style = _INVISIBLE_STYLE.search(attributes.get("style", ""))
    return (
        bool(hidden_style)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _is_inline_boilerplate(element: _Element) -> bool:
    """Check for inline boilerplate, whose text is dropped while the rest of the block is kept."""
    return element.role in (_FURNITURE, _SUSPECT) and element.tag not in _BLOCK_TAGS
