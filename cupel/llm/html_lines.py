"""Parse an HTML page into lines, one per text block, using the standard library's streaming parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption th td".split()
)

# Elements that group blocks into regions of the page.
_REGION_TAGS = frozenset("html body main article section div td center form".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside menu form dialog search".split())
_OTHER_BLOCK_TAGS = frozenset(
    "ul ol dl table tr figure address details summary hr fieldset".split()
)
_BLOCK_TAGS = PROSE_TAGS | _REGION_TAGS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
_INVISIBLE_TAGS = frozenset(
    "script style title noscript template iframe svg canvas object select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd tr td th".split())

# Keywords in a class, id or role that indicate boilerplate, unless they only describe the layout (e.g. "has-sidebar").
_BOILERPLATE_KEYWORDS = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead header banner
    footer contentinfo copyright sidebar aside complementary widget related recommended share sharing social
    ad ads advert adverts advertisement advertising sponsor sponsored promo newsletter subscribe signup login search
    cookie cookies consent gdpr notice alert popup modal dialog comment comments reply replies discussion disqus
    """.split())
_LAYOUT_CLASS = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_CONTENT_NAME = re.compile(r"\b(?:main|article|entry|post)[-_](?:content|body)\b")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An HTML element and its inherited state. ``kind`` is a hash of the tags and classes on its path from the root.

    The element spans the lines from ``first`` (inclusive) to ``end`` (exclusive).
    """

    tag: str
    kind: int = 0
    first: int = 0
    end: int = 0
    furniture: str = ""
    invisible: bool = False
    in_link: bool = False
    has_blocks: bool = False
    block: "Element | None" = None
    region: "Element | None" = None
    article: "Element | None" = None


@dataclass
class Line:
    """A block's text, with counts of ``tags`` opened since the previous line and of non-whitespace link characters."""

    text: str
    tags: int
    link_chars: int
    block: Element

    @property
    def own_chars(self) -> int:
        """The number of non-whitespace characters outside links, or zero if the line is boilerplate."""
        return (
            0
            if self.block.furniture
            else len(self.text) - self.text.count(" ") - self.link_chars
        )

    @property
    def region(self) -> Element:
        """The container that groups this line with others. A text-only container is treated as a paragraph."""
        is_region = self.block.tag in _REGION_TAGS and (
            self.block.has_blocks or self.block.article is self.block
        )
        return self.block if is_region else self.block.region or self.block


def read_lines(html: str) -> list[Line]:
    """Return a page's visible lines in order, with character references decoded and whitespace collapsed."""
    reader = _LineReader()
    reader.feed(html)
    reader.close()
    return reader.lines


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [Element("")]
        self._open[0].block = self._open[0].region = self._open[0]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].block.tag == tag:
                self._close(tag)
            self._end_line()
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.invisible or (element.furniture and not element.block.furniture):
            return
        self._parts.append(data)
        self._after_break &= data.isspace()
        if element.in_link:
            self._link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base implementation raises on unknown section names."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        child = Element(
            tag,
            kind=hash((parent.kind, tag, attributes.get("class"))),
            first=len(self.lines),
            furniture=_get_boilerplate_marker(tag, attributes, parent),
            invisible=parent.invisible
            or tag in _INVISIBLE_TAGS
            or _is_hidden(attributes),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            block=parent.block,
            region=parent if parent.tag in _REGION_TAGS else parent.region,
            article=parent.article,
        )
        if tag in _BLOCK_TAGS:
            parent.block.has_blocks, child.block = True, child
        if tag == "article" and not parent.article:
            child.article = child
        return child

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            element.end = len(self.lines)
            self._open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._tags, self._link_chars, self._open[-1].block)
            )
            self._tags = 0
        self._parts, self._link_chars, self._after_break = [], 0, False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )


def _get_boilerplate_marker(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> str:
    """Return the tag or keyword that marks the element as boilerplate, or an empty string.

    Content elements can clear an inherited marker, because some pages wrap everything in a form or a "sidebar-left".
    """
    inherited = parent.furniture
    is_title = tag in HEADING_TAGS and inherited == "header" and parent.article
    if (
        tag in ("html", "body", "main")
        or is_title
        or (tag, inherited) == ("article", "form")
    ):
        return ""
    if inherited in ("form", "sidebar") and _CONTENT_NAME.search(
        f"{attributes.get('class')} {attributes.get('id')}"
    ):
        return ""
    if tag in _BOILERPLATE_TAGS:
        return tag if inherited in ("", "form") else inherited
    names = f"{attributes.get('class') or ''} {attributes.get('role') or ''}".split()
    # Heading and section ids are often slugs of their text, so ignore heading ids and match section ids exactly.
    element_id = attributes.get("id") or ""
    if tag not in HEADING_TAGS and (
        tag != "section" or element_id in _BOILERPLATE_KEYWORDS
    ):
        names.append(element_id)
    words = (
        word.lower()
        for name in names
        if not _LAYOUT_CLASS.search(name)
        for word in _NAME_PARTS.findall(name)
    )
    return next((word for word in words if word in _BOILERPLATE_KEYWORDS), inherited)
