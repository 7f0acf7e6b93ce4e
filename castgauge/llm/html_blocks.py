"""Parse an HTML page into visible text blocks, each with its position in the DOM tree.

Like a browser, the tokeniser tolerates missing and unmatched end tags, markup inside scripts, and truncated pages.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!(?=--).*?(?:--!?>|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# No code point is this long, and Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Element categories from the HTML standard.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ["td", "th"], {"td", "th", "tr"}
) | dict.fromkeys(HEADINGS, HEADINGS)

# Tags and class, id and role keywords that commonly identify the regions of a page.
_CONTENT_TAGS = frozenset(["article", "main"])
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion foot footer gdpr header legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup recommended related replies reply respond search share "
    "sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
# Boilerplate markers that also appear on page-level wrappers to describe the layout.
_LAYOUT_WORDS = frozenset(
    "aside footer form header menu nav navbar navigation side sidebar".split()
)
# Class names with these prefixes or suffixes describe an element's features, topic or state rather than its role.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())
_STATE_WORDS = frozenset("closed disabled enabled open".split())


@dataclass(slots=True, eq=False)
class Element:
    """An element with inherited state. `content` and `furniture` are the nearest content and boilerplate containers."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    block: "Element | None" = None
    content: "Element | None" = None
    furniture: "Element | None" = None
    in_link: bool = False
    hidden: bool = False
    classes: str = ""
    may_frame: bool = False


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text between two block boundaries, with the number of characters inside links."""

    text: str
    link_chars: int
    element: Element


def _create_child(parent: Element, tag: str, raw_attrs: str) -> Element:
    element = Element(
        tag,
        parent,
        parent.depth + 1,
        parent.block,
        parent.content,
        parent.furniture,
        parent.in_link,
    )
    attrs = (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attrs)
        }
        if raw_attrs
        else {}
    )
    element.classes = attrs.get("class", "")
    element.in_link |= tag == "a" and "href" in attrs
    # Ignore `html` and `body` attributes, which describe the layout, and heading ids, which repeat the heading text.
    attrs = (
        {}
        if tag in ("html", "body")
        else attrs | {"id": ""} if tag in HEADINGS else attrs
    )
    words = _attribute_words(attrs) if attrs else set()
    is_hidden = "hidden" in attrs or bool(
        attrs and _HIDING_STYLE.search(attrs.get("style", ""))
    )
    element.hidden = parent.hidden or tag in _SKIPPED_TAGS or is_hidden
    if tag in _BLOCK_TAGS:
        element.block = element
        _classify_element(element, words)
    elif words & _ADVERT_WORDS:
        element.hidden = True
    return element


def _classify_element(element: Element, words: set[str]) -> None:
    markers = words & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS
    # Unlike a page header, an article header holds the title. A nested article is treated as a comment.
    is_title = markers == {"header"} and (
        words & _CONTENT_WORDS - {"main"} or _in_article(element)
    )
    is_comment = (
        element.tag == "article"
        and element.content is not None
        and element.content.tag == "article"
    )
    if markers and not is_title or is_comment:
        element.furniture = element
        is_unambiguous = words == markers and element.tag != "form"
        element.may_frame = markers <= _LAYOUT_WORDS and not (
            is_comment or is_unambiguous
        )
    elif element.tag in _CONTENT_TAGS or words & _CONTENT_WORDS:
        element.content = element
        # The HTML standard forbids `main` inside such boilerplate, so the ancestor is a wrapper or was never closed.
        if (
            element.tag == "main"
            and element.furniture is not None
            and element.furniture.may_frame
        ):
            element.furniture = None


def _in_article(element: Element) -> bool:
    return element.content is not None and element.content.tag in _CONTENT_TAGS


def _attribute_words(attrs: dict[str, str]) -> set[str]:
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    name_parts = ([part.lower() for part in _NAME_PART.findall(name)] for name in names)
    unqualified = [
        parts for parts in name_parts if parts and parts[0] not in _QUALIFIER_WORDS
    ]
    return set().union(
        *(
            [parts for parts in unqualified if parts[-1] not in _STATE_WORDS]
            or unqualified
        )
    )


class _BlockParser:
    """Tracks open elements and buffers the text since the last block boundary."""

    def __init__(self):
        self.top = Element("")
        self.top.block = self.top
        self.blocks = []
        self._open = Counter()
        self._parts = []
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        if not self.top.hidden:
            self._parts.append(
                unescape(_OVERLONG_CHAR_REF.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._link_chars += len(self._parts[-1].strip()) if self.top.in_link else 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.top.block.tag, ()):
                self.end(self.top.block.tag)
        if tag == "br":
            self.text(" ")
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not raw_attrs.endswith("/")
        ):
            self.top = _create_child(self.top, tag, raw_attrs)
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        # Browsers treat an unmatched `</br>` or `</p>` as a complete element.
        if tag in ("br", "p") and not self._open[tag]:
            self.start(tag, "")
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self.top.tag
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self._open[closed_tag] -= 1
            self.top = self.top.parent

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self.top.block)
                )
            self._parts = []
            self._link_chars = 0


def parse_text_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in order, decoding character references and treating line breaks as whitespace."""
    parser = _BlockParser()
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, raw_attrs = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in _RAW_TEXT_ENDS:
            position = (
                position
                if raw_attrs.endswith("/")
                else _RAW_TEXT_ENDS[tag].search(html, position).end()
            )
        elif tag:
            parser.start(tag, raw_attrs)
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks
