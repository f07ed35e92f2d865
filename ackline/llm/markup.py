"""A lenient single-pass HTML parser that extracts text blocks and hashes subtrees."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

TOKEN_PATTERN = re.compile(
    r"""([^<]++)
    | <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\2(?![^\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <(?:[!?/][^>]*+>?|\Z)
    | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+))["']?)?"""
)

# HTML tags grouped by how they affect text: void elements, prose and block-level containers.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption li ol p pre summary table tbody td tfoot th thead tr "
    "ul".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div fieldset figure footer form header "
    "hgroup html main menu nav section".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply search "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Labels such as "has-sidebar" and "tag-cookies" describe a layout or topic, not the element itself.
IGNORED_LABEL_PATTERN = re.compile(
    r"(?:^(?:category|tag)|(?:^|[-_])(?:has|no|with|without))[-_]"
)
CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z][a-z])")
# Allow a numeric suffix, as in "sidebar2", but skip letters inside generated ids such as "7ad3f".
LABEL_WORD_PATTERN = re.compile("(?<![a-z0-9])([a-z]++)[0-9]*+(?![a-z])")


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text blocks ``first:end``."""

    tag: str
    first: int
    is_furniture: bool = False
    is_content: bool = False
    in_content: bool = False
    holds_story: bool = False
    end: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class ParsedPage:
    """A page's text ``blocks``, per-block link character counts and block-level ``elements``."""

    def __init__(self, html: str) -> None:
        self.blocks: list[str] = []
        self.link_chars: list[int] = []
        self.elements: list[Element] = []
        self._stack = [Element("", 0)]
        self._boxes = self._stack.copy()
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = self._muted = 0
        for text, _, slash, tag, attributes, bracket in TOKEN_PATTERN.findall(html):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif (text or bracket) and not self._muted:
                self._text.append(unescape(text or bracket))
                self._linked += len(self._text[-1]) if self._open["a"] else 0
        while len(self._stack) > 1:
            self._close()
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self._text.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._boxes[-1].tag == "p" or self._boxes[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            return
        parent = self._boxes[-1]
        element = Element(
            tag, len(self.blocks), in_content=parent.in_content or parent.is_content
        )
        keywords, is_hidden, role = (
            _parse_labels(attributes) if attributes else (set(), False, "")
        )
        if element.in_content and (
            tag in HEADING_TAGS or self._open["pre"] or self._open["code"]
        ):
            # Labels on headings and code describe topic or syntax, not page layout, so ignore them.
            keywords = set()
        element.is_content = tag in ("article", "main") or role == "main"
        element.is_furniture = tag not in ("html", "body") and (
            is_hidden
            or tag in BOILERPLATE_TAGS
            or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            or ((tag == "header" or "header" in keywords) and not element.in_content)
        )
        self._stack.append(element)
        self._open[tag] += 1
        if tag in BLOCK_TAGS:
            self._boxes.append(element)
        else:
            self._muted += element.is_furniture

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            while self._close() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._end_block()

    def _close(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.tag not in BLOCK_TAGS:
            self._muted -= element.is_furniture
            return element.tag
        self._end_block()
        self._boxes.pop()
        element.end = len(self.blocks)
        element.digest = (
            xxhash.xxh3_64_intdigest("\n".join([element.tag, *element.parts])) >> 1
        )
        element.parts.clear()
        parent = self._boxes[-1]
        is_main_content = element.tag == "main" or (
            element.tag == "h1" and element.in_content
        )
        parent.holds_story |= is_main_content or element.holds_story
        if element.end > element.first:
            parent.parts.append(f"\t{element.digest}")
            self.elements.append(element)
        return element.tag

    def _end_block(self) -> None:
        if self._text:
            if block := " ".join("".join(self._text).split()):
                self.blocks.append(block)
                self.link_chars.append(self._linked)
                self._boxes[-1].parts.append(block)
            self._text.clear()
            self._linked = 0


def _parse_labels(attributes: str) -> tuple[set[str], bool, str]:
    """Return an element's class, id and role keywords, whether it is hidden, and its role."""
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_labels = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    labels = CAMEL_CASE_BOUNDARY.sub("-", raw_labels).lower().split()
    label_text = " ".join(
        label for label in labels if not IGNORED_LABEL_PATTERN.search(label)
    )
    style = values.get("style", "").lower().replace(" ", "")
    is_hidden = "hidden" in values or "display:none" in style
    return (
        set(LABEL_WORD_PATTERN.findall(label_text)),
        is_hidden,
        values.get("role", "").lower(),
    )
