"""Parse possibly malformed HTML into text blocks and the element subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_digest


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")

# Elements that delimit a text block.
_BLOCK_TAGS = HEADING_TAGS | _name_set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul"
)
# Void elements (no end tag), raw text elements (content is not markup) and non-prose elements.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_SKIPPED_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
)
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav search")
_ADVERT_WORDS = _name_set(
    "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts promo sponsor "
    "sponsored"
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | _name_set(
    "alert announcement banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice notices pagination popup related replies reply respond "
    "share sidebar signup social subscribe toolbar topbar widget"
)
_ARTICLE_BODY = re.compile(
    r"\b(?:article|entry|post|story)[-_]*(?:body|content|text)\b"
)
# Modifier classes such as "has-sidebar" describe an element's context or topic, not its role.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S*|\S*-(?:open|closed)\b"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


class Role(Enum):
    """The semantic role of an element, inferred from its tag and attributes."""

    PLAIN = auto()
    HIDDEN = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    FURNITURE = auto()
    SUSPECT = auto()


@dataclass(slots=True)
class Block:
    """A text block, the tag of its parent element, and whether it contains only link text."""

    text: str
    tag: str
    linked: bool


@dataclass(slots=True)
class Subtree:
    """An element spanning ``blocks[start:end]``. Its digest covers both tags and text."""

    tag: str
    role: Role
    start: int
    end: int = 0
    digest: bytes = b""
    content: list[bytes] = field(default_factory=list)


class Outline:
    """A page's ``blocks`` in document order and its block-level ``subtrees`` in post-order.

    Parsing is single-pass and non-recursive. Missing end tags are inferred, unmatched ones ignored.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open: list[Subtree] = []
        self._parents = [Subtree("", Role.PLAIN, 0)]
        self._depth: Counter[str] = Counter()
        self._hidden = 0
        self._text: list[str] = []
        self._linked = True

        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).start()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()
        while self._open:
            self._pop()

    def _add_text(self, text: str) -> None:
        if text and not self._hidden:
            text = unescape(text)
            self._text.append(text)
            if self._linked and not self._depth["a"]:
                self._linked = not text.strip(" \t\r\n\xa0|/>·•»")

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and (tag != "br" or not self._hidden):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and not is_block
            and tag != "a"
        ):
            return
        role = _infer_role(tag, attributes)
        if is_block:
            while self._parents[-1].tag == "p" or self._parents[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif role is not Role.HIDDEN and tag != "a" and not self._depth[tag]:
            return
        self._open.append(Subtree(tag, role, len(self.blocks)))
        self._depth[tag] += 1
        self._hidden += role is Role.HIDDEN
        if is_block:
            self._parents.append(self._open[-1])

    def _end(self, tag: str) -> None:
        if self._depth[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _pop(self) -> str:
        element = self._open.pop()
        self._depth[element.tag] -= 1
        self._hidden -= element.role is Role.HIDDEN
        if element is self._parents[-1]:
            self._end_block()
            self._parents.pop()
            if element.content:
                element.end = len(self.blocks)
                element.content.append(element.tag.encode())
                element.digest = xxh3_64_digest(b"\n".join(element.content))
                self._parents[-1].content.append(element.digest)
                self.subtrees.append(element)
        return element.tag

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            parent = self._parents[-1]
            self.blocks.append(Block(text, parent.tag, self._linked))
            parent.content.append(text.encode())
        self._text.clear()
        self._linked = True


@lru_cache(maxsize=4096)
def _infer_role_from_names(tag: str, names: str) -> Role:
    words = set(re.findall(r"[a-z]+", _MODIFIER_CLASS.sub("", names)))
    if tag not in _BLOCK_TAGS:
        is_advert = tag != "html" and words & _ADVERT_WORDS
        return Role.HIDDEN if is_advert or tag in _SKIPPED_TAGS else Role.PLAIN
    if tag in _BOILERPLATE_TAGS:
        return Role.FURNITURE
    if tag == "main" or "role:main" in names:
        return Role.MAIN
    if tag == "body" or tag in HEADING_TAGS:
        return Role.PLAIN
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return Role.SUSPECT
    if tag == "header" or "header" in words and tag in ("div", "section"):
        return Role.HEADER
    if tag == "article" or "role:article" in names or _ARTICLE_BODY.search(names):
        return Role.ARTICLE
    return Role.PLAIN


def _infer_role(tag: str, attributes: str) -> Role:
    names = ""
    for name, value in _ATTRIBUTE.findall(
        attributes and _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    ):
        if name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            if tag not in ("html", "body"):
                return Role.HIDDEN
        elif name in ("class", "id", "role", "itemprop"):
            names += f" {name}:" + value.strip("\"'")
    return _infer_role_from_names(tag, names)
