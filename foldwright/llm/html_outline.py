"""Tokenize an HTML page into a flat list of block-level start tags, end tags and text blocks.

A token is a hash of the element path from the root, plus the content for text blocks. The same tag
therefore produces different tokens in a menu and in an article. Inline markup stays within its
enclosing block. Unclosed and unmatched tags are repaired much as they would be in a browser.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Token kinds. PLAIN and above are start tags, classified by their markup.
# SUSPECT marks likely boilerplate and FURNITURE marks definite boilerplate.
TEXT, CLOSE, PLAIN, PROSE, HEADING, TITLE, ARTICLE, MAIN, HEADER, SUSPECT, FURNITURE = (
    range(11)
)

# The first token of every page.
ROOT = 0

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_KIND_OF_TAG = {
    **dict.fromkeys(("blockquote", "dd", "dt", "figcaption", "li", "p", "pre"), PROSE),
    **dict.fromkeys(_SUBHEADINGS, HEADING),
    "h1": TITLE,
    "article": ARTICLE,
    "main": MAIN,
    "header": HEADER,
    "form": SUSPECT,
    **dict.fromkeys(("aside", "dialog", "footer", "menu", "nav"), FURNITURE),
}

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer foot footer masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sharing side sidebar signup social sponsor sponsored subscribe widget".split()
)

# Layout and position words ignored when matching boilerplate names like "ad-slot" or "site-footer".
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container form icons inline inner item left "
    "links list main page panel post posts right section site slot top unit wrap wrapper".split()
)

# Headings that mark the rest of their parent element as boilerplate.
_FURNITURE_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies)[ (\d):]*|leave a (comment|reply)"
    r"|related (articles|posts|stories)",
    re.IGNORECASE,
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADER_NAME = re.compile(r"(?:(?:site|page|main|top)[-_]?)?header", re.IGNORECASE)
_NUMERIC_ID = re.compile(r"[-_]\d+|\d{3,}")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Outline(NamedTuple):
    """Hash and kind per token; non-link length, link length and content per text block."""

    tokens: list[int]
    kinds: list[int]
    weights: list[int]
    links: list[int]
    texts: list[str]


def _hash_token(name: str, parent: int) -> int:
    return xxh3_64_intdigest(name.encode(), parent) >> 1


def _is_boilerplate_name(name: str) -> bool:
    """Return whether the name as a whole indicates boilerplate.

    For example, "share-buttons" matches, but "share-price" and "tag-social" do not.
    """
    words = {word.lower() for word in _NAME_WORD.findall(name)} - _LAYOUT_WORDS
    return bool(words) and words <= _FURNITURE_WORDS


def _classify_element(tag: str, attribute_text: str) -> tuple[str, int]:
    """Return a label that distinguishes the element from its siblings, and its token kind."""
    kind = _KIND_OF_TAG.get(tag, PLAIN)
    if not attribute_text:
        return "", kind
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split()
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        kind = FURNITURE
    elif kind in (PLAIN, PROSE, ARTICLE) and any(map(_is_boilerplate_name, names)):
        kind = SUSPECT
    elif tag in ("div", "section", "table", "td") and any(
        map(_HEADER_NAME.fullmatch, names)
    ):
        kind = HEADER
    elif kind == PLAIN:
        kind = _KIND_OF_TAG.get(attrs.get("role"), PLAIN)
    return _NUMERIC_ID.sub("", names[0]) if names else "", kind


@dataclass(slots=True)
class _Element:
    tag: str
    token: int
    place: int = 0
    unnamed_children: int = 0
    past_article: bool = False


@dataclass(slots=True)
class _OutlineParser:
    """Stateful parser that builds the outline of a single page."""

    outline: Outline
    open_elements: list[_Element]
    open_tags: Counter = field(default_factory=Counter)
    pending: list[str] = field(default_factory=list)
    linked_chars: int = 0
    in_link: bool = False
    muted_by: list[str] = field(default_factory=list)

    def add_text(self, text: str) -> None:
        if self.muted_by:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self.pending.append(text)
        self.linked_chars += len(text) if self.in_link else 0

    def end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            parent = self.open_elements[-1]
            self.outline.tokens.append(_hash_token(f" {text}", parent.token))
            self.outline.kinds.append(TEXT)
            self.outline.links.append(min(self.linked_chars, len(text)))
            self.outline.weights.append(len(text) - self.outline.links[-1])
            self.outline.texts.append(text)
            if parent.tag in _SUBHEADINGS and _FURNITURE_HEADING.fullmatch(text):
                self.outline.kinds[parent.place] = FURNITURE
                self.open_elements[-2].past_article = True
        self.pending, self.linked_chars, self.muted_by = [], 0, []

    def close_innermost(self) -> str:
        element = self.open_elements.pop()
        self.open_tags[element.tag] -= 1
        self.outline.tokens.append(~element.token)
        self.outline.kinds.append(CLOSE)
        self.in_link = False
        return element.tag

    def close_block(self, tag: str) -> None:
        self.end_block()
        while self.open_tags[tag] and self.close_innermost() != tag:
            pass

    def open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while (
            current_tag := self.open_elements[-1].tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close_innermost()
        parent = self.open_elements[-1]
        label, kind = _classify_element(tag, attributes)
        if not label and tag in ("div", "td"):
            # Unnamed containers can only be distinguished by their position among siblings.
            parent.unnamed_children += 1
            label = str(parent.unnamed_children)
        token = _hash_token(f"{tag}.{label}", parent.token)
        self.open_elements.append(_Element(tag, token, len(self.outline.tokens)))
        self.open_tags[tag] += 1
        self.outline.tokens.append(token)
        self.outline.kinds.append(FURNITURE if parent.past_article else kind)
        if tag == "hr":
            self.close_innermost()

    def open_inline(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pending.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in _VOID_TAGS or tag in ("html", "body") or attributes.endswith("/"):
            return
        elif self.muted_by:
            self.muted_by += [tag] * (tag == self.muted_by[0])
        elif tag in _CONTROL_TAGS or (
            attributes
            and not self.open_tags["pre"]
            and _classify_element(tag, attributes)[1] >= SUSPECT
        ):
            self.muted_by.append(tag)

    def close_inline(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.muted_by and tag == self.muted_by[0]:
            self.muted_by.pop()


def outline_of(page: str) -> Outline:
    """Tokenize a full page, skipping scripts, styles, comments and form controls."""
    parser = _OutlineParser(Outline([ROOT], [PLAIN], [], [], []), [_Element("", ROOT)])
    parts = _MARKUP.split(page.removeprefix("\ufeff"))
    parser.add_text(parts[0])
    for name, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if name and name[0] == "/":
            tag = name[1:].lower()
            (parser.close_block if tag in _BLOCK_TAGS else parser.close_inline)(tag)
        elif name:
            tag = name.lower()
            (parser.open_block if tag in _BLOCK_TAGS else parser.open_inline)(
                tag, attributes
            )
        if text:
            parser.add_text(text)
    parser.end_block()
    while parser.open_elements:
        parser.close_innermost()
    return parser.outline
