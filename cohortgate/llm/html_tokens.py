"""Tokenizes a web page into the tags of its block elements and the text between them.

A token's *role* is its element path from the root, so the same tag or text at two positions in a
layout yields two different tokens. Missing and unmatched end tags are repaired during parsing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

OPEN, CLOSE, TEXT = range(3)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements used for text content, followed by those used for page layout.
TEXT_BLOCKS = HEADINGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_BLOCKS = TEXT_BLOCKS | set(
    "article aside body center details dialog div fieldset footer form header hgroup main menu nav"
    " section table tbody td tfoot th thead tr".split()
)
_SECTIONING = ("article", "main", "section")
_BREAKS = frozenset(("br", "hr"))
_VOID = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_RENDERED_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noscript script style template textarea title".split()
}
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

# Tags and ARIA roles that mark boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)

# Hint levels for a class or id: none, possible boilerplate, likely boilerplate, or user comments.
NO_HINT, WEAK_HINT, STRONG_HINT, COMMENTS = range(4)
_HINTS = {
    **dict.fromkeys(("comment", "comments", "replies"), COMMENTS),
    **dict.fromkeys(
        """ad ads advert advertisement adverts breadcrumb breadcrumbs masthead nav navbar newsletter
        pagination popup promo sidebar sponsored""".split(),
        STRONG_HINT,
    ),
    # These are ambiguous: they can also name a section's topic or a callout within the article.
    **dict.fromkeys(
        """alert banner consent cookie cookies footer header menu modal navigation notice related
        share social sponsor subscribe widget""".split(),
        WEAK_HINT,
    ),
}
# Words that can accompany a hint word in a name, as in "ad-slot". Any other word weakens the hint.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box buttons container content entry inline inner
    item left links list main media page post posts reader right section signup site slot stories
    thread top unit user wrap wrapper""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTES = re.compile("class|id|role|style", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _hash_token_key(parent_role: int, content: str) -> int:
    digest = blake2b(f"{parent_role}{content}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _get_boilerplate_hint(name: str) -> int:
    """Return a class or id's hint level, e.g. none for "informed-consent", weak for "my-ad"."""
    words = re.findall("[a-z]+", name)
    hint = max((_HINTS.get(word, NO_HINT) for word in words), default=NO_HINT)
    if not all(word in _HINTS or word in _LAYOUT_WORDS for word in words):
        return WEAK_HINT if hint >= STRONG_HINT else NO_HINT
    is_compound = hint == WEAK_HINT and len(words) > 1 and "header" not in words
    return STRONG_HINT if is_compound else hint


def _classify_element(name: str, attributes: str) -> tuple[str, bool, int]:
    """Return an element's selector-like label, whether it is boilerplate, and its hint level."""
    if not _RELEVANT_ATTRIBUTES.search(attributes):
        return name, name in _BOILERPLATE_TAGS, NO_HINT
    attrs = dict(_ATTRIBUTE.findall(attributes.lower()))
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    aria_role = attrs.get("role", "")
    label = ".".join([name, *re.findall("[a-z]+", f"{class_and_id} {aria_role}")])
    if name in ("html", "body", "main"):
        return label, False, NO_HINT
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or aria_role.strip("\"'") in _BOILERPLATE_ROLES
    )
    hint = max(map(_get_boilerplate_hint, class_and_id.split()), default=NO_HINT)
    return label, is_boilerplate, min(hint, WEAK_HINT) if name in HEADINGS else hint


@dataclass(eq=False)
class Element:
    """A block element, with its start and end tags at token indices ``first`` and ``last``.

    ``furniture`` marks it as boilerplate. ``hint`` is its own hint level, and ``suspicion`` is the
    highest level among the element and its ancestors.
    """

    name: str
    role: int
    parent: Element | None
    furniture: bool
    hint: int
    first: int
    last: int = 0
    holds_main: bool = False
    suspicion: int = NO_HINT


class Token(NamedTuple):
    """A tag or text. A tag's ``key`` is its element's role; a text's also hashes its content."""

    kind: int
    key: int
    element: Element
    text: str = ""
    link_chars: int = 0


class _HtmlTokenizer:
    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self.current: Element | None = None
        self.open_names: dict[str, int] = defaultdict(int)
        self.roles: dict[tuple[int, str], int] = {}
        self.parts: list[str] = []
        self.link_chars, self.in_link = 0, False
        self.muted_by, self.muted_depth = "", 0

    def add_text(self, raw: str) -> None:
        if raw and not self.muted_depth:
            self.parts.append(
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self.link_chars += len(self.parts[-1]) * self.in_link

    def end_block(self) -> None:
        if not self.parts:
            return
        if text := " ".join("".join(self.parts).split()):
            key = _hash_token_key(self.current.role, f" {text}")
            self.tokens.append(
                Token(TEXT, key, self.current, text, min(self.link_chars, len(text)))
            )
        self.parts, self.link_chars = [], 0

    def start(self, name: str, attributes: str) -> None:
        self.end_block()
        tags_to_close = ("p", *_IMPLICITLY_CLOSED_BY.get(name, ()))
        while self.current and (
            self.current.name in tags_to_close or self.current.name in HEADINGS
        ):
            self.end(self.current.name)
        label, is_boilerplate, hint = _classify_element(name, attributes)
        if name == "header" and any(self.open_names[tag] for tag in _SECTIONING):
            is_boilerplate = False
        path = self.current.role if self.current else 0, label
        role = self.roles.get(path) or self.roles.setdefault(
            path, _hash_token_key(*path)
        )
        self.current = Element(
            name, role, self.current, is_boilerplate, hint, len(self.tokens)
        )
        self.tokens.append(Token(OPEN, role, self.current))
        self.open_names[name] += 1

    def end(self, name: str) -> None:
        self.end_block()
        self.in_link, self.muted_depth = False, 0
        remaining = max(self.open_names[name] - 1, 0)
        while self.open_names[name] > remaining:
            element, self.current = self.current, self.current.parent
            element.last = len(self.tokens)
            self.tokens.append(Token(CLOSE, element.role, element))
            self.open_names[element.name] -= 1
            if element.holds_main or element.name in ("article", "h1", "main"):
                element.furniture &= element.name in (
                    "aside",
                    "footer",
                    "header",
                    "nav",
                )
                if element.hint != COMMENTS:
                    element.hint = NO_HINT
                if self.current and not (element.furniture or element.hint):
                    self.current.holds_main = True

    def inline(self, name: str, is_closing: bool, attributes: str) -> None:
        if name == "a":
            self.in_link = not is_closing
        if name in _VOID or attributes.endswith("/"):
            return
        if self.muted_depth:
            self.muted_depth += (name == self.muted_by) * (-1 if is_closing else 1)
        elif not is_closing:
            _, is_boilerplate, hint = _classify_element(name, attributes)
            if is_boilerplate or hint == STRONG_HINT:
                self.muted_by, self.muted_depth = name, 1


def tokenize(html: str) -> list[Token]:
    """Tokenize a whole page, wrapping the result in a synthetic root element.

    Character references are decoded and whitespace is collapsed. An element is boilerplate if it or
    an ancestor has a boilerplate tag or ARIA role, except for section headers and wrappers of the
    main content. Class names and ids only provide hints, which are ignored on such wrappers.
    """
    tokenizer, pos = _HtmlTokenizer(), 0
    tokenizer.start("page", "")
    while tag := _MARKUP.search(html, pos):
        if pos < tag.start():
            tokenizer.add_text(html[pos : tag.start()])
        pos, name = tag.end(), (tag[2] or "").lower()
        if name in _BLOCKS and tag[1]:
            tokenizer.end(name)
        elif name in _BLOCKS:
            tokenizer.start(name, tag[3])
        elif name in _BREAKS:
            tokenizer.end_block()
        elif (
            name in _NON_RENDERED_END_PATTERNS
            and not tag[1]
            and not tag[3].endswith("/")
        ):
            pos = _NON_RENDERED_END_PATTERNS[name].search(html, pos).end()
        elif name:
            tokenizer.inline(name, bool(tag[1]), tag[3])
    tokenizer.add_text(html[pos:])
    tokenizer.end("page")
    for kind, _, element, _, _ in tokenizer.tokens:
        if kind == OPEN and element.parent:
            element.furniture |= element.parent.furniture
            element.suspicion = max(element.parent.suspicion, element.hint)
    return tokenizer.tokens
