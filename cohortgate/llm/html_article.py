"""Select an article's content once the template has identified the role that holds its body.

The article is the ``<article>`` enclosing the body, or else spans from the headline to the end of
the body's container. Everything in that span is kept, including template text, links and code,
unless it is clearly boilerplate. Boilerplate is any of:

- a boilerplate tag or role, or a class name that strongly indicates boilerplate;
- a weaker class name hint, combined with text the host repeats, high link density, or records;
- a *box* outside the main text flow, with a repeated message or with records such as comments;
- outside an ``<article>``, repeated text before the first page-specific block or after the last.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

from cohortgate.llm.html_tokens import (
    HEADINGS,
    OPEN,
    STRONG_HINT,
    TEXT,
    TEXT_BLOCKS,
    Element,
    Token,
)

# Text with a higher fraction of its characters in links is treated as a link list.
_MAX_LINK_DENSITY = 0.8
# A role holds repeated text if its distinct-text ratio is this many times lower than the body's.
_STALE_FACTOR = 2
# Repeated text with fewer words is treated as a label or value rather than a message.
_MIN_MESSAGE_WORDS = 5
# Containers that continue the main text flow, and tags that indicate authored content.
_FLOW_TAGS = frozenset(
    "article details header hgroup main section tbody td tfoot th thead tr".split()
)
_CONTENT_TAGS = frozenset("dl figure pre table".split())
_PAGE_ROOT_TAGS = ("body", "page")


class RoleTextStats(NamedTuple):
    """A role's page count and character counts on a host: total, distinct and distinct non-link."""

    pages: int
    chars: int
    distinct_chars: int
    fresh_chars: int


def find_container(element: Element) -> Element:
    """Return the nearest layout container: the element itself or one of its ancestors."""
    while element.name in TEXT_BLOCKS:
        element = element.parent
    return element


def _is_link_heavy(texts: list[Token]) -> bool:
    return (
        sum(text.link_chars - _MAX_LINK_DENSITY * len(text.text) for text in texts) > 0
    )


class Article:
    """An article whose body has the role ``body_role`` and is inside ``container``.

    ``roles`` holds the host's text statistics per role. ``is_template`` checks whether the text at
    a token index is template text, and ``repeats`` checks whether a role's equivalence class occurs
    more than once on any page.
    """

    def __init__(
        self,
        tokens: list[Token],
        container: Element,
        body_role: int,
        roles: Mapping[int, RoleTextStats],
        is_template: Callable[[int], bool],
        repeats: Callable[[int], bool],
    ):
        self._tokens = tokens
        self._roles = roles
        self._body_role = body_role
        self._is_template = is_template
        self._repeats = repeats
        self._body = [
            index
            for index, token in enumerate(tokens)
            if token.kind == TEXT and token.element.role == body_role
        ]
        self._uses = Counter(token.key for token in tokens if token.kind == OPEN)
        while container.name == "section" and self._is_repeated(container):
            container = container.parent
        article = container
        while article and article.name != "article":
            article = article.parent
        self._is_declared = article is not None
        self._container = article or container
        self._headline = None if article else self._find_headline()

    def blocks(self) -> list[str]:
        """Return the article's text blocks in document order, with boilerplate removed."""
        indices, hinted, boxes = self._grouped()
        dropped = set()
        for groups, is_boilerplate in (
            (hinted, self._hint_holds),
            (boxes, self._is_foreign),
        ):
            for element, group_indices in groups.items():
                if is_boilerplate(element, group_indices):
                    dropped.update(group_indices)
        retained = [index for index in indices if index not in dropped]
        if not self._is_declared:
            content_indices = [
                index
                for index in retained
                if not self._is_stale(index) or self._is_authored(index)
            ]
            retained = [
                index
                for index in retained
                if content_indices
                and content_indices[0] <= index <= content_indices[-1]
            ]
        return [self._tokens[index].text for index in retained]

    def _find_headline(self) -> Element | None:
        """Return the last ``<h1>`` before the body that is not the site name.

        Falls back to an ``<h2>`` just before the body's container, if both share a wrapper.
        """
        headings = [
            token
            for index, token in enumerate(self._tokens[: self._body[0]])
            if token.kind == TEXT
            and token.element.name in ("h1", "h2")
            and not self._is_stale(index)
        ]
        for _, _, element, _, _ in reversed(headings):
            # A heading in the site header counts as a title only if other pages confirm it.
            if element.name == "h1" and (
                not element.furniture or element.role in self._roles
            ):
                return element
        wrapper = self._container.parent
        if (
            not headings
            or not wrapper
            or wrapper.name in _PAGE_ROOT_TAGS
            or headings[-1].link_chars
        ):
            return None
        last_heading = headings[-1].element
        shares_wrapper = wrapper.first < last_heading.first < self._container.first
        is_content = not last_heading.suspicion and (
            not last_heading.furniture or last_heading.parent.name == "header"
        )
        return last_heading if shares_wrapper and is_content else None

    def _grouped(
        self,
    ) -> tuple[list[int], dict[Element, list[int]], dict[Element, list[int]]]:
        """Return the article's text token indices, also grouped by hinted element and by box."""
        indices = []
        hinted = defaultdict(list)
        boxes = defaultdict(list)
        # Per element, the outermost enclosing element with the strongest boilerplate hint, and the
        # outermost one outside the text flow.
        enclosing: dict[Element, tuple[Element | None, Element | None]] = {}
        for index in range(
            (self._headline or self._container).first, self._container.last
        ):
            kind, _, element, _, _ = self._tokens[index]
            if kind == OPEN and not self._holds_body(element):
                hinted_element, box = enclosing.get(element.parent, (None, None))
                if element.hint > (hinted_element.hint if hinted_element else 0):
                    hinted_element = element
                enclosing[element] = hinted_element, box or (
                    None if element.name in _FLOW_TAGS else element
                )
            elif kind == TEXT and (not element.furniture or element is self._headline):
                indices.append(index)
                hinted_element, box = enclosing.get(element, (None, None))
                if hinted_element:
                    hinted[hinted_element].append(index)
                if (
                    box
                    and box.name not in TEXT_BLOCKS
                    and box.name not in _CONTENT_TAGS
                ):
                    boxes[box].append(index)
        return indices, hinted, boxes

    def _holds_body(self, element: Element) -> bool:
        return bisect_right(self._body, element.first) < bisect_right(
            self._body, element.last
        )

    def _is_authored(self, index: int) -> bool:
        """Return whether a text in the body's container is code or a heading before the body."""
        name = self._tokens[index].element.name
        is_body_heading = name in HEADINGS and name != "h1" and index < self._body[0]
        return index > self._container.first and (is_body_heading or name == "pre")

    def _is_stale(self, index: int) -> bool:
        """Return whether a text is template text or belongs to a role with little distinct text."""
        role_stats, body_stats = map(
            self._roles.get, (self._tokens[index].element.role, self._body_role)
        )
        return self._is_template(index) or bool(
            role_stats
            and body_stats
            and role_stats.distinct_chars * body_stats.chars * _STALE_FACTOR
            <= body_stats.distinct_chars * role_stats.chars
        )

    def _hint_holds(self, element: Element, indices: list[int]) -> bool:
        texts = [self._tokens[index] for index in indices]
        if element.hint >= STRONG_HINT:
            return True
        if all(text.element.name in HEADINGS for text in texts):
            return indices[0] > self._body[-1] and all(map(self._is_stale, indices))
        page_specific_texts = [
            text for index, text in zip(indices, texts) if not self._is_stale(index)
        ]
        return (
            not page_specific_texts
            or _is_link_heavy(page_specific_texts)
            or self._has_records(element, texts)
        )

    def _within(self, root: Element) -> list[Element]:
        tokens = self._tokens[root.first : root.last]
        return [token.element for token in tokens if token.kind == OPEN]

    def _has_records(self, box: Element, texts: list[Token]) -> bool:
        """Return whether a box is or contains a repeated container and has multiple text roles."""
        containers = (
            element for element in self._within(box) if element.name not in TEXT_BLOCKS
        )
        n_roles = len({text.element.role for text in texts})
        return n_roles > 1 and any(map(self._is_repeated, containers))

    def _is_repeated(self, element: Element) -> bool:
        return self._uses[element.role] > 1 or self._repeats(element.role)

    def _is_foreign(self, box: Element, indices: list[int]) -> bool:
        """Return whether a box holds a site-wide message, or records or links after the body."""
        texts = [self._tokens[index] for index in indices]
        is_after_body = box.first > self._body[-1]
        if any(element.name in _CONTENT_TAGS for element in self._within(box)):
            return False
        if all(map(self._is_stale, indices)):
            return is_after_body or any(
                text.link_chars or text.text.count(" ") >= _MIN_MESSAGE_WORDS - 1
                for text in texts
                if text.element.name not in HEADINGS
            )
        if box.first < self._container.first:
            return _is_link_heavy(texts)
        if not is_after_body:
            return False
        # Repeated boxes that start with a subheading are sections of the article itself.
        has_subheading = (
            texts[0].element.name in ("h2", "h3") and not texts[0].link_chars
        )
        if self._has_records(box, texts) and not (
            has_subheading and self._is_repeated(box)
        ):
            return True
        return not self._is_declared and (
            _is_link_heavy(texts) or self._container.name in _PAGE_ROOT_TAGS
        )
