"""Matches a host's template (token equivalence classes) to a page and finds the article's slot."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from cohortgate.llm.html_article import Article, RoleTextStats, find_container
from cohortgate.llm.html_tokens import (
    CLOSE,
    COMMENTS,
    OPEN,
    STRONG_HINT,
    TEXT,
    WEAK_HINT,
    Element,
    Token,
)

# Weight of text in repeated multi-element records, such as comments and teasers.
_RECORD_WEIGHT = 0.2
# Down-weight text under a boilerplate-like class or id, especially comments, which may be very long.
_HINT_WEIGHTS = {WEAK_HINT: 0.4, STRONG_HINT: 0.4, COMMENTS: 0.05}
# Strongly hinted text is ignored if the host repeats it at least this many times on average.
_ROTATIONS = 4


@dataclass
class Nesting:
    """How equivalence classes nest on a page. A *slot* is a (class id, tokens consumed) pair.

    ``orders`` maps each well-formed class to its token order and ``parents`` to its enclosing slot.
    ``slots`` maps the index of each non-template text token to its innermost slot, and ``gates``
    maps each slot to the token that precedes it.
    """

    orders: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    parents: dict[int, tuple[int, int] | None] = field(default_factory=dict)
    slots: dict[int, tuple[int, int]] = field(default_factory=dict)
    gates: dict[tuple[int, int], Token] = field(default_factory=dict)


def resolve_nesting(tokens: list[Token], class_of: Mapping[int, int]) -> Nesting:
    """Return the nesting of the classes that are both *ordered* and *nested* on this page.

    A class is ordered if its tokens appear in the same order in every occurrence. It is nested if
    all its occurrences are fully contained in one slot of the enclosing class.
    """
    sequences = defaultdict(list)
    for token in tokens:
        if token.key in class_of:
            sequences[class_of[token.key]].append(token[:2])
    orders = {}
    for class_id, sequence in sequences.items():
        order = list(dict.fromkeys(sequence))
        if sequence == order * (len(sequence) // len(order)):
            orders[class_id] = order
    while True:
        nesting, misnested = _scan_nesting(tokens, class_of, orders)
        if not misnested:
            return nesting
        orders = {
            class_id: order
            for class_id, order in orders.items()
            if class_id not in misnested
        }


def _scan_nesting(
    tokens: list[Token], class_of: Mapping[int, int], orders: dict
) -> tuple[Nesting, set[int]]:
    nesting = Nesting(orders)
    misnested = set()
    stack = []
    positions = Counter()
    for index, token in enumerate(tokens):
        class_id = class_of.get(token.key)
        enclosing_slot = (stack[-1], positions[stack[-1]]) if stack else None
        if class_id not in orders or class_id in misnested:
            if token.kind == TEXT and enclosing_slot:
                nesting.slots[index] = enclosing_slot
            continue
        if not positions[class_id]:
            if nesting.parents.setdefault(class_id, enclosing_slot) != enclosing_slot:
                misnested.add(class_id)
                continue
            stack.append(class_id)
        while stack[-1] != class_id:
            misnested.add(stack.pop())
        positions[class_id] = (positions[class_id] + 1) % len(orders[class_id])
        nesting.gates[class_id, positions[class_id]] = token
        if not positions[class_id]:
            stack.pop()
    return nesting, misnested


class Template(NamedTuple):
    """A host's valid classes by token key, its repeating classes, and text statistics per role."""

    class_of: Mapping[int, int]
    repeating: frozenset[int]
    roles: Mapping[int, RoleTextStats]

    @classmethod
    def of_one_page(cls, tokens: list[Token]) -> Template:
        """Infer a template from one page: elements as frequent as their parent share its class."""
        counts = Counter(token.key for token in tokens if token.kind == OPEN)
        class_of: dict[int, int] = {}
        for kind, role, element, _, _ in tokens:
            if kind == OPEN:
                same_count = (
                    element.parent and counts[element.parent.role] == counts[role]
                )
                class_of[role] = class_of[element.parent.role] if same_count else role
        return cls(class_of, frozenset(role for role in counts if counts[role] > 1), {})

    def main_text(self, tokens: list[Token]) -> str:
        """Extract the article's text blocks in page order, one per line."""
        nesting = resolve_nesting(tokens, self.class_of)
        if self.class_of.get(tokens[0].key) not in nesting.orders:
            return self._by_own_structure(tokens)
        # If the page has a non-boilerplate <article>, a strongly hinted element is never the body.
        has_article = any(
            element.name == "article"
            and element.suspicion < STRONG_HINT
            and not element.furniture
            for _, _, element, _, _ in tokens
        )
        text_tokens = [
            (index, token)
            for index, token in enumerate(tokens)
            if token.kind == TEXT
            and not (
                token.element.furniture
                or has_article
                and token.element.suspicion >= STRONG_HINT
            )
        ]
        candidates = [
            (nesting.slots[index], token)
            for index, token in text_tokens
            if index in nesting.slots and not self._is_rotating(token.element)
        ]
        if not candidates:
            # An article that appears on all of the host's pages is misclassified as template text.
            is_duplicated = text_tokens and self._is_static()
            return (
                Template.of_one_page(tokens).main_text(tokens) if is_duplicated else ""
            )
        slot, body_role = self._body(nesting, candidates)
        if body_role not in self.roles and body_role not in self.class_of:
            return self._by_own_structure(tokens)
        boundary = nesting.gates[slot]
        article = Article(
            tokens,
            find_container(
                boundary.element.parent if boundary.kind == CLOSE else boundary.element
            ),
            body_role,
            self.roles,
            is_template=lambda index: index not in nesting.slots,
            repeats=lambda role: self.class_of.get(role) in self.repeating,
        )
        return "\n".join(article.blocks())

    def _by_own_structure(self, tokens: list[Token]) -> str:
        return Template.of_one_page(tokens)._replace(roles=self.roles).main_text(tokens)

    def _is_rotating(self, element: Element) -> bool:
        """Whether an element is named like furniture and shows a few texts again and again."""
        stats = element.suspicion >= STRONG_HINT and self.roles.get(element.role)
        return bool(stats) and _ROTATIONS * stats.distinct_chars <= stats.chars

    def _is_static(self) -> bool:
        return all(
            stats.fresh_chars * stats.pages <= stats.chars
            for stats in self.roles.values()
        )

    def _body(
        self, nesting: Nesting, candidates: list[tuple[tuple, Token]]
    ) -> tuple[tuple, int]:
        """Return the non-repeating slot with the most unique text per page, and its dominant role.

        Roles with too little host-level data fall back to their text length on this page.
        """
        page_chars, weights = Counter(), defaultdict(dict)
        for _, token in candidates:
            page_chars[token.element.role] += len(token.text) - token.link_chars
        slot_roles = (
            (slot, token.element.role, token.element.suspicion)
            for slot, token in candidates
        )
        for slot, role, hint in dict.fromkeys(slot_roles):
            weight = page_chars[role]
            if role in self.roles:
                weight = self.roles[role].fresh_chars / self.roles[role].pages
            weight *= _HINT_WEIGHTS.get(hint, 1)
            while slot[0] in self.repeating and nesting.parents[slot[0]]:
                is_record = len(nesting.orders[slot[0]]) > 2
                if is_record and nesting.gates[slot[0], 1].element.name != "section":
                    weight *= _RECORD_WEIGHT
                slot = nesting.parents[slot[0]]
            weights[slot][role] = weight
        slot = max(weights, key=lambda candidate: sum(weights[candidate].values()))
        return slot, max(weights[slot], key=weights[slot].get)
