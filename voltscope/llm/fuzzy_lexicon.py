"""Fuzzy matching of words against a lexicon in a single pass over their characters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

# A term ending in this wildcard is a stem and matches any suffix.
STEM_WILDCARD = "*"
# (trie node, edits used to reach it, character required to complete a pending transposition)
_NfaState = tuple[int, int, str]


class Match(NamedTuple):
    """A matched term's edit distance from the word and its index in the lexicon."""

    edits: int
    term: int


class _DfaState(NamedTuple):
    threads: frozenset[_NfaState]
    match: Match | None
    stem: Match | None
    moves: dict[str, _DfaState]


class FuzzyLexicon:
    """A fuzzy matcher built as the product of a lexicon trie and a Levenshtein automaton.

    Each DFA state holds every trie node that the input so far can reach within that node's edit
    budget. States are built lazily and cached, after which each character costs one lookup
    regardless of lexicon size. An edit is an insertion, deletion, substitution or transposition of
    adjacent characters.
    """

    def __init__(self, terms: Sequence[tuple[str, int]]) -> None:
        """Build the trie from ``(term, max_edits)`` pairs."""
        self.children: list[dict[str, int]] = [{}]
        self.budget = [max((edits for _, edits in terms), default=0)]
        self.ends: dict[int, Match] = {}
        self.stems: dict[int, Match] = {}
        for term_idx, (term, max_edits) in enumerate(terms):
            node = 0
            for char in term.removesuffix(STEM_WILDCARD):
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.budget.append(0)
                self.budget[node] = max(self.budget[node], max_edits)
            terminals = self.stems if term.endswith(STEM_WILDCARD) else self.ends
            terminals.setdefault(node, Match(max_edits, term_idx))
        self.states: dict[tuple[frozenset[_NfaState], Match | None], _DfaState] = {}
        self.start = self._state([(0, 0, "")], None)

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, breaking ties by lexicon order."""
        state = self.start
        for char in word:
            if char not in state.moves:
                state.moves[char] = self._state(
                    self._advance(state.threads, char), state.stem
                )
            state = state.moves[char]
            if not state.threads:
                break
        return state.match

    def _advance(
        self, nfa_states: Iterable[_NfaState], char: str
    ) -> Iterable[_NfaState]:
        for node, edits, pending_char in nfa_states:
            if pending_char:
                if pending_char == char:
                    yield node, edits, ""
                continue
            if char in self.children[node]:
                yield self.children[node][char], edits, ""
            if edits < self.budget[node]:
                yield node, edits + 1, ""
                for expected, child in self.children[node].items():
                    yield child, edits + 1, ""
                    if char in self.children[child]:
                        yield self.children[child][char], edits + 1, expected

    def _state(self, nfa_states: Iterable[_NfaState], stem: Match | None) -> _DfaState:
        """Return the DFA state for the epsilon closure of ``nfa_states`` under deletions.

        Keeps the minimum edit count for each node and the best stem match.
        """
        min_edits: dict[tuple[int, str], int] = {}
        stack = list(nfa_states)
        while stack:
            node, edits, pending_char = stack.pop()
            if edits < min_edits.get((node, pending_char), self.budget[node] + 1):
                min_edits[node, pending_char] = edits
                if not pending_char and edits < self.budget[node]:
                    stack += (
                        (child, edits + 1, "") for child in self.children[node].values()
                    )
        active_states = frozenset(
            (node, edits, pending_char)
            for (node, pending_char), edits in min_edits.items()
        )
        stem = _find_closest_match(active_states, self.stems, stem)
        state = _DfaState(
            active_states, _find_closest_match(active_states, self.ends, stem), stem, {}
        )
        return self.states.setdefault((active_states, stem), state)


def _find_closest_match(
    nfa_states: Iterable[_NfaState], terminals: Mapping[int, Match], best: Match | None
) -> Match | None:
    for node, edits, pending_char in nfa_states:
        if not pending_char and node in terminals and edits <= terminals[node].edits:
            match = Match(edits, terminals[node].term)
            best = min(best or match, match)
    return best
