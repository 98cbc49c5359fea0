"""A generalized suffix automaton that accepts every token substring of a set of templates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., 1985), restarting at the root for each template.

    Each state represents the substrings that share the same end positions. Its suffix link points
    to the state of their longest suffix that has a larger set of end positions.
    """

    def __init__(self, templates: Iterable[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for template in templates:
            state = _ROOT
            for token in template:
                state = self._extend(state, token)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest matching substring ending at each token."""
        state, length = _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield length, state

    def suffix_states(self, state: int, min_length: int) -> Iterator[int]:
        """Yield `state` and its suffix-link ancestors whose longest substring reaches `min_length`."""
        while state != _ROOT and self._longest[state] >= min_length:
            yield state
            state = self._link[state]

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state({}, _ROOT, self._longest[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning if needed."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
