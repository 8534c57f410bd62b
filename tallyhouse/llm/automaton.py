"""The generalised suffix automaton of Blumer et al. (1985), over arbitrary hashable symbols."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """An automaton that recognises exactly the substrings of the given sequences.

    For each state, `moves` is the transition table, `length` is the length of its longest
    substring, and `link` is the suffix link: the state of the longest suffix with more occurrences.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matching_statistics(
        self, symbols: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        state, match_length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in self.moves[state]:
                state = self.link[state]
                match_length = self.length[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                match_length = match_length + 1
            yield state, match_length

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last `length` symbols of a match that is at least that long."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.moves[last]:
            return self._exact_successor(last, symbol)
        new_state = self._new_state({}, ROOT, self.length[last] + 1)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: Hashable) -> int:
        """Return the successor state, cloning it if it also represents longer substrings."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _new_state(
        self, transitions: dict[Hashable, int], link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1
