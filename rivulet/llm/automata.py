"""Suffix automata over sequences of any hashable symbols."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """The smallest automaton that reads every substring of the added sequences, and nothing else.

    State 0 has read nothing.  ``next[s]`` maps a symbol to the following
    state, ``length[s]`` is the length of the longest string that leads to
    ``s``, and ``link[s]`` the state of its longest suffix that occurs in more
    places.  No string runs from one added sequence into the next.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]] = ()):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            self.add(sequence)

    def add(self, sequence: Iterable[Hashable]) -> None:
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _state(self, length: int, link: int, edges: dict) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, source: int, target: int, symbol: Hashable) -> int:
        """The state for strings that end at ``symbol`` after ``source``: ``target`` itself if it holds no longer ones."""
        if self.length[target] == self.length[source] + 1:
            return target
        twin = self._state(self.length[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = twin
        while source >= 0 and self.next[source].get(symbol) == target:
            self.next[source][symbol] = twin
            source = self.link[source]
        return twin

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.next[last]:
            return self._split(last, self.next[last][symbol], symbol)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, self.next[last][symbol], symbol)
        return new

    def step(self, state: int, matched: int, symbol: Hashable) -> tuple[int, int]:
        """State and length of the longest match that ends at ``symbol``, after a match of ``matched`` symbols at ``state``."""
        while state and symbol not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if symbol in self.next[state]:
            return self.next[state][symbol], matched + 1
        return 0, 0
