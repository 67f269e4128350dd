"""A generalised suffix automaton (Blumer et al., 1985) that recognises every substring of a set of word sequences."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """A suffix automaton over sequences of word ids, with fewer than two states per input word.

    Each state represents the substrings that share the same set of end positions. Its suffix link points to the state
    of their longest suffix with a larger set of end positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links: list[int | None] = [None]
        self._longest = [0]
        end_positions = []
        for sequence_index, sequence in enumerate(sequences):
            state = _ROOT
            for length, word in enumerate(sequence, start=1):
                state = self._extend(state, word)
                end_positions.append((state, sequence_index, length))
        self._places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_index, length in end_positions:
            while state != _ROOT:
                self._places[state].append((sequence_index, length))
                state = self._links[state]

    def matching_statistics(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the length and state of the longest substring ending there that occurs in any sequence."""
        state, length = _ROOT, 0
        for word in words:
            while state != _ROOT and word not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if word in self._moves[state]:
                state = self._moves[state][word]
                length = length + 1
            yield length, state

    def places(self, state: int, length: int) -> list[tuple[int, int]]:
        """Return the occurrences of a match's last ``length`` words as (sequence index, exclusive end offset) pairs."""
        while self._longest[self._links[state]] >= length:
            state = self._links[state]
        return self._places[state]

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._direct_successor(last, word)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        state = last
        while state is not None and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state is not None:
            self._links[new_state] = self._direct_successor(state, word)
        return new_state

    def _direct_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the successor if needed."""
        successor = self._moves[state][word]
        if self._longest[successor] == self._longest[state] + 1:
            return successor
        clone = self._add_state(
            dict(self._moves[successor]),
            self._links[successor],
            self._longest[state] + 1,
        )
        self._links[successor] = clone
        while state is not None and self._moves[state].get(word) == successor:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
