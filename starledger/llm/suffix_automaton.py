"""A word-level suffix automaton with occurrence counts, for finding repeated substrings.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985). It has at
most two states per word, and construction and traversal take linear time.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

Span = tuple[int, int]


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix links, longest substring lengths and occurrence counts."""

    moves: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]
    counts: list[int]

    @classmethod
    def of(cls, texts: Iterable[tuple[Sequence[bytes], int]]) -> SuffixAutomaton:
        """Build an automaton from ``(words, copies)`` pairs. Matches never span multiple texts."""
        automaton = cls([{}], [-1], [0], [0])
        last_state = 0
        for separator, (words, copies) in enumerate(texts):
            for word in (*words, separator):
                last_state = automaton._extend(last_state, word, copies)
        _, links, lengths, counts = automaton
        for state in sorted(
            range(1, len(links)), key=lengths.__getitem__, reverse=True
        ):
            counts[links[state]] += counts[state]
        return automaton

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word that occurs at least twice."""
        transitions, links, lengths, counts = self
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            while state and counts[state] < 2:
                state = links[state]
                match_length = lengths[state]
            yield match_length

    def repeated_spans(self, words: Iterable[bytes], min_words: int) -> list[Span]:
        """Return maximal ``[start, end)`` spans covered by repeats of ``min_words`` or more."""
        statistics = enumerate(self.matching_statistics(words), start=1)
        return merged(
            (end - length, end) for end, length in statistics if length >= min_words
        )

    def _extend(self, last_state: int, word: Hashable, copies: int) -> int:
        transitions, links, lengths, _ = self
        new_state = self._add({}, 0, lengths[last_state] + 1, copies)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state < 0:
            return new_state
        links[new_state] = target = transitions[state][word]
        if lengths[target] > lengths[state] + 1:
            clone = self._add(
                transitions[target].copy(), links[target], lengths[state] + 1, 0
            )
            links[new_state] = links[target] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        return new_state

    def _add(
        self, transitions: dict[Hashable, int], link: int, length: int, count: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        self.counts.append(count)
        return len(self.links) - 1


def merged(spans: Iterable[Sequence[int]]) -> list[Span]:
    """Merge overlapping or adjacent ``[start, end)`` spans. The input must be sorted by start."""
    result: list[Span] = []
    for start, end in spans:
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result
