"""A word-level suffix automaton whose states track the first document containing their phrases."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

# Delimits passages. Words are never empty, so a match cannot cross a passage boundary.
SEPARATOR = ""


class SuffixAutomaton:
    """Recognises every contiguous word sequence in a set of passages, in linear time and space."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[str]]] = ()) -> None:
        self._moves: list[dict[str, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_docs = [0]
        self._last = 0
        for doc_id, words in passages:
            self.add(doc_id, words)

    def add(self, doc_id: int, words: Sequence[str]) -> None:
        """Append a passage. Passages must be added in ascending order of ``doc_id``."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        last = self._last
        for word in [*words, SEPARATOR]:
            state = last
            last = self._new_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                target = transitions[state][word]
                is_continuous = lengths[target] == lengths[state] + 1
                links[last] = (
                    target if is_continuous else self._split(state, word, target)
                )
        self._last = last

    def matching_statistics(
        self, words: Iterable[str], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word.

        Only documents with an id less than ``before_doc_id`` are matched.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_docs, state, length = self._first_docs, 0, 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_docs[target] < before_doc_id:
                    state, length = target, length + 1
                    break
                if state == 0:
                    break
                state = links[state]
                length = lengths[state]
            yield length

    def repeated_spans(
        self, words: Iterable[str], before_doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Merge matches of at least ``min_words`` into maximal half-open ``[start, end]`` spans."""
        spans = []
        for end, length in enumerate(self.matching_statistics(words, before_doc_id), 1):
            if length >= min_words:
                if spans and end - length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - length, end])
        return spans

    def _new_state(
        self, transitions: dict[str, int], link: int, length: int, first_doc: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        self._first_docs.append(first_doc)
        return len(self._moves) - 1

    def _split(self, state: int, word: str, target: int) -> int:
        """Clone ``target`` for its shorter phrases, which have gained a new end position."""
        transitions, links = self._moves, self._links
        clone = self._new_state(
            transitions[target].copy(),
            links[target],
            self._lengths[state] + 1,
            self._first_docs[target],
        )
        links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
