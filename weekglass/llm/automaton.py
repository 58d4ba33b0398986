"""A word-level suffix automaton that tracks the earliest document containing each word sequence."""

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the added passages, in space and time linear in their length.

    Passages must be added in ascending document id order. Each state then stores the smallest id of any
    document containing its sequences, so a single automaton can answer queries for any upper bound on the id.
    """

    def __init__(self) -> None:
        self._moves: list[dict] = [{}]
        self._suffix = [-1]
        self._longest = [0]
        self._first_holder: list[int | None] = [None]
        self._last = 0

    def __len__(self) -> int:
        """Return the number of words added, plus one separator per passage."""
        return self._longest[self._last]

    def add(self, words: Sequence[bytes], doc_id: int) -> None:
        """Append a passage, followed by a separator that cannot match any word."""
        transitions = self._moves
        suffix_links = self._suffix
        max_lengths = self._longest
        first_doc_ids = self._first_holder
        last = self._last
        for word in (*words, None):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            first_doc_ids.append(doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state >= 0:
                target = transitions[state][word]
                suffix_links[last] = (
                    target
                    if max_lengths[target] == max_lengths[state] + 1
                    else self._split(state, word)
                )
        self._last = last

    def matching_statistics(
        self, words: Sequence[bytes], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with ids below `before_doc_id`."""
        transitions = self._moves
        suffix_links = self._suffix
        max_lengths = self._longest
        first_doc_ids = self._first_holder
        state = length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None or first_doc_ids[
                target
            ] >= before_doc_id:
                if not state:
                    break
                state = suffix_links[state]
                length = max_lengths[state]
            else:
                state, length = target, length + 1
            yield length

    def _split(self, state: int, word: bytes | None) -> int:
        """Clone the state reached via `word` to split off its shorter sequences, since only those recur here."""
        target = self._moves[state][word]
        clone = len(self._moves)
        self._moves.append(self._moves[target].copy())
        self._suffix.append(self._suffix[target])
        self._longest.append(self._longest[state] + 1)
        self._first_holder.append(self._first_holder[target])
        self._suffix[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._suffix[state]
        return clone
