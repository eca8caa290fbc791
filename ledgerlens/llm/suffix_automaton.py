"""A generalised suffix automaton over the words of several texts.

Each state stands for the stretches of words that end at the same places of the texts. Reading a
document word by word keeps the longest stretch that ends at the current word and occurs in a text.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence


class SuffixAutomaton:
    """``steps``, ``links`` and ``lengths`` by state; state 0 is the empty stretch.

    ``ends`` maps a state whose longest stretch has at least ``least`` words to every place where its
    stretches end, as pairs of text number and words up to there.
    """

    def __init__(self, texts: Sequence[Sequence[Hashable]], least: int = 1):
        self.steps: list[dict] = [{}]
        self.links, self.lengths = [-1], [0]
        self.ends: dict[int, list[tuple[int, int]]] = {}
        for number, text in enumerate(texts):
            state = 0
            for word in text:
                state = self._add(state, word)
        for number, text in enumerate(texts):
            state = 0
            for place, word in enumerate(text, 1):
                holder = state = self.steps[state][word]
                while self.lengths[holder] >= max(1, least):
                    self.ends.setdefault(holder, []).append((number, place))
                    holder = self.links[holder]

    def _new(self, length: int, link: int, steps: dict) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def _split(self, state: int, word: Hashable) -> int:
        """The state that the step leads to, made to have no stretch longer than the step's own."""
        target = self.steps[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._new(self.lengths[state] + 1, self.links[target], dict(self.steps[target]))
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def _add(self, last: int, word: Hashable) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        made = self._new(self.lengths[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = made
            last = self.links[last]
        if last >= 0:
            self.links[made] = self._split(last, word)
        return made

    def read(self, words: Sequence[Hashable], least: int = 1) -> Iterator[tuple[int, int, int]]:
        """The longest stretches of ``words`` that occur in a text and can't go on to the right.

        Gives state, words in the stretch, and words up to its end, for those of ``least`` or more.
        """
        steps, links, lengths = self.steps, self.links, self.lengths
        state = length = 0
        for place, word in enumerate(words):
            while (step := steps[state].get(word)) is None and state:
                if length >= least:
                    yield state, length, place
                state = links[state]
                length = lengths[state]
            if step is not None:
                state, length = step, length + 1
        if length >= least:
            yield state, length, len(words)
