"""A minimal acyclic transducer from words to token ids, in one flat file.

Words that share a beginning share its path, words that share an ending share its
states. Every arc carries a number, and the numbers along a word's path add up to
the word's place in sorted order, which leads to its ids. The file is an array of
little-endian 32-bit integers, so workers map it into memory instead of loading it.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

LABELS = 256


class _State:
    __slots__ = ("arcs", "final")

    def __init__(self):
        self.arcs: dict[int, _State] = {}
        self.final = False

    def signature(self) -> tuple:
        """Equal for states with the same endings, once the states below are shared."""
        return self.final, tuple((label, id(state)) for label, state in self.arcs.items())


def _automaton(words: list[bytes]) -> _State:
    """The smallest automaton for sorted, distinct words."""
    root, shared, path = _State(), {}, []

    def settle(depth: int) -> None:
        while len(path) > depth:
            parent, label, state = path.pop()
            parent.arcs[label] = shared.setdefault(state.signature(), state)

    previous = b""
    for word in words:
        common = 0
        while common < min(len(word), len(previous)) and word[common] == previous[common]:
            common += 1
        settle(common)
        state = path[-1][2] if path else root
        for label in word[common:]:
            state.arcs[label] = below = _State()
            path.append((state, label, below))
            state = below
        state.final = True
        previous = word
    settle(0)
    return root


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """The file for ``entries``: word -> ids."""
    by_word = sorted((word.encode("utf-8"), ids) for word, ids in entries.items())
    root = _automaton([word for word, _ in by_word])
    order, number, size = [root], {id(root): 0}, {}
    for state in order:
        for below in state.arcs.values():
            if id(below) not in number:
                number[id(below)] = len(order)
                order.append(below)

    def words_below(state: _State) -> int:
        if id(state) not in size:
            size[id(state)] = state.final + sum(map(words_below, state.arcs.values()))
        return size[id(state)]

    keys, targets, outputs = [], [], []
    for state in order:
        passed = int(state.final)
        for label, below in sorted(state.arcs.items()):
            keys.append(number[id(state)] * LABELS + label)
            targets.append(number[id(below)])
            outputs.append(passed)
            passed += words_below(below)
    ends = np.cumsum([0, *(len(ids) for _, ids in by_word)])
    parts = [keys, targets, outputs, [state.final for state in order], ends, [i for _, ids in by_word for i in ids]]
    return np.concatenate([[len(part) for part in parts], *parts]).astype("<i4").tobytes()


class Lexicon:
    """Looks words up in a compiled file, which stays on disk until it is read."""

    def __init__(self, path: str):
        data = memoryview(np.memmap(path, "<i4", "r"))
        sizes, at, parts = data[:6].tolist(), 6, []
        for size in sizes:
            parts.append(data[at : at + size])
            at += size
        self.keys, self.targets, self.outputs, self.final, self.ends, self.ids = parts

    def find(self, word: str) -> list[int] | None:
        """The ids of a word, or None if the lexicon hasn't got it."""
        state = place = 0
        for label in word.encode("utf-8"):
            key = state * LABELS + label
            arc = bisect_left(self.keys, key)
            if arc == len(self.keys) or self.keys[arc] != key:
                return None
            state, place = self.targets[arc], place + self.outputs[arc]
        return self.ids[self.ends[place] : self.ends[place + 1]].tolist() if self.final[state] else None
