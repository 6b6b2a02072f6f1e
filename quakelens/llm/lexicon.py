"""A minimal acyclic transducer from words to token ids, in one file that tasks memory-map.

Words with equal endings share states. Each transition carries how many words
come before those behind it; the sum along a word's path is the word's number,
under which its ids are listed.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable

import numpy as np

_TYPES = ("first", "target", "before", "starts", "ids")


class _State:
    __slots__ = ("final", "edges", "words")

    def __init__(self) -> None:
        self.final, self.edges, self.words = False, [], 0

    def key(self) -> tuple:
        return self.final, tuple((label, id(state)) for label, state in self.edges)


def write_lexicon(path: str, entries: Iterable[tuple[bytes, list[int]]]) -> None:
    """Compile distinct, non-empty words and their ids into the file ``path``."""
    entries = sorted(entries)
    root, known, previous = _State(), {}, b""
    waiting: list[tuple[_State, int]] = []

    def settle(depth: int) -> None:
        # States below ``depth`` get no more transitions: equal ones are merged.
        while len(waiting) > depth:
            parent, place = waiting.pop()
            label, state = parent.edges[place]
            state.words = state.final + sum(s.words for _, s in state.edges)
            parent.edges[place] = (label, known.setdefault(state.key(), state))

    for word, _ in entries:
        shared = next((i for i, (a, b) in enumerate(zip(word, previous)) if a != b), min(len(word), len(previous)))
        settle(shared)
        state = waiting[-1][0].edges[-1][1] if waiting else root
        for label in word[shared:]:
            following = _State()
            state.edges.append((label, following))
            waiting.append((state, len(state.edges) - 1))
            state = following
        state.final, previous = True, word
    settle(0)

    states, number = [root], {id(root): 0}
    for state in states:
        for _, following in state.edges:
            if id(following) not in number:
                number[id(following)] = len(states)
                states.append(following)
    first, target, before, labels = [0], [], [], bytearray()
    for state in states:
        passed = int(state.final)
        for label, following in state.edges:
            labels.append(label)
            target.append(number[id(following)] << 1 | following.final)
            before.append(passed)
            passed += following.words
        first.append(len(target))
    starts = np.cumsum([0] + [len(ids) for _, ids in entries])
    arrays = [first, target, before, starts, [i for _, ids in entries for i in ids]]
    with open(path, "wb") as file:
        file.write(np.array([len(a) for a in arrays], np.int64).tobytes())
        for array in arrays:
            file.write(np.array(array, np.uint32).tobytes())
        file.write(labels)


class Lexicon:
    """Looks words up in a compiled file without loading it."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view, at = memoryview(self.map), 8 * len(_TYPES)
        for name, length in zip(_TYPES, view[:at].cast("q")):
            setattr(self, name, view[at:at + 4 * length].cast("I"))
            at += 4 * length
        self.labels = at

    def find(self, word: bytes) -> bytes | None:
        """The word's ids as little-endian 32-bit numbers, or None if it isn't listed."""
        first, target, before = self.first, self.target, self.before
        labels, find, state, number = self.labels, self.map.find, 1, 0
        for place in range(len(word)):
            state >>= 1
            edge = find(word[place:place + 1], labels + first[state], labels + first[state + 1]) - labels
            if edge < 0:
                return None
            number += before[edge]
            state = target[edge]
        return self.ids[self.starts[number]:self.starts[number + 1]].tobytes() if word and state & 1 else None
