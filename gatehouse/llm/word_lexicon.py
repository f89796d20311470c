"""A minimal acyclic transducer from words to runs of token ids.

Words that end alike share states, so tens of thousands fit in a few hundred kilobytes. An edge
adds the number of words passed over; the sum along a word is its place in the sorted list, which
points at its ids. The arrays are saved in one file that every process maps into memory.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class WordLexicon:
    """Look-up over the arrays of :func:`build`, for many words at once."""

    def __init__(self, path: str):
        flat = np.load(path, mmap_mode="r")
        sizes = flat[:4]
        cuts = np.cumsum(np.append(4, [sizes[0], sizes[0], sizes[0], sizes[1], sizes[2], sizes[3]]))
        self.keys, self.targets, self.skipped, self.final, self.offsets, self.ids = (flat[a:b] for a, b in zip(cuts[:-1], cuts[1:]))

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Place of each word in the lexicon, -1 if absent; word i is data[starts[i]:][:lengths[i]]."""
        place, state = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        result = np.full(len(starts), -1, np.int64)
        live, depth = np.flatnonzero(lengths > 0), 0
        while len(live):
            wanted = state[live] << 8 | data[starts[live] + depth]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[edge] == wanted
            live, edge, depth = live[known], edge[known], depth + 1
            place[live] += self.skipped[edge]
            state[live] = self.targets[edge]
            over = lengths[live] == depth
            ended = live[over]
            result[ended] = np.where(self.final[state[ended]] == 1, place[ended], -1)
            live = live[~over]
        return result

    def run(self, place: int) -> np.ndarray:
        return self.ids[self.offsets[place] : self.offsets[place + 1]]


def build(words: Iterable[tuple[bytes, Iterable[int]]], path: str) -> None:
    """Compile (word, ids) pairs, words distinct and not empty, and save the arrays at ``path``.

    States are made in the order of the sorted words; when a word leaves the path of the one before
    it, the states behind are final and merged with equal ones.
    """
    pairs = sorted((w, list(ids)) for w, ids in words)
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    # The path of the last word: of each state, whether a word ends there and its finished edges.
    path_states: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path_states) > depth + 1:
            ends, edges = path_states.pop()
            signature = (ends, tuple(edges))
            if signature not in known:
                known[signature] = len(states)
                states.append(signature)
            path_states[-1][1].append((last[len(path_states) - 1], known[signature]))

    for word, _ in pairs:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        path_states.extend([False, []] for _ in word[shared:])
        path_states[-1][0] = True
        last = word
    close(0)
    states.append((path_states[0][0], tuple(path_states[0][1])))

    # Targets were finished before their sources, so words below each state add up in one pass.
    below = np.zeros(len(states), np.int64)
    keys, targets, skipped = [], [], []
    number = lambda s: len(states) - 1 - s  # the root becomes state 0
    for s, (ends, edges) in enumerate(states):
        total = int(ends)
        for byte, target in edges:
            keys.append(number(s) << 8 | byte)
            targets.append(number(target))
            skipped.append(total)
            total += below[target]
        below[s] = total
    order = np.argsort(keys)
    final = [int(ends) for ends, _ in reversed(states)]
    offsets = np.cumsum([0, *[len(ids) for _, ids in pairs]])
    ids = [i for _, run in pairs for i in run]
    arrays = [np.array(keys, np.int64)[order], np.array(targets, np.int64)[order], np.array(skipped, np.int64)[order], final, offsets, ids]
    sizes = [len(keys), len(final), len(offsets), len(ids)]
    np.save(path, np.concatenate([np.asarray(a, np.int64) for a in [sizes, *arrays]]))
