"""Suffix trees of symbol sequences, and the common extension of any two places in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``text``, built from left to right with suffix links (Ukkonen).

    The last symbol must occur once. ``starts`` and ``ends`` are the part of the text on the edge
    into each node, and leaves end with the text. Node 0 is the root.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.size = len(text)
        self.symbols = int(text.max()) + 1
        children, starts, ends = self._build(text.tolist(), self.symbols, len(text))
        self.starts, self.ends = np.array(starts), np.array(ends)
        edges = np.fromiter(children, np.int64, len(children))
        self.parents, self.firsts = np.divmod(edges, self.symbols)
        self.children = np.fromiter(children.values(), np.int64, len(children))

    @staticmethod
    def _build(text: list[int], symbols: int, n: int) -> tuple[dict[int, int], list[int], list[int]]:
        children: dict[int, int] = {}  # node * symbols + first symbol of the edge
        starts, ends, links = [0], [0], [0]
        # The place reached: ``length`` symbols below ``node``, on the edge that text[edge] starts.
        node = edge = length = pending = 0
        for i, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                key = node * symbols + text[edge]
                child = children.get(key)
                if child is None:
                    children[key] = len(starts)
                    reached = node
                else:
                    size = ends[child] - starts[child]
                    if length >= size:
                        node = child
                        edge += size
                        length -= size
                        continue
                    middle = starts[child] + length
                    if text[middle] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    reached = children[key] = len(starts)
                    starts.append(starts[child])
                    ends.append(middle)
                    links.append(0)
                    starts[child] = middle
                    children[reached * symbols + text[middle]] = child
                    children[reached * symbols + symbol] = len(starts)
                starts.append(i)
                ends.append(n)
                links.append(0)
                if unlinked:
                    links[unlinked] = reached
                unlinked = reached
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        return children, starts, ends

    def leaves(self, symbol_order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(suffixes in the order of the symbols' ranks, symbols that each shares with the one before it).

        The tree is toured once. Between two leaves, the tour turns round at their lowest common
        ancestor, whose depth is what the two suffixes share.
        """
        order = np.lexsort((-symbol_order[self.firsts], self.parents))  # a stack takes the last one first
        sizes = np.bincount(self.parents, minlength=len(self.starts))
        until = np.cumsum(sizes).tolist()
        sizes, children = sizes.tolist(), self.children[order].tolist()
        lengths = (self.ends - self.starts).tolist()
        suffixes, shared, waiting, depths, turn = [], [], [0], [0], 0
        while waiting:
            node, above = waiting.pop(), depths.pop()
            if node < 0:  # back at a node above, before its next child
                turn = above
                continue
            depth = above + lengths[node]
            count = sizes[node]
            if not count:
                suffixes.append(self.size - depth)
                shared.append(turn)
                continue
            below = [-1] * (2 * count - 1)
            below[::2] = children[until[node] - count : until[node]]
            waiting += below
            depths += [depth] * len(below)
        return np.array(suffixes), np.array(shared)


class CommonExtension:
    """How many symbols the suffixes at any two places share: the least value on the tour between
    their leaves, from minima over all stretches whose length is a power of two."""

    def __init__(self, suffixes: np.ndarray, shared: np.ndarray) -> None:
        self.ranks = np.empty(len(suffixes), np.int64)
        self.ranks[suffixes] = np.arange(len(suffixes))
        self.minima = [shared.astype(np.int32)]
        while 2 << len(self.minima) - 1 <= len(shared):
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Shared symbols from each place ``a`` and another place ``b`` on."""
        a, b = self.ranks[a], self.ranks[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return out
