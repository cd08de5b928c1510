"""An Aho-Corasick automaton over word ids, stored in flat arrays at 16 bytes per state.

States are numbered breadth-first, so their incoming edges are already sorted and a transition is a binary search.
No pattern is longer than ``depth``, so the current state depends only on the last ``depth`` words. A long input is
therefore split into lanes that overlap enough to cover that context, and all lanes advance in one vectorized step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

LANE_DEPTHS = 12


class Automaton(NamedTuple):
    """Aho-Corasick automaton. State 0 is the root, and depth-1 state ids equal their symbols. No pattern uses symbol 0.

    Attributes:
        edges: each state's incoming edge, encoded as ``parent * n_symbols + symbol``, followed by a sentinel.
        fail: each state's failure link, which points to the state of its longest proper suffix.
        output: the longest pattern that ends at each state. Pattern ids start at 1, and 0 means no match.
        shorter: for each pattern, the longest pattern that is a proper suffix of it.
        lengths: the length of each pattern.
    """

    n_symbols: int
    depth: int
    edges: np.ndarray
    fail: np.ndarray
    output: np.ndarray
    shorter: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[Automaton, np.ndarray]:
        """Return an automaton for non-empty slices of ``symbols``, and their pattern ids. Equal slices share an id."""
        n_symbols = int(symbols.max(initial=0)) + 1
        depth = int(lengths.max(initial=1))
        levels = [np.arange(n_symbols)]
        bounds = [n_symbols]
        states = symbols[starts].astype(np.int64)
        for offset in range(1, depth):
            active = np.flatnonzero(lengths > offset)
            edges, idx = np.unique(
                states[active] * n_symbols + symbols[starts[active] + offset],
                return_inverse=True,
            )
            states[active] = bounds[-1] + idx
            levels.append(edges)
            bounds.append(bounds[-1] + len(edges))

        terminals, first_idx, patterns = np.unique(
            states, return_index=True, return_inverse=True
        )
        edges = np.concatenate([*levels, [np.iinfo(np.int64).max]])
        (fail, output), suffixes = np.zeros((2, bounds[-1]), np.int32), np.zeros(
            len(terminals) + 1, np.int32
        )
        automaton = cls(
            n_symbols,
            depth,
            edges,
            fail,
            output,
            suffixes,
            np.r_[0, lengths[first_idx]].astype(np.int32),
        )
        output[terminals] = np.arange(1, len(terminals) + 1)
        for level in map(slice, bounds, bounds[1:]):
            parents, edge_symbols = np.divmod(edges[level], n_symbols)
            fail[level] = automaton.step(fail[parents], edge_symbols)
            output[level] = np.where(
                output[level] > 0, output[level], output[fail[level]]
            )
        suffixes[1:] = output[fail[terminals]]
        return automaton, patterns + 1

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol pair, following failure links as needed."""
        next_states = symbols.astype(np.int32)
        pending = np.flatnonzero((states > 0) & (symbols > 0))
        states = states[pending]
        while pending.size:
            edge_keys = states.astype(np.int64) * self.n_symbols + symbols[pending]
            children = np.searchsorted(self.edges, edge_keys)
            found = self.edges[children] == edge_keys
            next_states[pending[found]] = children[found]
            states = np.where(found, 0, self.fail[states])
            pending = pending[states > 0]
            states = states[states > 0]
        return next_states

    def scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the id of the longest pattern that ends at each position, or 0 if there is none."""
        overlap = self.depth - 1
        stride = LANE_DEPTHS * self.depth
        padded = np.pad(symbols, (overlap, stride - len(symbols) % stride))
        steps = sliding_window_view(padded, overlap + stride)[::stride].T.copy()
        for i in range(1, len(steps)):
            steps[i] = self.step(steps[i - 1], steps[i])
        return self.output[steps[overlap:].T.ravel()[: len(symbols)]]

    def with_suffixes(self, patterns: np.ndarray) -> np.ndarray:
        """Return the distinct ids of the given patterns and of all patterns that are suffixes of them."""
        matches = [np.unique(patterns)]
        while matches[-1].size:
            matches.append(np.setdiff1d(self.shorter[matches[-1]], [0]))
        return np.unique(np.concatenate(matches))
