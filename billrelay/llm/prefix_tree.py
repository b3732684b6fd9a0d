"""Exact Jaccard similarity join over a bounded number of sets, using a prefix tree.

Tokens follow a global order, and each set is encoded as a bit vector over that order. The tree branches on
64 tokens at a time, so sets with a common prefix share a path and each step costs one AND and a popcount.
All probe sets traverse the tree together. Their overlap with a path is computed once and shared by all sets in
its subtree. A probe is pruned from a subtree as soon as either has too few remaining tokens to reach the
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

# Split edges at increasing lengths, even where the tree does not branch, so probes can be pruned early.
_FIRST_EDGE_WORDS = 8
_EDGE_GROWTH = 4


@dataclass
class _Node:
    """A tree node: its incoming edge as a slice of 64-bit words, and the range of sorted sets in its subtree."""

    words: slice
    sets: slice
    children: list[_Node] = field(default_factory=list)


class SetJoin:
    """Similarity join over a flat ``tokens`` array with per-set ``offsets``. Token values define the global order."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction
    ) -> None:
        self._threshold = threshold
        self._sizes = np.diff(offsets)
        unique_tokens, token_indices, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        # A token that occurs in only one set counts toward its size but never an overlap, so it needs no bit.
        self._shared_tokens = unique_tokens[frequencies > 1]
        is_shared = frequencies[token_indices] > 1
        positions = (np.cumsum(frequencies > 1) - 1)[token_indices[is_shared]]
        set_indices = np.repeat(np.arange(len(self._sizes)), self._sizes)
        self._bits = self._bit_vectors(
            len(self._sizes), set_indices[is_shared], positions
        )
        self._left = np.zeros((len(self._bits), self._bits.shape[1] + 1), np.int32)
        np.cumsum(
            np.bitwise_count(self._bits)[:, ::-1], axis=1, out=self._left[:, -2::-1]
        )

    def _bit_vectors(
        self, n_sets: int, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        bits = np.zeros((n_sets, len(self._shared_tokens) // 64 + 1), np.uint64)
        np.add.at(
            bits,
            (rows, positions >> 6),
            np.uint64(1) << (positions & 63).astype(np.uint64),
        )
        return bits

    def links(
        self,
        indexed: np.ndarray,
        probes: np.ndarray | None = None,
        first_tokens: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each ``indexed`` set with its matching ``probes``, skipping sets that have no match.

        If ``probes`` is omitted, self-join the indexed sets and emit each pair once. If ``first_tokens`` is given,
        emit only pairs whose first common token is in it.
        """
        if not len(indexed):
            return
        indexed = indexed[
            np.argsort(
                self._bits[indexed].view(f"V{self._bits[0].nbytes}").ravel(),
                kind="stable",
            )
        ]
        rank = np.full(len(self._sizes), -1)
        rank[indexed] = np.arange(len(indexed))
        first_tokens = self._shared_tokens if first_tokens is None else first_tokens
        first_positions = np.flatnonzero(np.isin(self._shared_tokens, first_tokens))
        (first_token_mask,) = self._bit_vectors(
            1, np.zeros_like(first_positions), first_positions
        )

        probes = indexed if probes is None else probes
        stack = [(self._tree(indexed), probes, np.zeros(len(probes), np.int64))]
        while stack:
            node, probes, overlaps = stack.pop()
            subtree_sets = indexed[node.sets]
            intersection = (
                self._bits[probes, node.words] & self._bits[subtree_sets[0], node.words]
            )
            is_candidate = (rank[probes] < node.sets.stop - 1) & (
                (overlaps > 0)
                | _first_bit_is_absent_or_in(intersection, first_token_mask[node.words])
            )
            overlaps = overlaps + np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
            remaining = self._left[:, node.words.stop]
            max_overlaps = overlaps + np.minimum(
                remaining[probes], remaining[subtree_sets].max()
            )
            is_candidate &= self._reaches_threshold(
                max_overlaps, self._sizes[probes] + self._sizes[subtree_sets].min()
            )
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]
            if len(probes) and node.children:
                stack.extend((child, probes, overlaps) for child in node.children)
            elif len(probes):
                for set_index in subtree_sets.tolist():
                    is_match = self._reaches_threshold(
                        overlaps, self._sizes[probes] + self._sizes[set_index]
                    )
                    if len(
                        matches := probes[is_match & (rank[probes] < rank[set_index])]
                    ):
                        yield set_index, matches

    def _reaches_threshold(
        self, overlaps: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * self._threshold.denominator
            >= (size_sums - overlaps) * self._threshold.numerator
        )

    def _tree(self, indexed: np.ndarray) -> _Node:
        """Build a path-compressed prefix tree from sets already sorted by their bit vector words."""
        rows = self._bits[indexed]
        n_words = rows.shape[1]
        differs = rows[1:] != rows[:-1]
        common_prefix_lengths = np.where(
            differs.any(axis=1), differs.argmax(axis=1), n_words
        )

        def make_node(start: int, first: int, stop: int) -> _Node:
            prefix_len = int(
                common_prefix_lengths[first : stop - 1].min(initial=n_words)
            )
            return _Node(
                slice(start, min(prefix_len, start * _EDGE_GROWTH + _FIRST_EDGE_WORDS)),
                slice(first, stop),
            )

        root = make_node(0, 0, len(indexed))
        stack = [root]
        while stack:
            parent = stack.pop()
            depth, first, stop = parent.words.stop, parent.sets.start, parent.sets.stop
            if depth < n_words:
                splits = (
                    first
                    + 1
                    + np.flatnonzero(common_prefix_lengths[first : stop - 1] == depth)
                )
                parent.children = [
                    make_node(depth, *bounds)
                    for bounds in pairwise([first, *splits.tolist(), stop])
                ]
                stack.extend(parent.children)
        return root


def _first_bit_is_absent_or_in(
    rows: np.ndarray, allowed_mask: np.ndarray
) -> np.ndarray:
    if not rows.size:
        return np.ones(len(rows), bool)
    word_indices = (rows != 0).argmax(axis=1)
    bits = rows[np.arange(len(rows)), word_indices]
    return bits & -bits & ~allowed_mask[word_indices] == 0
