"""A Huffman tree over tokens for hierarchical softmax (Morin and Bengio, 2005; Mikolov et al., 2013).

A token's probability is the product of the branch probabilities along its path, with a small softmax at each node.
Frequent tokens have short paths, so prediction cost scales with entropy rather than vocabulary size.
"""

import heapq
from typing import NamedTuple

import numpy as np

from tamiz.llm.kernels.arrays import sizes_to_offsets, find_run_starts, ragged_indices

# Each node's branch choices are packed into tiles of this size, so one batched matrix product covers all nodes.
_TILE_SIZE = 16


class BranchChoices(NamedTuple):
    """Branch choices along the paths of a token batch, packed into tiles. `nodes` holds each tile's node, ascending.

    `tokens` maps each tile slot to the token's index in the batch; -1 pads a node's last tile.
    """

    nodes: np.ndarray
    tokens: np.ndarray
    branches: np.ndarray


class TokenTree:
    """An n-ary Huffman tree. `masses` holds the frequency of each branch of each node, or 0 for unused branches."""

    def __init__(
        self, frequencies: np.ndarray, groups: np.ndarray, fan_out: int
    ) -> None:
        """Build the tree, dividing the root's branches among groups so the root choice determines a token's group."""
        self._fan_out = fan_out
        self._n_tokens = len(frequencies)
        nodes: list[list[tuple[float, int]]] = []
        group_tokens = [np.flatnonzero(groups == group) for group in np.unique(groups)]
        cumulative_quotas = np.cumsum(
            [frequencies[tokens].sum() for tokens in group_tokens]
        ) * (fan_out - len(group_tokens))
        root = []
        for tokens, n_branches in zip(
            group_tokens, 1 + np.diff(cumulative_quotas.round().astype(int), prepend=0)
        ):
            root += self._merged(
                list(zip(frequencies[tokens].tolist(), tokens.tolist())),
                n_branches,
                nodes,
            )
        nodes.append(root)

        self.masses = np.zeros((len(nodes), fan_out))
        parents = np.full(len(frequencies) + len(nodes), -1)
        for node_id, children in enumerate(nodes):
            self.masses[node_id, : len(children)], child_ids = zip(*children)
            parents[list(child_ids)] = node_id * fan_out + np.arange(len(children))
        ancestors = [parents[: len(frequencies)]]
        while (has_parent := ancestors[-1] >= 0).any():
            ancestors.append(
                np.where(
                    has_parent, parents[len(frequencies) + ancestors[-1] // fan_out], -1
                )
            )
        paths = np.column_stack(ancestors)
        self._steps = paths[paths >= 0].astype(np.min_scalar_type(self.masses.size))
        self._depths = (paths >= 0).sum(axis=1)
        self._starts = sizes_to_offsets(self._depths)

    def _merged(
        self, heap: list[tuple[float, int]], n_trees: int, nodes: list[list]
    ) -> list[tuple[float, int]]:
        """Merge the least frequent trees until at most `n_trees` remain, appending each new parent to `nodes`.

        Only the first new node may have fewer than `fan_out` children.
        """
        heapq.heapify(heap)
        while len(heap) > n_trees:
            nodes.append(
                [
                    heapq.heappop(heap)
                    for _ in range((len(heap) - n_trees - 1) % (self._fan_out - 1) + 2)
                ]
            )
            heapq.heappush(
                heap,
                (sum(mass for mass, _ in nodes[-1]), self._n_tokens + len(nodes) - 1),
            )
        return heap

    def path(self, token: int) -> list[tuple[int, int]]:
        """Return the (node, branch) pairs on a token's path, from leaf to root."""
        return [
            divmod(step, self._fan_out)
            for step in self._steps[self._starts[token] : self._starts[token + 1]]
        ]

    def first_choices(self, tokens: np.ndarray) -> BranchChoices:
        """Return the root branch choice of each token as a single tile."""
        root, branches = np.divmod(
            self._steps.take(self._starts[1:].take(tokens) - 1), self._fan_out
        )
        return BranchChoices(root[:1], np.arange(len(tokens))[None], branches[None])

    def later_choices(self, tokens: np.ndarray) -> BranchChoices:
        """Return all non-root branch choices on the paths of the given tokens."""
        token_idx, level = ragged_indices(self._depths.take(tokens) - 1)
        steps = self._steps.take(self._starts.take(tokens).take(token_idx) + level)
        order = steps.argsort(kind="stable")
        nodes, branches = np.divmod(steps.take(order), self._fan_out)
        starts = find_run_starts(nodes)
        sizes = np.diff(starts, append=len(nodes))
        n_tiles = -(-sizes // _TILE_SIZE)
        slots = np.arange(len(nodes)) + np.repeat(
            _TILE_SIZE * sizes_to_offsets(n_tiles)[:-1] - starts, sizes
        )
        tiled = BranchChoices(
            np.repeat(nodes[starts], n_tiles),
            *(np.full((n_tiles.sum(), _TILE_SIZE), fill) for fill in (-1, 0)),
        )
        tiled.tokens.ravel()[slots], tiled.branches.ravel()[slots] = (
            token_idx.take(order),
            branches,
        )
        return tiled
