"""A compressed trie of sets with a global key order, for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from eventmart.llm.shingles import JaccardThreshold

# Probes are batched so that each traversal's key-by-probe membership matrix has at most this many cells.
_TABLE_CELLS = 1 << 24


@dataclass
class _Node:
    """A run of keys shared by every set in the subtree. A non-branching path is compressed into a single node."""

    label: np.ndarray
    smallest_size: int
    longest_rest: int
    ending: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A trie of one or more sets, given as sorted keys. A set's size may include keys omitted as unique to that set."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._sizes = sizes
        self._keys, key_indices = np.unique(np.concatenate(sets), return_inverse=True)
        self._root = self._grow(
            np.split(key_indices, np.cumsum(list(map(len, sets)))[:-1])
        )
        self.nodes_visited = 0

    def similar(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: JaccardThreshold,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indices of stored sets, each with the indices of the probes whose similarity meets the threshold."""
        batch_size = max(1, _TABLE_CELLS // len(self._keys))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_index, matches in self._walk(
                probes[batch], sizes[batch], threshold
            ):
                yield set_index, matches + start

    def _grow(self, paths: list[np.ndarray]) -> _Node:
        """Build the trie and return its root.

        Once sorted, a subtree's paths form a contiguous range, which splits where adjacent paths have the shortest
        common prefix.
        """
        order = sorted(
            range(len(paths)), key=lambda index: paths[index].astype(">u4").tobytes()
        )
        paths, sizes = [paths[index] for index in order], self._sizes[order].tolist()
        lengths = list(map(len, paths))
        prefix_lengths = [
            _common_prefix_length(left, right) for left, right in pairwise(paths)
        ]
        roots: list[_Node] = []
        stack = [(roots, 0, len(paths), 0)]
        while stack:
            siblings, low, high, parent_depth = stack.pop()
            depth = min(prefix_lengths[low : high - 1], default=lengths[low])
            node = _Node(
                paths[low][parent_depth:depth],
                min(sizes[low:high]),
                max(lengths[low:high]) - depth,
            )
            siblings.append(node)
            split_points = [
                index + 1
                for index in range(low, high - 1)
                if prefix_lengths[index] == depth
            ]
            for start, stop in pairwise([low, *split_points, high]):
                if lengths[start] == depth:
                    node.ending.append(order[start])
                else:
                    stack.append((node.children, start, stop, depth))
        return roots[0]

    def _walk(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: JaccardThreshold,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie with a batch of probes, counting each node's overlap once for its whole subtree.

        A subtree is pruned for a probe when even the maximum possible overlap would miss the threshold for its
        smallest set. That maximum is bounded by the probe's remaining keys and by the longest remaining path.
        """
        n_keys = len(self._keys)
        probe_keys = np.concatenate(probes)
        key_indices = np.minimum(np.searchsorted(self._keys, probe_keys), n_keys - 1)
        in_trie = self._keys[key_indices] == probe_keys
        key_indices = key_indices[in_trie]
        probe_indices = np.repeat(np.arange(len(probes)), list(map(len, probes)))[
            in_trie
        ]
        membership = np.zeros((n_keys, len(probes)), bool)
        membership[key_indices, probe_indices] = True
        flat_indices = probe_indices * n_keys + key_indices
        end_offsets = np.cumsum(np.bincount(probe_indices, minlength=len(probes)))

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            self.nodes_visited += 1
            overlap = overlap + membership[node.label].take(active, axis=1).sum(axis=0)
            next_key = node.label[-1] + 1 if len(node.label) else 0
            max_remaining = np.minimum(
                end_offsets[active]
                - np.searchsorted(flat_indices, active * n_keys + next_key),
                node.longest_rest,
            )
            can_match = threshold.reached(
                overlap + max_remaining, sizes[active] + node.smallest_size
            )
            active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for set_index in node.ending:
                    yield set_index, active[
                        threshold.reached(
                            overlap, sizes[active] + self._sizes[set_index]
                        )
                    ]
                stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
