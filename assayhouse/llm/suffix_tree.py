"""A subtree of a sparse word-level suffix tree, small enough to fit in a task's memory."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Subtree:
    """A compacted trie stored as its sorted leaves and their longest common prefix (LCP) array.

    ``branch_depths[i]`` is the depth of the lowest common ancestor of leaves ``i - 1`` and ``i``. The leaves
    under an internal node therefore form a contiguous range with no branch shallower than that node.
    """

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = 1
    ) -> "Subtree":
        """Build the trie of the strings at ``starts``. ``symbols`` must be positive; ``step=-1`` reads backwards."""
        depths = np.arange(lengths.max() + 1)
        paths = symbols.take(starts[:, None] + step * depths, mode="clip") * (
            depths < lengths[:, None]
        )
        leaves = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        sorted_paths = paths[leaves]
        has_branched = (sorted_paths[1:] != sorted_paths[:-1]) | (sorted_paths[1:] == 0)
        return cls(leaves, np.concatenate(([0], has_branched.argmax(axis=1))))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each string, the id of the shallowest node on its path that is at least ``depth`` deep."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth)
        return node_ids


def find_repeated_windows(
    symbols: np.ndarray,
    starts: np.ndarray,
    n_before: np.ndarray,
    n_after: np.ndarray,
    doc_ids: np.ndarray,
    window_size: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find the windows of ``window_size`` symbols around ``starts`` that also occur in an earlier document.

    Suffixes under a node of depth ``d`` share ``d`` symbols. They share a window if the ``window_size - d``
    symbols to their left also match, which is checked with a second tree over the reversed left contexts.
    For each left extension, yields its length, the indices of the suffixes with enough context, and whether
    each one's window also occurs with a smaller id in ``doc_ids``.
    """
    suffix_tree = Subtree.of(symbols, starts, n_after)
    context_tree = Subtree.of(symbols, starts - 1, n_before, step=-1)
    for extension in range(n_before.max() + 1):
        depth = window_size - extension
        suffixes = np.flatnonzero((n_before >= extension) & (n_after >= depth))
        window_keys = suffix_tree.nodes_at(depth) * (
            len(starts) + 1
        ) + context_tree.nodes_at(extension)
        unique_keys, group_ids = np.unique(window_keys[suffixes], return_inverse=True)
        min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[suffixes])
        yield extension, suffixes, doc_ids[suffixes] > min_doc_ids[group_ids]
