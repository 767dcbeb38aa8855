"""A tree as balanced parentheses, with excess blocks to find the end of any subtree."""

from __future__ import annotations

import numpy as np

_BLOCK = 64


class BalancedParentheses:
    """``steps`` holds +1 for each node's opening and -1 for its closing parenthesis, in pre-order.

    The excess at a place is the number of nodes open there. A range min-max tree
    keeps the least excess of each block of 64 places and of ever larger groups of
    blocks, so that the end of a subtree is found without reading all that lies
    between. All searches run side by side on arrays.
    """

    def __init__(self, steps: np.ndarray):
        self.steps = steps
        self.opens = np.flatnonzero(steps > 0)
        self.excess = np.cumsum(steps, dtype=np.int64)
        padded = np.full(-(-len(steps) // _BLOCK) * _BLOCK, np.iinfo(np.int64).max)
        padded[:len(steps)] = self.excess
        self.blocks = padded.reshape(-1, _BLOCK)
        self.least = [self.blocks.min(axis=1)]
        while len(self.least[-1]) > 1:
            below = self.least[-1]
            if len(below) % 2:
                below = np.append(below, np.iinfo(np.int64).max)
            self.least.append(below.reshape(-1, 2).min(axis=1))

    def _within(self, block: np.ndarray, after: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """First offset beyond ``after`` in each block whose excess is down to ``goal``; -1 if none."""
        hit = (self.blocks[block] <= goal[:, None]) & (np.arange(_BLOCK) > after[:, None])
        return np.where(hit.any(axis=1), hit.argmax(axis=1), -1)

    def find_close(self, places: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one in ``places``."""
        result = np.empty(len(places), dtype=np.int64)
        for first in range(0, len(places), 1 << 14):
            result[first:first + (1 << 14)] = self._find_close(places[first:first + (1 << 14)])
        return result

    def _find_close(self, places: np.ndarray) -> np.ndarray:
        goal = self.excess[places] - 1
        block, offset = places // _BLOCK, self._within(places // _BLOCK, places % _BLOCK, self.excess[places] - 1)
        far = np.flatnonzero(offset < 0)
        node, level = block[far], np.zeros(len(far), dtype=np.int64)
        climbing = np.arange(len(far))
        for height, least in enumerate(self.least):  # up, until the right neighbour reaches the goal
            right = node[climbing] + 1
            found = (node[climbing] % 2 == 0) & (right < len(least)) & (least[np.minimum(right, len(least) - 1)] <= goal[far[climbing]])
            node[climbing[found]] += 1
            level[climbing[found]] = height
            climbing = climbing[~found]
            node[climbing] //= 2
        for height in range(len(self.least) - 1, 0, -1):  # down, to the first block that reaches it
            sinking = np.flatnonzero(level == height)
            left = node[sinking] * 2
            node[sinking] = left + (self.least[height - 1][left] > goal[far[sinking]])
            level[sinking] = height - 1
        block[far] = node
        offset[far] = self._within(node, np.full(len(far), -1), goal[far])
        return block * _BLOCK + offset

    def leaf_ranks(self) -> np.ndarray:
        """Number of leaves, pairs that open and close at once, that open before each place (one more than places)."""
        pairs = np.zeros(len(self.steps), dtype=np.int64)
        pairs[:-1] = (self.steps[:-1] > 0) & (self.steps[1:] < 0)
        return np.concatenate([[0], np.cumsum(pairs)])
