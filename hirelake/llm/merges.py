"""Vectorized byte-pair encoding (BPE) using speculation and verification.

Applying merges in rank order is exact but slow. Greedy longest-match tokenization is fast and often gives the same
tokens. A token sequence is the exact encoding if and only if every adjacent pair is *compatible*, that is, encoding
their concatenated text gives the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The greedy tokens of all words are therefore verified together, and only words with an incompatible pair are re-encoded.

Words are passed as ``symbols``, a flat array of base token ids, along with their ``lengths``. An encoding is an array
of the same size, with each token id at the position of its first symbol and -1 elsewhere.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

_NO_MERGE_RANK = 2**31 - 1

# Vectorized merging is quadratic in word length, so longer words use a heap instead.
_LONG_WORD_THRESHOLD = 200


class MergeTable:
    """BPE merges in rank order, as (left, right, result) token ids. All ids are below ``size``."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int) -> None:
        self._lefts, self._rights, self._results = np.array(merges, np.int64).T
        self._pairs = pd.Index(self._lefts << 32 | self._rights)
        ranks = np.arange(len(merges))
        self._made_at = np.full(size, -1)
        self._made_at[self._results] = ranks
        max_part_ranks = np.maximum(
            self._made_at[self._lefts], self._made_at[self._rights]
        )
        if (self._made_at[self._results] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, which is ranked after those of its parts"
            )
        self._edges, self._edge_tokens = self._trie(
            merges, ~self._merges_across(self._lefts, self._rights, ranks)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _merges_across(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return whether encoding each pair's text merges across the token boundary at a rank below ``rank_limit``.

        The merges that built the two tokens are undone in reverse rank order. At each step, the two parts next to the
        boundary must not have a merge of their own that would apply before either part is consumed.
        """
        crosses = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left_limit = right_limit = rank_limit
        while len(pending):
            rank = self._ranks(left, right)
            # Rank ties go to the leftmost merge, hence the different comparisons.
            crosses[pending] = (rank < left_limit) & (rank <= right_limit)
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            state = (
                pending,
                np.where(undo_left, self._rights[left_rank], left),
                np.where(undo_left, right, self._lefts[right_rank]),
                np.where(undo_left, left_rank, left_limit),
                np.where(undo_left, right_limit, right_rank),
            )
            undecided = ~crosses[pending] & (np.maximum(left_rank, right_rank) >= 0)
            pending, left, right, left_limit, right_limit = (
                values[undecided] for values in state
            )
        return crosses

    def _trie(
        self, merges: Sequence[tuple[int, int, int]], reachable: np.ndarray
    ) -> tuple[pd.Index, np.ndarray]:
        """Build a trie and return its edges, keyed by node and symbol, and the token that ends at each edge.

        A token's first symbol is its own node, and edge ``n`` leads to node ``size + n``. A token that is not the
        encoding of its own text is unreachable and is omitted.
        """
        size, edges, tokens = len(self._made_at), {}, {}
        token_symbols = {
            symbol: [symbol] for symbol in np.flatnonzero(self._made_at < 0).tolist()
        }
        for (left, right, token), is_reachable in zip(merges, reachable):
            if is_reachable and left in token_symbols and right in token_symbols:
                node, *rest = token_symbols[token] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in rest:
                    node = edges.setdefault(node << 32 | symbol, size + len(edges))
                tokens[node] = token
        return pd.Index(edges.keys()), np.array(
            [tokens.get(node, -1) for node in edges.values()]
        )

    def propose(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the greedy longest-match encoding."""
        word_ends = np.cumsum(lengths)
        lookahead = np.append(symbols, -1)
        lookahead[word_ends] = -1
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        longest_match = symbols.copy()
        match_ends = starts + 1
        while len(starts):
            edges = self._edges.get_indexer(nodes << 32 | lookahead[starts + depth])
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            nodes = edges + len(self._made_at)
            tokens = self._edge_tokens[edges]
            depth = depth + 1
            matched = starts[tokens >= 0]
            longest_match[matched], match_ends[matched] = (
                tokens[tokens >= 0],
                matched + depth,
            )
        encoding = np.full(len(symbols), -1)
        starts = word_ends - lengths
        while len(starts):
            encoding[starts] = longest_match[starts]
            starts = match_ends[starts][lookahead[match_ends[starts]] >= 0]
        return encoding

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply every word's lowest-ranked merge on each iteration, emitting words once they have no merges left."""
        encoding = np.full(len(symbols), -1)
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        while len(lengths):
            ends = np.cumsum(lengths)
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[ends - 1] = _NO_MERGE_RANK
            rank, best = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(tokens)), ends - lengths
                ),
                1 << 32,
            )
            has_merge = rank < _NO_MERGE_RANK
            active = np.repeat(has_merge, lengths)
            encoding[positions[~active]] = tokens[~active]
            tokens[best[has_merge]], active[best[has_merge] + 1] = (
                self._results[rank[has_merge]],
                False,
            )
            tokens = tokens[active]
            positions = positions[active]
            lengths = lengths[has_merge] - 1
        return encoding

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        return dict(
            zip(
                zip(self._lefts.tolist(), self._rights.tolist()),
                enumerate(self._results.tolist()),
            )
        )

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        merges, tokens = self._merges, [*symbols, -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 2))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if merges.get((tokens[pos], tokens[right_pos])) is merge:
                tokens[pos], tokens[right_pos] = merge[1], -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                    if next_merge := merges.get((tokens[left], tokens[right])):
                        heapq.heappush(heap, (next_merge, left))
        return tokens[:-1]

    def merge_exactly(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact encoding by applying merges in rank order, leftmost first."""
        encoding = np.empty_like(symbols)
        is_short = lengths <= _LONG_WORD_THRESHOLD
        ends = np.cumsum(lengths)
        short_mask = np.repeat(is_short, lengths)
        encoding[short_mask] = self._merge_in_step(
            symbols[short_mask], lengths[is_short]
        )
        for start, end in zip((ends - lengths)[~is_short], ends[~is_short]):
            encoding[start:end] = self._merge_long_word(symbols[start:end].tolist())
        return encoding

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact encoding: tokenize greedily, verify each token boundary and re-encode words that fail."""
        encoding = self.propose(symbols, lengths)
        tokens = encoding[encoding >= 0]
        word_ids = np.repeat(np.arange(len(lengths)), lengths)[encoding >= 0]
        boundaries = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(lengths), bool)
        failed[
            word_ids[
                boundaries[
                    self._merges_across(
                        tokens[boundaries],
                        tokens[boundaries + 1],
                        np.full(len(boundaries), _NO_MERGE_RANK),
                    )
                ]
            ]
        ] = True
        fallback_mask = np.repeat(failed, lengths)
        encoding[fallback_mask] = self.merge_exactly(
            symbols[fallback_mask], lengths[failed]
        )
        return encoding
