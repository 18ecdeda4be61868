"""Byte-pair encoding (BPE) of pre-tokens, using a bucket queue indexed by a hierarchical bitmap.

The tokens of all pre-tokens form one linked list. Each merge rank has a bucket of candidate list
positions, which may go stale, and the bitmap tracks which buckets are non-empty. Finding the next
rank takes one find-first-set per level instead of a scan, and its whole bucket is merged in one
vectorised step. The cost therefore scales with the number of bytes, however long a pre-token is.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

from tailwatch.llm import arrays

_WORD_BITS = 64
# Pre-tokens are batched into linked lists of about this size. Merging needs roughly 70 bytes of
# memory per input byte.
_LIST_BYTES = 800_000
# Sentinel that separates pre-tokens and marks tokens that were merged into their predecessor.
_NO_TOKEN = -1


class RankQueue:
    """A bucket priority queue of positions that pops the lowest rank first."""

    def __init__(self, n_ranks: int):
        self._buckets = defaultdict(list)
        # Bitmap levels, leaves first. A bit is set if its bucket or child word is non-empty.
        self._levels = []
        while n_ranks > 1 or not self._levels:
            n_ranks = -(-n_ranks // _WORD_BITS)
            self._levels.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, rank: int, positions: np.ndarray) -> None:
        """Add positions to a rank's bucket."""
        if rank not in self._buckets:
            word = rank
            for level in self._levels:
                word, bit = divmod(word, _WORD_BITS)
                level[word] |= 1 << bit
        self._buckets[rank].append(positions)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            first_set = (level[rank] & -level[rank]).bit_length() - 1
            rank = rank * _WORD_BITS + first_set
        word = rank
        for level in self._levels:
            word, bit = divmod(word, _WORD_BITS)
            level[word] ^= 1 << bit
            if level[word]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BpeMerger:
    """Applies BPE merges in rank order, breaking ties by leftmost position."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = list(map(len, ranks))
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        sentinel = 2**63 - 1, _NO_TOKEN
        self._pairs, self._merged = np.array(
            [*sorted(pair_ranks.items()), sentinel]
        ).T.copy()

    def encode(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all pieces as one flat array, plus each piece's offset in it."""
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for start, n_pieces in zip(
            *arrays.find_runs(np.cumsum(list(map(len, pieces))) // _LIST_BYTES)
        ):
            batch = pieces[start : start + n_pieces]
            batch_ids, offsets = self._merge(batch, singly=False) or self._merge(
                batch, singly=True
            )
            ids.append(batch_ids)
            counts.append(np.diff(offsets))
        return np.concatenate(ids), arrays.lengths_to_offsets(np.concatenate(counts))

    def _mergeable(
        self, left: np.ndarray | int, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of the token pairs that can be merged, and their merge ranks."""
        pair_keys = left << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        [hits] = (self._pairs[indices] == pair_keys).nonzero()
        return hits, self._merged[indices[hits]]

    def _merge(
        self, pieces: Sequence[bytes], singly: bool
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Merge the pieces and return their token ids and offsets.

        Without `singly`, return None if a merge enables a lower-ranked one, which would have to be
        applied before the rest of the bucket. This never happens with ranks learned by BPE
        training. For other ranks, `singly` merges only the first position of each piece per step.
        """
        bounds = arrays.lengths_to_offsets([len(piece) + 1 for piece in pieces])
        tokens = self._of_byte[np.frombuffer(b" ".join([b"", *pieces, b""]), np.uint8)]
        tokens[bounds] = _NO_TOKEN
        # A piece that is already in the vocabulary is emitted as a single token.
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_TOKEN) for piece in pieces], np.int64
        )
        in_vocab = np.flatnonzero(piece_ranks != _NO_TOKEN)
        tokens[arrays.concat_ranges(bounds[in_vocab], np.diff(bounds)[in_vocab])] = (
            _NO_TOKEN
        )
        tokens[bounds[in_vocab] + 1] = piece_ranks[in_vocab]
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.arange(-1, len(tokens) - 1)
        queue = RankQueue(len(self._lengths))

        def enqueue_merges(positions: np.ndarray) -> np.ndarray:
            hits, ranks = self._mergeable(
                tokens[positions], tokens[next_pos[positions]]
            )
            order = ranks.argsort()
            ranks = ranks[order]
            positions = positions[hits[order]]
            run_bounds = [
                0,
                *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(),
                len(ranks),
            ]
            for start, end in zip(run_bounds, run_bounds[1:]) if len(ranks) else ():
                queue.push(ranks.item(start), positions[start:end])
            return ranks

        enqueue_merges(np.flatnonzero(tokens != _NO_TOKEN))
        while queue:
            rank, left = queue.pop()
            # An entry is stale if either of its tokens has been merged since it was enqueued.
            span = next_pos[next_pos[left]] - left
            left = np.sort(
                left[(tokens[left] != _NO_TOKEN) & (span == self._lengths[rank])]
            )
            if not len(left):
                continue
            if singly:
                queue.push(rank, left)
                left = left[arrays.find_runs(bounds.searchsorted(left))[0]]
            elif (overlaps := next_pos[left[:-1]] == left[1:]).any():
                run_starts, run_lengths = arrays.find_runs(
                    np.append(0, np.cumsum(~overlaps))
                )
                left = left[
                    (np.arange(len(left)) - run_starts.repeat(run_lengths)) % 2 == 0
                ]
            right = next_pos[left]
            is_adjacent = next_pos[right[:-1]] == left[1:]
            if (
                is_adjacent.any()
                and (
                    self._mergeable(rank, tokens[left[1:][is_adjacent]])[1] < rank
                ).any()
            ):
                return None
            tokens[left], tokens[right] = rank, _NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left

            predecessors = prev_pos[left]
            new_ranks = enqueue_merges(
                np.concatenate([left, predecessors[:1], predecessors[1:][~is_adjacent]])
            )
            if not singly and len(new_ranks) and new_ranks[0] < rank:
                return None
        starts = np.flatnonzero(tokens != _NO_TOKEN)
        return tokens[starts].astype(np.int32), starts.searchsorted(bounds)
