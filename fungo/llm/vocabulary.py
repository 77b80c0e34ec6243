"""An array-backed byte-level BPE vocabulary that encodes by greedy matching, validation and exact BPE fallback."""

import heapq
import json
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import Self

import numpy as np

from fungo.errors import SetupError
from fungo.llm.ragged import RaggedArray
from fungo.llm.words import GOLDEN_RATIO

NO_MERGE_RANK = np.iinfo(np.int32).max
# Matrix-based merging takes time quadratic in a word's byte length, so longer words are merged with a heap.
_MAX_MATRIX_WIDTH = 64
# Bytes that a vocabulary file stores as the same code point. The remaining bytes map to U+0100 onwards, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class PairTable:
    """A hash map keyed by pairs of small integers, with vectorised lookups.

    The low load factor makes collisions rare. Colliding keys fall back to binary search.
    """

    _EMPTY, _SHARED = -1, -2

    def __init__(self, entries: Mapping[tuple[int, int], int], default: int):
        pairs = np.array(list(entries), np.int64).reshape(-1, 2)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = np.array(list(entries.values()), np.int32)[order]
        self.missing = default
        self.bits = len(keys).bit_length() + 3

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        lookup_keys = first.astype(np.int64) << 32 | second
        indices = self._places.take(self._slots(lookup_keys))
        collisions = np.flatnonzero(indices == self._SHARED)
        indices[collisions] = np.searchsorted(self.keys[:-1], lookup_keys[collisions])
        return np.where(
            self.keys.take(indices) == lookup_keys,
            self.values.take(indices),
            self.missing,
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - self.bits)).view(
            np.int64
        )

    @cached_property
    def _places(self) -> np.ndarray:
        slots, first_indices, counts = np.unique(
            self._slots(self.keys), return_index=True, return_counts=True
        )
        slot_to_index = np.full(2**self.bits, self._EMPTY, np.int32)
        slot_to_index[slots] = np.where(counts == 1, first_indices, self._SHARED)
        return slot_to_index


class Vocabulary:
    """BPE tokens and merge rules. A token's rank is that of the merge that produces it, or -1 for a single byte."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ):
        id_to_token = {
            token_id: token
            for token, token_id in [*ids.items(), *special_tokens.items()]
        }
        self.spellings = RaggedArray.of_bytes(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)]
        )
        self.specials = dict(special_tokens)
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32
        ).reshape(-1, 3)
        left, right, merged_ids = self.merges.T
        merge_ranks = np.arange(len(merged_ids))
        self.ranks = np.full(self.spellings.size, -1)
        self.ranks[merged_ids] = merge_ranks
        if len(np.unique(merged_ids)) < len(merged_ids) or np.any(
            np.maximum(self.ranks[left], self.ranks[right]) >= merge_ranks
        ):
            raise SetupError(
                "Every token must come from one merge, listed after the merges of its two parts."
            )
        self.rank_of = PairTable(
            {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)},
            NO_MERGE_RANK,
        )

        # A token can only appear in an encoding if its own bytes encode to it, so the trie holds only those tokens.
        reachable = set(self.byte_ids.tolist())
        for left_id, right_id, token_id in self.merges[
            self.compatible(left, right, merge_ranks)
        ].tolist():
            if left_id in reachable and right_id in reachable:
                reachable.add(token_id)
        edges, terminals = {}, {}
        for token_id in sorted(reachable):
            node = 0
            for byte in id_to_token[token_id]:
                node = edges.setdefault((node, byte), len(edges) + 1)
            terminals[node] = token_id
        self.trie = PairTable(edges, 0)
        self.token_at = np.array(
            [terminals.get(node, -1) for node in range(len(edges) + 1)], np.int32
        )

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a ``tokenizers`` JSON file on the driver. Raise ``SetupError`` unless it is plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        added_tokens = tokenizer["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model.get("type"),
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or any(
                [
                    tokenizer["normalizer"],
                    pre_tokenizer["add_prefix_space"],
                    *map(model.get, unsupported_options),
                ]
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise SetupError(f"{path} is no plain byte-level BPE tokenizer.")
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE)), 0x100)
        )

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        special_tokens = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        ids = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token.encode() not in special_tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_tokens,
        )

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Encode non-empty words as token ids: match greedily, validate adjacent pairs, and run BPE on failed words."""
        greedy_tokens = self.propose(words)
        word_indices = greedy_tokens.owners
        boundaries = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_valid = self.compatible(
            greedy_tokens.values[boundaries],
            greedy_tokens.values[boundaries + 1],
            np.full(len(boundaries), NO_MERGE_RANK),
        )
        failed_words = np.flatnonzero(
            np.bincount(word_indices[boundaries[~is_valid]], minlength=words.size)
        )
        rows = np.arange(words.size)
        parts = [greedy_tokens]
        for reencoded_indices, ids in self.merge(words.take(failed_words)):
            rows[failed_words[reencoded_indices]] = sum(
                part.size for part in parts
            ) + np.arange(len(ids))
            parts.append(RaggedArray.of_matrix(ids))
        return RaggedArray.joined(parts).take(rows)

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Tokenize each word from left to right by greedy longest match."""
        num_bytes = len(words.values)
        is_boundary = np.zeros(num_bytes + 1, bool)
        is_boundary[words.offsets] = True
        longest_match = np.empty(num_bytes, np.int32)
        next_start = np.arange(num_bytes + 1)
        starts = np.arange(num_bytes)
        positions = np.arange(num_bytes)
        nodes = np.zeros(num_bytes, np.int64)
        while len(starts):
            nodes = self.trie(nodes, words.values.take(positions))
            positions = positions + 1
            token_ids = self.token_at.take(nodes)
            matched = np.flatnonzero(token_ids >= 0)
            longest_match[starts[matched]], next_start[starts[matched]] = (
                token_ids[matched],
                positions[matched],
            )
            active = np.flatnonzero((nodes > 0) & ~is_boundary.take(positions))
            starts = starts[active]
            positions = positions[active]
            nodes = nodes[active]

        # Pointer jumping finds all token boundaries in O(log n) steps, even for very long words.
        while not is_boundary[targets := next_start[np.flatnonzero(is_boundary)]].all():
            is_boundary[targets] = True
            next_start = next_start[next_start]
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(
            longest_match[boundaries[:-1]], np.searchsorted(boundaries, words.offsets)
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below ``rank_limit`` would cross the token boundary.

        A token sequence is the BPE encoding of its bytes if and only if this holds at every boundary. The merges of
        both tokens are undone in reverse order, and the pair adjacent to the boundary is looked up at each step.
        """
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            crosses_boundary = self.rank_of(left, right) < rank_limit
            is_compatible[rows[crosses_boundary]] = False
            latest_rank = np.maximum(self.ranks[left], self.ranks[right])
            active = np.flatnonzero(~crosses_boundary & (latest_rank >= 0))
            rows = rows[active]
            left = left[active]
            right = right[active]
            latest_rank = latest_rank[active]
            # Merges of equal rank apply from left to right, so on a tie the right token was merged last.
            undo_right = self.ranks[right] == latest_rank
            left = np.where(undo_right, left, self.merges[latest_rank, 1])
            right = np.where(undo_right, self.merges[latest_rank, 0], right)
            rank_limit = latest_rank + undo_right
        return is_compatible

    def merge(self, words: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run exact BPE, yielding batches of word indices with a matrix of their token ids.

        Words with the same token count form the rows of one matrix. Each step merges the leftmost lowest-ranked
        pair in every row, then appends the words whose byte length equals the reduced width.
        """
        lengths = words.lengths
        for word_idx in np.flatnonzero(lengths > _MAX_MATRIX_WIDTH):
            yield word_idx[None], np.array(
                [self._merge_with_heap(words.row(word_idx))], np.int32
            )
        rows, ids, ranks = np.zeros((3, 0), np.int32)
        for width in range(
            lengths.max(initial=0, where=lengths <= _MAX_MATRIX_WIDTH), 0, -1
        ):
            new_rows = np.flatnonzero(lengths == width)
            new_ids = self.byte_ids.take(words.take(new_rows).values)
            rows = np.append(rows, new_rows)
            ids = np.append(ids, new_ids)
            ranks = np.append(ranks, self.rank_of(new_ids, np.roll(new_ids, -1)))
            ranks[width - 1 :: width] = NO_MERGE_RANK
            positions = (
                ranks.reshape(-1, width).argmin(axis=1) + np.arange(len(rows)) * width
            )
            done = ranks[positions] == NO_MERGE_RANK
            yield rows[done], ids.reshape(-1, width)[done]
            positions = positions[~done]
            keep_mask = np.repeat(~done, width)
            ids[positions], keep_mask[positions + 1] = (
                self.merges[ranks[positions], 2],
                False,
            )
            ranks[positions - 1] = self.rank_of(ids[positions - 1], ids[positions])
            ranks[positions] = self.rank_of(
                ids[positions], ids.take(positions + 2, mode="clip")
            )
            rows = rows[~done]
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]

    def _merge_with_heap(self, word: np.ndarray) -> list[int]:
        rules = self._rules
        ids = [*self.byte_ids[word].tolist(), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = [
            (*rules[pair], pos, pair)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in rules
        ]
        heapq.heapify(heap)
        while heap:
            _, token_id, pos, pair = heapq.heappop(heap)
            if (ids[pos], ids[next_pos[pos]]) != pair:
                continue
            ids[pos], ids[next_pos[pos]] = token_id, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := (ids[left_pos], ids[right_pos])) in rules:
                    heapq.heappush(heap, (*rules[pair], left_pos, pair))
        return [token_id for token_id in ids if token_id is not None]

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged_id)
            for rank, (left, right, merged_id) in enumerate(self.merges.tolist())
        }
